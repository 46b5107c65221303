"""Generic operators shared by several modules: newest rows per key, de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wipflow.session import materialize


def latest_rows(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows at their key's greatest ``ts``; ties kept, NULL times dropped.

    The maximum is a grouped aggregate (partial aggregation on the map side, so a
    hot key costs one row per task) joined back on the key with NULL-safe equality.
    """
    mx = df.where(F.col(ts).isNotNull()).groupBy(*keys).agg(F.max(ts).alias("__max_ts"))
    cond = [df[k].eqNullSafe(mx[k]) for k in keys] + [df[ts] == mx["__max_ts"]]
    return df.join(mx, cond, "left_semi")


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first by ``order``. Spark limits each group before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def distinct_counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Distinct rows, and how many rows there were ``before`` and ``after``, known once they are written.

    Repeats are counted while they are grouped, and the counts are observed behind the
    shuffle, in the tasks that write. Spark counts each of those once, even if an executor
    is lost and others run again.
    """
    seen = Observation()
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.observe(seen, F.sum("__n").alias("before"), F.count(F.lit(1)).alias("after")).drop("__n"), seen


def global_positions(df: DataFrame, order: Sequence, name: str = "pos") -> DataFrame:
    """1-based position of every row in a total order, computed without one-task windows.

    The rows are range-partitioned by ``order`` and written once, each with the id of
    its range. Both the numbering within a range and the count per range read that
    written copy, so they always agree on which row lies in which range; a prefix sum
    over the counts (one row per range) gives every range its offset.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()), "ranged")
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    within = Window.partitionBy("__pid").orderBy(*order)
    out = ranged.withColumn("__rn", F.row_number().over(within)).join(F.broadcast(offsets), "__pid")
    return out.withColumn(name, (F.coalesce("__off", F.lit(0)) + F.col("__rn")).cast("long")).drop(
        "__pid", "__rn", "__off")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (global totals) to every row of ``df``.

    The row is a scalar subquery, worked out once before the rows are read: nothing is joined.
    """
    return df.withColumn("__one", one_row.select(F.struct(*one_row.columns)).scalar()).select(*df.columns, "__one.*")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, NULL being equal to NULL; the keys appear once."""
    names = {k: f"__same_{k}" for k in keys}
    cond = [F.col(k).eqNullSafe(F.col(n)) for k, n in names.items()]
    return left.join(right.withColumnsRenamed(names), cond, how).drop(*names.values())
