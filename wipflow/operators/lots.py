"""Lot extract operators: parsed times, newest rows, the WIP scope and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.functions.timestamps import age_days, parse_timestamps
from wipflow.operators.common import attach_scalars, latest_rows

# Raw text time columns of the lot extract and the parsed column each one feeds.
TIME_COLUMNS: tuple[tuple[str, str], ...] = (
    ("start_date", "start_at"),
    ("last_tkout_date", "last_tkout_at"),
    ("step_arrive_date", "step_arrive_at"),
    ("last_event_date", "last_event_at"),
)

# Age columns and the parsed time each is measured from.
AGE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("start_age_days", "start_at"),
    ("event_age_days", "last_event_at"),
    ("arrival_age_days", "step_arrive_at"),
    ("trackout_age_days", "last_tkout_at"),
)


def normalize_timestamps(lots: DataFrame) -> DataFrame:
    """Add the four parsed time columns next to the raw text ones."""
    return parse_timestamps(lots, {out: raw for raw, out in TIME_COLUMNS})


def add_ages(lots: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ages in days against the pinned clock; needs the parsed time columns."""
    return lots.withColumns({age: age_days(F.col(ts), cfg.now) for age, ts in AGE_COLUMNS})


def latest_lot_rows(lots: DataFrame) -> DataFrame:
    """Each lot's newest rows across all line extracts, ties kept, before any status filter."""
    parsed = parse_timestamps(lots, {"last_event_at": "last_event_date"})
    return latest_rows(parsed, ["lot_id"], "last_event_at")


def lot_columns(lots: DataFrame) -> DataFrame:
    """Source status, grade label and send-fab flag."""
    status = F.when(F.col("lot_status") == "Hold", F.lit("HOLD")).otherwise(F.col("step_status"))
    grade = F.when(F.col("grade").isNotNull() & (F.col("grade") != "-"), F.concat(F.lit("G"), "grade"))
    sendfab = (
        F.when(F.col("origin_line_id") != F.col("sys_line_id"), F.lit("OLD_SEND"))
        .when((F.col("origin_line_id") == F.col("sys_line_id"))
              & (F.col("sys_line_id") != F.col("cur_line_id")), F.lit("NEW_SEND"))
    )
    return lots.withColumns({"status": status, "grade_label": grade, "sendfab": sendfab})


def active_lots(lots: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Work-in-process lots eligible for status.

    Newest rows first (so a lot whose newest row is inactive is absent), then:
    status `Active` or `Hold` exactly, on its own system line, a WIP lot type, not
    in an excluded bay, with a current step.
    """
    newest = latest_lot_rows(lots)
    kept = newest.where(
        F.col("lot_status").isin(*cfg.wip_statuses)
        & (F.col("line") == F.col("sys_line_id"))
        & F.col("lot_type").isin(*cfg.wip_types)
        & (F.col("bay_name").isNull() | ~F.col("bay_name").isin(*cfg.excluded_bays))
        & F.col("order_seq").isNotNull()
    )
    return lot_columns(kept).withColumn("qty", F.col("cur_qty"))


def prefix_join(lots: DataFrame, rules: DataFrame, outputs=("prod1", "prod2", "dept")) -> DataFrame:
    """Longest-prefix labels: each output column from its own longest non-NULL match.

    A rule matches on line, lot type and a case-sensitive prefix of ``lot_id``;
    equal lengths go to the lowest ``rule_id``. Each lot looks up its own prefixes, of the
    lengths that rules have, so no lot is tested against rules of other prefixes.
    """
    labels = rules.where(F.col("id").isNotNull()).groupBy(
        F.col("line_id").alias("line"), "lot_type", F.col("id").alias("__prefix")).agg(*[
            F.min_by(c, F.when(F.col(c).isNotNull(), F.col("rule_id"))).alias(c) for c in outputs])
    lengths = labels.agg(F.collect_set(F.length("__prefix")).alias("__lengths"))
    prefixes = F.transform(F.filter("__lengths", lambda n: n <= F.length("lot_id")), lambda n: F.left("lot_id", n))
    looked = attach_scalars(lots.select("object_id", "line", "lot_type", "lot_id"), lengths).select(
        "object_id", "line", "lot_type", F.explode(prefixes).alias("__prefix"))
    best = looked.join(labels, ["line", "lot_type", "__prefix"]).groupBy("object_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.length("__prefix"))).alias(c) for c in outputs])
    return lots.join(best, "object_id", "left")


def relabel_lines(lots: DataFrame, mapping: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """Reporting line from (line, upper(trim(destination))); unmapped lots keep their line."""
    spark = lots.sparkSession
    m = spark.createDataFrame(list(mapping), "__m_line string, __m_dest string, __m_report string")
    joined = lots.join(
        F.broadcast(m),
        (F.col("line") == F.col("__m_line")) & (F.upper(F.trim("dest_line_id")) == F.col("__m_dest")),
        "left",
    )
    return joined.withColumn("report_line", F.coalesce("__m_report", "line")).drop(
        "__m_line", "__m_dest", "__m_report")


def duplicate_keys(lots: DataFrame, key: str = "lot_id", ignore: tuple[str, ...] = ("object_id",)) -> DataFrame:
    """Keys with more than one row, and the sorted columns whose values differ.

    NULL counts as a value of its own. A column differs within a key when its
    smallest and largest non-NULL values differ, or when it holds both NULL and
    non-NULL values. Minimum, maximum and counts are plain hash aggregates with
    map-side combining; no per-column distinct count (which would expand every row
    once per column) is needed.
    """
    cols = sorted(c for c in lots.columns if c != key and c not in ignore)
    agg = lots.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_cnt"),
        *[x for c in cols for x in (F.min(c).alias(f"__lo_{c}"), F.max(c).alias(f"__hi_{c}"),
                                    F.count(c).alias(f"__n_{c}"))],
    )

    def differs(c: str):
        some_null = (F.col(f"__n_{c}") > 0) & (F.col(f"__n_{c}") < F.col("row_cnt"))
        return some_null | (F.col(f"__lo_{c}") != F.col(f"__hi_{c}"))

    diff = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return agg.where("row_cnt > 1").select(key, F.col("row_cnt").cast("long"), diff.alias("diff_cols"))


def enrich_lots(lots: DataFrame, attrs: DataFrame, comments: DataFrame, values: DataFrame) -> DataFrame:
    """``lots`` with the grade, newest comment, destination and material of other extracts.

    Each extract is first reduced to one row per lot, so no lot is repeated; lots without a
    match get NULL. Empty text counts as NULL. Columns of these names in ``lots`` are replaced.
    """
    def text(c: str):
        return F.when(F.col(c) != "", F.col(c))

    grade = attrs.where("attr_name = 'GRADE'").groupBy("line", F.col("parent_object_id").alias("object_id")).agg(
        F.max(text("attr_value")).alias("__grade"))
    grade = grade.select("line", "object_id", F.when(F.col("__grade") != "-", F.concat(F.lit("G"), "__grade")).alias("grade"))
    # Comments saved at the same time are settled first, so the newest time has one text.
    comment = comments.where("parent_order_seq = 0 AND comment_type = 'LOT'").groupBy("line", "lot_id", "update_date").agg(
        F.min(text("step_comment")).alias("__text")).groupBy("line", "lot_id").agg(
        F.max_by("__text", "update_date").alias("lot_inform"))
    destination = values.where("value_name = 'DEST_LINE'").groupBy("lot_id").agg(F.min(text("value")).alias("dest_line_id"))
    material = values.where("value_name = 'MATERIAL'").groupBy("line", "lot_id").agg(F.min(text("value")).alias("fa_object4"))
    return (lots.drop("grade", "lot_inform", "dest_line_id", "fa_object4")
            .join(grade, ["line", "object_id"], "left").join(comment, ["line", "lot_id"], "left")
            .join(destination, "lot_id", "left").join(material, ["line", "lot_id"], "left"))
