"""Exact top-k search by inner product, with a file of approximations.

Every component of a vector is rounded to one of a few cells, a byte each. A scan of these
cells bounds each score from below and above, and the exact vectors are read only of rows
that can still be among the best: first those with the highest bounds, then, with the kth
score found there, whatever could still beat it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.session import materialize

#: Cells of a component, about equally full, and the relative error of their borders' ranks.
CELLS, ACCURACY = 255, 10_000

#: Rows, and queries, that a task compares at a time; queries are bounded in chunks of so many.
BLOCK, CHUNK = 4096, 256


def fixed_point(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vec`` with each component times ``scale`` rounded down; unfit rows are left out."""
    vec = F.col("vec")
    sound = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec")).where(
        F.col("id").isNotNull() & vec.isNotNull() & sound).withColumn(
        "vec", F.transform(vec, lambda x: F.floor(x * scale).cast("long")))


def cell_borders(vectors: DataFrame) -> list[int]:
    """Smallest values of the cells, in order, and one more than the largest value of all."""
    shares = [i / CELLS for i in range(1, CELLS)]
    found = vectors.select(F.explode("vec").alias("x")).agg(
        F.min("x"), F.percentile_approx("x", shares, ACCURACY), F.max("x")).first()
    return [] if found[0] is None else sorted({found[0], *found[1], found[2], found[2] + 1})


def _bounded(k: int, borders: list[int]):
    """Rows of a block that may be among the ``k`` best of a query, with bounds of their scores."""
    low = np.array(borders[:-1], float)
    high = np.array(borders[1:], float) - 1
    middle, reach = (low + high) / 2, (high - low) / 2

    def run(key, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": pd.Series(dtype=np.int64), "row": pd.Series(dtype=np.int64), "low": 0.0, "high": 0.0})]
        if len(rows) and len(queries):
            cells = np.frombuffer(b"".join(rows["cells"]), np.uint8).reshape(len(rows), key[0])
            centre, radius, ids = middle[cells].T, reach[cells].T, rows["id"].to_numpy()
            for lo in range(0, len(queries), CHUNK):
                part = queries.iloc[lo:lo + CHUNK]
                q = np.stack(part["vec"].to_numpy()).astype(float)
                near, off = q @ centre, np.abs(q) @ radius
                # Rounding must not lose a row; at usual sizes the sums are exact.
                off += 1e-12 * np.abs(q).sum(1, keepdims=True) * np.abs(middle).max()
                least = near - off
                cut = -np.partition(-least, min(k, len(ids)) - 1)[:, [min(k, len(ids)) - 1]]
                a, b = np.nonzero(near + off >= cut)
                out.append(pd.DataFrame({"query": part["id"].to_numpy()[a], "row": ids[b], "low": least[a, b], "high": (near + off)[a, b]}))
        return pd.concat(out)

    return run


def _scan(rows: DataFrame, queries: DataFrame, k: int, borders: list[int]) -> DataFrame:
    """Compare the cells of all rows with all queries, a block of either at a time."""
    blocks = lambda x, n: x.groupBy("dim").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(n))
    sizes = F.broadcast(blocks(rows, "row_blocks").join(blocks(queries, "query_blocks"), "dim"))  # a row per vector length
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(sizes, "dim").withColumn("r", own("row_blocks")).withColumn("q", every("query_blocks"))
    queries = queries.join(sizes, "dim").withColumn("q", own("query_blocks")).withColumn("r", every("row_blocks"))
    key = ["dim", "r", "q"]
    return rows.select(*key, "id", "cells").groupBy(*key).cogroup(queries.select(*key, "id", "vec").groupBy(*key)).applyInPandas(
        _bounded(k, borders), "query long, row long, low double, high double")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each row where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are multiplied by ``scale`` and rounded down, and ``score`` is the inner product
    of the results, an exact integer if it fits a long. Ties go to the smaller id; a query with
    fewer other rows gets them all. Left out are null ids, vectors that are null or hold a null
    or a number that is not finite, and rows with the query's own id; only vectors of one length
    are compared. Repeated rows count once. No queries, or no rows, give no result.
    """
    asked = fixed_point(vectors.where(is_query), scale, id_col, vector_col).distinct()
    # Equal vectors have equal scores, so only the first k + 1 ids of each can be in a result.
    first = Window.partitionBy("vec").orderBy("id")
    every = fixed_point(vectors, scale, id_col, vector_col).withColumn("nth", F.dense_rank().over(first)).where(F.col("nth") <= k + 1)
    every = materialize(every.groupBy("vec").agg(F.min("id").alias("id"), F.collect_set("id").alias("ids")), "vectors")
    asked = materialize(asked.withColumn("dim", F.size("vec")), "queries")
    borders = cell_borders(every)
    starts = np.array(borders[:-1], np.int64)

    @F.pandas_udf("binary")
    def to_cells(vecs: pd.Series) -> pd.Series:
        return vecs.map(lambda v: (np.searchsorted(starts, v, "right") - 1).astype(np.uint8).tobytes())

    index = every.select("id", F.size("vec").alias("dim"), to_cells("vec").alias("cells"))
    # One row more than asked for, since the query's own may be among them.
    bounds = materialize(_scan(materialize(index, "cells"), asked, k + 1, borders), "bounds")
    by_bound = Window.partitionBy("query").orderBy(F.desc("high"), "row")
    first_read = bounds.withColumn("nth", F.row_number().over(by_bound)).where(F.col("nth") <= k + 1)

    def read(pairs: DataFrame) -> DataFrame:
        exact = pairs.select("query", "row").join(every.select(F.col("id").alias("row"), "vec", "ids"), "row").join(
            asked.select(F.col("id").alias("query"), F.col("vec").alias("asked")), "query").where(F.size("vec") == F.size("asked"))
        score = F.aggregate(F.zip_with("vec", "asked", lambda x, y: x * y), F.lit(0).cast("long"), lambda a, x: a + x)
        return exact.select("query", "row", "ids", score.alias("score"))

    seen = materialize(read(first_read), "scores")
    last = seen.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "row"))).where(
        F.col("nth") == k + 1).select("query", F.col("score").alias("least"))
    rest = bounds.join(last, "query", "left").where(F.col("least").isNull() | (F.col("high") >= F.col("least"))).select(
        "query", "row").join(seen.select("query", "row"), ["query", "row"], "left_anti")
    found = seen.unionByName(read(rest)).select(F.col("query").alias("query_id"), F.explode("ids").alias("vec_id"), "score").where(
        "vec_id <> query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty embeddings with the highest integer inner product to every twentieth one."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
