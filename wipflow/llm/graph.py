"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.session import materialize


def _ends(links: DataFrame) -> list:
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[:]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that ``links`` names.

    ``links`` has the long columns ``a`` and ``b``; repeated links, both directions and
    loops are allowed, null ends are ignored. Two steps alternate until nothing moves:
    every node hangs its larger neighbours on its smallest one, then its smaller ones.
    The number of links never grows, and each step is written out, so that a lost
    executor costs a re-read.
    """
    low = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    low = materialize(low, "links")
    seen = None
    while (now := _ends(low)) != seen:
        seen = now
        both = low.unionByName(low.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = materialize(both.where("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .where("a <> b").distinct(), "links")
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = materialize(root.select("a", F.col("m").alias("b")).unionByName(moved).distinct(), "links")
    return low.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        low.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
