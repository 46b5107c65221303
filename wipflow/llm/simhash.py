"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at most two bits apart are linked, exactly and without comparing pairs.

Distances to reference fingerprints come first. Each reference has its bits in one of
five blocks; the distance to it, less the distance to zero, depends on those bits alone.
By the triangle inequality no such coordinate differs by more than the fingerprints do,
and two differing bits touch at most two blocks: linked fingerprints agree in every
coordinate of at least three blocks. Fingerprints that share three blocks' coordinates
with no other are discarded. The survivors are verified: two of them are at most two
bits apart if and only if some value is at most one bit from both, so each is filed
under itself and under its 64 one-bit changes, and what meets in one place is linked.
A place holds at most 65 fingerprints, however large a group of copies is.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.llm.graph import connected_components
from wipflow.session import materialize

BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
REFERENCES_PER_BLOCK = 8
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats counted; zero for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else (words,)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in map(b" ".join, grams)), np.uint64)
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[lo:lo + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``print``, its fingerprint as a signed long."""

    def run(batches):
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints)], ["doc_id", "print"])

    src = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return src.mapInArrow(run, "doc_id long, print long")


def _references(block: tuple[int, int]) -> list[int]:
    """Reference fingerprints with about half of a block's bits set, as signed longs."""
    mask = (1 << block[1]) - (1 << block[0])
    values = [xxhash.xxh64_intdigest(f"{block[0]}/{i}") & mask for i in range(REFERENCES_PER_BLOCK)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def linked_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all values of ``print`` at most two bits apart; the values are distinct."""
    to_zero = F.bit_count("print")
    table = [[F.bit_count(F.col("print").bitwiseXOR(F.lit(r))) - to_zero for r in _references(b)] for b in BLOCKS]
    cells = [F.xxhash64(F.lit(n), *itertools.chain(*agreeing))
             for n, agreeing in enumerate(itertools.combinations(table, 3))]
    filed = prints.select("print", F.explode(F.array(*cells)).alias("cell"))
    shared = filed.groupBy("cell").agg(F.min("print").alias("lo"), F.max("print").alias("hi")).where("lo <> hi")
    survivors = filed.join(shared, "cell", "left_semi").select("print").distinct()
    near = F.array(F.col("print"), *(F.col("print").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))
                                     for i in range(64)))
    places = survivors.select("print", F.explode(near).alias("place"))
    met = places.groupBy("place").agg(F.collect_set("print").alias("found")).where("size(found) > 1")
    return met.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest document id that links reach, the document's own
    included. Null and empty texts have fingerprint zero and are linked like others; a
    document without an id takes part, but names no component unless it has no other.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "prints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(linked_prints(first))
    placed = materialize(first.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")), "roots")
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(least, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest id.

    All columns stay as they are; rows without an id are kept. Rows that share an id are
    judged one by one, and of those with the same fingerprint one stays.
    """
    groups = materialize(near_duplicates(docs, id_col=id_col, text_col=text_col).where("doc_id IS NOT NULL"), "groups")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(id_col))
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    single = docs.join(later.unionByName(repeated).distinct(), id_col, "left_anti").select(*docs.columns)
    # An id alone does not say which of its rows is meant; its fingerprint does.
    first = groups.where("doc_id = component_id").select(
        F.col("doc_id").alias("__id"), F.col("fingerprint").alias("__first")).distinct()
    as_hex = F.udf(lambda text: f"{fingerprint(text):016x}", "string", useArrow=True)
    again = docs.join(repeated, id_col, "left_semi").withColumn("__print", as_hex(F.col(text_col).cast("string")))
    again = again.join(first, (F.col(id_col) == F.col("__id")) & (F.col("__print") == F.col("__first")))
    return single.unionByName(again.dropDuplicates([id_col, "__print"]).select(*docs.columns))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
