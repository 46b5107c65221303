"""Choice of clean documents by importance resampling.

Two generative models are compared: hashed word n-grams of target documents, which
reviewers labelled as good, and those of all raw documents. The weight of a document is
the product over its n-grams of their probability in the target over that in the raw text.
Adding Gumbel noise to the log weights and taking the largest draws documents without
replacement in proportion to their weights.

Toxic documents may be well written, so a second ratio tells them: that of labelled toxic to
labelled clean documents, over the n-grams that toxic ones hold clearly more often.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.operators.common import global_positions
from wipflow.session import materialize

BUCKETS = 1 << 18

#: Labelled documents used at most, chosen by the hash of their id.
MAX_LABELLED = 100_000

#: Occurrences, as expected from the raw text, that the target model starts with for each n-gram.
PRIOR = 30.0

#: Documents that each n-gram of the toxicity model starts with; small, as single words tell toxic texts.
TOXIC_PRIOR = 0.5

TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's words and word pairs; a word that repeats the last one is a pair of its own kind."""
    tokens = TOKEN.findall((text or "").encode().translate(LOWER))
    h = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    pairs = np.where(h[1:] == h[:-1], np.uint64(1), h[1:] * np.uint64(0x9E3779B97F4A7C15) ^ (h[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7)))
    return (np.concatenate((h, pairs >> np.uint64(11))) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(docs: DataFrame) -> DataFrame:
    """For each ``bucket``: n-grams in ``raw`` (all) and ``target`` rows, and how many ``toxic`` and ``clean`` rows hold it."""

    def run(batches):
        n = np.zeros((4, BUCKETS), np.int64)
        for b in batches:
            for text, good, toxic in zip(*b.columns):
                f = features(text.as_py())
                np.add.at(n[0], f, 1)
                if good.as_py() and not toxic.as_py():
                    np.add.at(n[1], f, 1)
                if toxic.is_valid:
                    n[2 if toxic.as_py() else 3][np.unique(f)] += 1
        at = np.flatnonzero(n[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(x[at]) for x in n)], ["bucket", "raw", "target", "toxic", "clean"])

    return docs.mapInArrow(run, "bucket long, raw long, target long, toxic long, clean long").groupBy("bucket").agg(
        *(F.sum(c).alias(c) for c in ("raw", "target", "toxic", "clean")))


def _telling(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Buckets that toxic rows hold more often than chance explains in any of all buckets, by the likelihood ratio."""
    if not n_toxic or not n_clean:
        return np.zeros(len(toxic), bool)

    def fit(k, n, p):
        return k * np.log(np.maximum(p, 1e-300)) + (n - k) * np.log(np.maximum(1 - p, 1e-300))

    a, b, both = toxic / n_toxic, clean / n_clean, (toxic + clean) / (n_toxic + n_clean)
    gain = fit(toxic, n_toxic, a) + fit(clean, n_clean, b) - fit(toxic, n_toxic, both) - fit(clean, n_clean, both)
    return (a > b) & (gain > np.log(BUCKETS))


def best_cut(weights: np.ndarray, high: np.ndarray) -> float:
    """The cut with the fewest rows on the wrong side, where ``high`` marks those that belong above it."""
    order = np.argsort(weights)
    w, h = np.concatenate(([-np.inf], weights[order], [np.inf])), high[order]
    wrong = np.concatenate(([0], np.cumsum(np.where(h, 1, -1))))
    wrong[1:-1][w[1:-2] == w[2:-1]] = len(w)  # equal weights cannot be parted
    at = int(wrong.argmin())
    return float((w[at] + w[at + 1]) / 2)


def resample(docs: DataFrame, labels: DataFrame, good: Column, toxic: Column | None = None, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``log_weight``, ``position`` in the draw and ``selected``.

    ``labels`` holds ``id_col`` and the columns that ``good`` and ``toxic`` read. Toxic documents
    are no targets, and documents that hold the words of toxic ones come last and are not
    selected. As many of the others are selected as have a weight above the cut that best parts
    labelled good from bad documents. A labelled document is weighed without its own share in
    the models, like any other. Without labels all are selected. Null and empty texts weigh
    one; null ids are drawn like others.
    """
    known = labels.select(
        F.col(id_col).alias("doc_id"), F.coalesce(good, F.lit(False)).alias("good"),
        F.lit(None).cast("boolean").alias("toxic") if toxic is None else F.coalesce(toxic, F.lit(False)).alias("toxic"),
    ).where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED).groupBy("doc_id").agg(
        F.min("good").alias("good"), F.max("toxic").alias("toxic"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marked = rows.join(F.broadcast(materialize(known, "labels")), "doc_id", "left").select("doc_id", "text", "good", "toxic")
    n_toxic, n_clean = marked.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    n = np.zeros((4, BUCKETS))
    for r in _counts(marked.drop("doc_id")).collect():
        n[:, r.bucket] = r.raw, r.target, r.toxic, r.clean
    expected = n[0] * (n[1].sum() / max(1.0, n[0].sum())) + PRIOR
    model = docs.sparkSession.sparkContext.broadcast(
        (np.log((n[1] + PRIOR) / expected).astype(np.float32), n[1], expected, _telling(n[2], n[3], n_toxic, n_clean), n[2], n[3]))

    def run(batches):
        ratio, target, expected, telling, in_toxic, in_clean = model.value
        for b in batches:
            weights, toxicity = [], []
            for text, good, toxic in zip(*b.columns[1:]):
                f, toxic = features(text.as_py()), toxic.as_py()
                if good.as_py() and not toxic:
                    u, k = np.unique(f, return_counts=True)
                    weights.append(float((k * np.log((target[u] - k + PRIOR) / expected[u])).sum()))
                else:
                    weights.append(float(ratio[f].sum()))
                u = np.unique(f[telling[f]])
                t, c = in_toxic[u] - (toxic is True) + TOXIC_PRIOR, in_clean[u] - (toxic is False) + TOXIC_PRIOR
                toxicity.append(float(np.log(t / (n_toxic + 1) * (n_clean + 1) / c).sum()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(weights, pa.float64()), pa.array(toxicity, pa.float64()), *b.columns[2:]],
                                             ["doc_id", "log_weight", "toxicity", "good", "toxic"])

    weighed = materialize(marked.mapInArrow(run, "doc_id long, log_weight double, toxicity double, good boolean, toxic boolean"), "weighed")
    seen = weighed.where("good IS NOT NULL").groupBy("doc_id").agg(
        F.min("log_weight"), F.max("toxicity"), F.first("good"), F.coalesce(F.first("toxic"), F.lit(False))).collect()
    _, weight, toxicity, is_good, is_toxic = (np.array(x) for x in zip(*seen)) if seen else np.zeros((5, 0), bool)
    low = best_cut(weight[~is_toxic], is_good[~is_toxic]) if (~is_toxic).any() else -np.inf
    high = best_cut(toxicity, is_toxic) if is_toxic.any() and not is_toxic.all() else np.inf
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = global_positions(weighed.select("doc_id", "log_weight", (F.col("toxicity") > high).alias("out"),
                                            (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")),
                             [F.col("out"), F.desc("key"), F.col("doc_id")], "position")
    size = weighed.where((F.col("toxicity") <= high) & (F.col("log_weight") > low)).count()
    return drawn.select("doc_id", "log_weight", "position", (F.col("position") <= size).alias("selected"))


def keep_selected(docs: DataFrame, labels: DataFrame, good: Column, toxic: Column | None = None,
                  id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that the draw leaves out; all columns stay, rows without an id are kept."""
    out = resample(docs, labels, good, toxic, id_col=id_col).where("NOT selected").select(F.col("doc_id").alias(id_col))
    return docs.join(out, id_col, "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw documents like those labelled as good and not toxic."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"),
                    F.col("quality") == 1, F.col("toxic") == 1)
