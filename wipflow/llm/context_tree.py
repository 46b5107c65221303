"""Scores of texts under a byte model: context-tree weighting.

A byte is eight binary decisions, and each decision is predicted in the context of the
bytes before it, up to five. Every context that a training text holds has a
Krichevsky-Trofimov estimate of its own; context-tree weighting mixes the estimates of all
depths, each by how well it or its longer contexts described the training texts. A context
that no training text holds predicts like the longest end of it that one does.

The model grows with the texts, so it stays a table. A byte's score depends on itself and
the five bytes before it alone, its gram. Grams are grouped by the two bytes before the
last, each group holds its part of the tree, and there every distinct gram gets its score
once. Grams frequent enough to be few are looked up in each task, all others are joined.

Beside it stands a plain word model with additive smoothing, as a base to compare with.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.session import materialize

DEPTH = 5

#: Bytes of context that a group of grams shares.
SHARED = 2

#: So many of the most frequent grams at most are looked up in each task; others are joined.
COMMON = 1 << 21

#: Words that make up at least one in this many tokens are looked up in each task; others are joined.
FREQUENT = 1 << 17

START, END = 0xFE, 0xFF  # bytes that no UTF-8 text has
END_WORD = b"\n"         # the end of a text among its words; no word holds white space
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SLICE = 1 << 21          # bytes handled at a time


def _slices(column: pa.Array):
    """Lower-case texts of a column, grouped to some megabytes."""
    part, size = [], 0
    for t in column:
        part.append((t.as_py() or "").encode().translate(LOWER))
        size += len(part[-1])
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, each behind ``DEPTH`` start bytes and before an end byte; where each begins."""
    pad, end = bytes([START]) * DEPTH, bytes([END])
    b = np.frombuffer(b"".join(x for t in texts for x in (pad, t, end)), np.uint8)
    return b, np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts[:-1])])


def _grams(stream: np.ndarray) -> np.ndarray:
    """For each byte behind the first ``DEPTH``: itself and the five before it as one number."""
    gram = np.zeros(len(stream) - DEPTH, np.int64)
    for i in range(DEPTH + 1):
        gram = (gram << 8) | stream[i:len(stream) - DEPTH + i]
    return gram


def _gram_counts(rows: DataFrame) -> DataFrame:
    """``gram``, and ``n``, how often the training texts hold it: zero for grams of held-out texts alone."""

    def merged(parts):
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches):
        parts = []
        for b in batches:
            for held_out in (False, True):
                part = b.filter(pc.equal(b.column(0), held_out))
                for texts in _slices(part.column(1)):
                    s, _ = _stream(texts)
                    grams, n = np.unique(_grams(s)[s[DEPTH:] != START], return_counts=True)
                    parts.append((grams, n * (not held_out)))
                    if len(parts) == 16:
                        parts = [merged(parts)]
        if parts:
            grams, n = merged(parts)
            for lo in range(0, len(grams), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(grams[lo:lo + 100_000]), pa.array(n[lo:lo + 100_000])], ["gram", "n"])

    return rows.select("held_out", "text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function, by Stirling's series from x + 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives all decisions of a node."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Depth:
    """The decisions in all contexts of one length, and where those of each gram are among them."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, depth: int):
        keys, self.row = np.unique(grams & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        n, byte, level = np.bincount(self.row, n, len(keys))[:, None], (keys & 255)[:, None], np.arange(8)
        decision = (1 << level) | (byte >> (8 - level))  # the bits before it, behind a one
        self.names, at = np.unique((keys >> 8 << 8)[:, None] | decision, return_inverse=True)
        self.at = at.reshape(-1, 8)
        ones = np.bincount(at.ravel(), (n * (byte >> (7 - level) & 1)).ravel(), len(self.names))
        self.total = np.bincount(at.ravel(), np.broadcast_to(n, self.at.shape).ravel(), len(self.names))
        self.one = (ones + 0.5) / (self.total + 1)
        self.weighted = self.own = _estimated(self.total - ones, ones)
        self.share = np.ones(len(self.names))

    def weigh(self, longer: "Depth", depth: int) -> None:
        """Set each estimate's share against that of the contexts one byte longer."""
        short = (longer.names & 255) | ((longer.names >> 8 & ((1 << 8 * depth) - 1)) << 8)
        split = np.bincount(np.searchsorted(self.names, short), longer.weighted, len(self.names))
        self.weighted = np.logaddexp(self.own, split) - np.log(2)
        self.share = 1 / (1 + np.exp(np.minimum(split - self.own, 700)))


def _tree(grams: np.ndarray, n: np.ndarray, first: int, last: int) -> list[Depth]:
    depths = [Depth(grams, n, d) for d in range(first, last + 1)]
    for i in reversed(range(len(depths) - 1)):
        depths[i].weigh(depths[i + 1], first + i)
    return depths


def _mix(state, depth: Depth, at: np.ndarray):
    """Add a depth's predictions to ``mixed``; ``left`` is the weight still to give, ``last`` the longest context's prediction."""
    mixed, left, last = state
    seen, one, share = depth.total[at] > 0, depth.one[at], depth.share[at]
    return (mixed + np.where(seen, left * share * one, 0), np.where(seen, left * (1 - share), left), np.where(seen, one, last))


def top_of_tree(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """State of ``_mix`` after contexts of no and one byte, by that byte and decision.

    ``grams`` are those of ``SHARED`` bytes of context; what longer ones would add to the
    weight of splitting is left out, as it is far above that of not splitting already.
    """
    start = [np.zeros((256, 256)), np.ones((256, 256)), np.full((256, 256), 0.5)]
    if len(grams):
        for d, depth in enumerate(_tree(grams, n, 0, SHARED)[:SHARED]):
            context, decision = depth.names >> 8, depth.names & 255
            where = (slice(None), decision) if d == 0 else (context, decision)
            for old, new in zip(start, _mix([x[where] for x in start], depth, np.arange(len(depth.names)))):
                old[where] = new
    return np.stack(start)


def gram_scores(grams: np.ndarray, n: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram; all grams share ``SHARED`` bytes of context."""
    byte, level = (grams & 255)[:, None], np.arange(8)
    state = top[:, (grams >> 8 & 255)[:, None], (1 << level) | (byte >> (8 - level))]
    for depth in _tree(grams, n, SHARED, DEPTH):
        state = _mix(state, depth, depth.at[depth.row])
    mixed, left, last = state
    one = np.clip(mixed + left * last, 1e-12, 1 - 1e-12)
    return np.log10(np.where(byte >> (7 - level) & 1, one, 1 - one)).sum(1)


def score_grams(counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``score`` for all rows of ``counts``, trained on those with ``n`` above zero."""
    short = counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
    short = short.where("n > 0").toArrow()  # three bytes each: some 100,000 in prose, 16 million at the very most
    top = top_of_tree(*(short.column(c).to_numpy() for c in ("gram", "n")))

    def run(t: pa.Table) -> pa.Table:
        scores = gram_scores(t.column("gram").to_numpy(), t.column("n").to_numpy(), top)
        return pa.table({"gram": t.column("gram"), "n": t.column("n"), "score": scores})

    shared = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return counts.withColumn("shared", shared).groupBy("shared").applyInArrow(run, "gram long, n long, score double")


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``c``, how often it occurs; every text ends with a token of its own."""

    def run(batches):
        for b in batches:
            for texts in _slices(b.column(0)):
                n = Counter()
                for t in texts:
                    n.update(t.split())
                n[END_WORD] += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, scored by models trained on the rows where ``held_out`` does not hold.

    ``n_tokens`` counts words and the end, ``n_known`` those that the training texts hold,
    ``train_tokens`` all tokens in training; ``base_score`` and ``score`` are the log10
    probabilities of the text by words and by the context tree, and ``bits_per_byte`` is
    the latter's code length. A-Z are taken as lower case. Null texts are empty. Null and
    repeated ids give a row each; a row whose ``held_out`` is null is trained on.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = materialize(_word_counts(training), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    often = F.col("c") * FREQUENT >= total
    context = docs.sparkSession.sparkContext
    known = context.broadcast({bytes(r.word): r.c for r in counts.where(often).collect()})
    base = float(np.log10(total + 0.1 * (distinct + 1)))
    grams = materialize(score_grams(materialize(_gram_counts(rows), "grams")), "gram-scores")
    # How many grams have counts of so many binary digits: 63 rows at most.
    digits, least = dict(grams.where("n > 0").groupBy(F.length(F.bin("n"))).count().collect()), 64
    while least > 1 and sum(n for d, n in digits.items() if d >= least - 1) <= COMMON:
        least -= 1
    common = F.col("n") >= (1 << min(least - 1, 62))
    few = grams.where(common).select("gram", F.col("score").cast("float").alias("score")).toArrow().sort_by("gram")
    lookup = context.broadcast(tuple(few.column(c).to_numpy() for c in ("gram", "score")))

    def run(batches):
        logs = {w: np.log10(c + 0.1) - base for w, c in known.value.items()}
        names, scores = lookup.value
        index = pd.Index(names)
        for b in batches:
            at = 0
            for texts in _slices(b.column(3)):
                s, begins = _stream(texts)
                gram, told = _grams(s), s[DEPTH:] != START
                place = index.get_indexer(gram)
                found = (place >= 0) & told
                each = np.zeros(len(gram))
                each[found] = scores[place[found]]
                other = np.flatnonzero(told & ~found)
                first = np.searchsorted(other, [*begins, len(gram)]).astype(np.int32)
                out = []
                for t in texts:
                    words = [*t.split(), END_WORD]
                    held = [x for x in map(logs.get, words) if x is not None]
                    rare = [w for w in words if w not in logs] if len(held) < len(words) else []
                    out.append((len(words), len(held), float(sum(held)), rare, len(t)))
                n, k, total_, rare, length = zip(*out)
                part = b.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(n, pa.int64()), pa.array(k, pa.int64()), pa.array(total_, pa.float64()),
                     pa.array(rare, pa.list_(pa.binary())), pa.array(np.add.reduceat(each, begins)), pa.array(length, pa.int64()),
                     pa.ListArray.from_arrays(first, pa.array(gram[other]))],
                    ["row", "id", "held_out", "n_tokens", "n_found", "found", "rare", "common", "size", "grams"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        run, f"row long, id {kind}, held_out boolean, n_tokens long, n_found long, found double, rare array<binary>, "
             "common double, size long, grams array<long>"), "scored")
    # No rare word has more than a 131,072nd of the tokens, and over two million grams are at least half as
    # frequent as any rare one, so none is a hot key.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(~often), "word", "left").groupBy("row").agg(
        F.count("c").alias("more"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1) - base).alias("rest"))
    single = scored.select("row", F.explode("grams").alias("gram")).join(grams.where(~common).select("gram", "score"), "gram").groupBy(
        "row").agg(F.sum("score").alias("single"))
    score = F.col("common") + F.coalesce("single", F.lit(0.0))
    return scored.drop("rare", "grams").join(rare, "row", "left").join(single, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_found") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("found") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        score.alias("score"), (-score * float(np.log2(10)) / (F.col("size") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a tenth, by the checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
