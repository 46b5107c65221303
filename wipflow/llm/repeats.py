"""Removal of long passages that repeat anywhere in a corpus, found by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts elsewhere. Sorting
every suffix would cost many times the corpus, so most are settled in groups first. Each
string of ``length`` bytes has an anchor: the place inside it whose next bytes have the
smallest hash. Equal strings have equal anchors, at the same distance. Neighbouring
strings with one anchor form a piece, and

* a piece whose anchor text occurs once holds no repeated string;
* pieces that are equal as a whole are repeated as a whole;
* only where pieces share a core but differ as a whole does one of each go on, cut finer.

What is left at the edges of repeats are single suffixes. They are range-partitioned by
their leading tokens, with splitters that Spark samples; every bucket is sorted by
multikey quicksort and neighbours are compared, across bucket boundaries too. A string
common to many documents therefore spreads over buckets instead of filling one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.session import materialize

CELL = 16  # strings in a piece of the second level
ODD = np.uint64(0x9E3779B97F4A7C15)
PIECE = pa.schema([("key", pa.int64()), ("whole", pa.int64()), ("row", pa.int64()), ("lo", pa.int32()),
                   ("hi", pa.int32()), ("anchor", pa.int32())])
PIECES = "key long, whole long, row long, lo int, hi int, anchor int"


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of string starts with one anchor: where each run begins, and the anchor."""
    gram = length // 2
    b = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)
    power = np.cumprod(np.full(len(b), ODD))
    inverse = np.cumprod(np.full(len(b), np.uint64(pow(int(ODD), -1, 1 << 64))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(b * inverse)))
    h = (sums[gram:] - sums[:-gram]) * power[:len(b) - gram + 1]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h & ~np.uint64((1 << 20) - 1)) | (h >> np.uint64(44))
    width, n = length - gram + 1, len(raw) - length + 1
    # Smallest hash of each window: the end of one block and the start of the next.
    padded = np.concatenate((h, np.full(-len(h) % width + width, np.uint64(2**64 - 1))))
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1:width - 1 + n])
    begins = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    # A window's anchor is the first place with its smallest hash; equal hashes in a row change runs where it leaves.
    places = np.array([s + int(np.argmax(h[s:s + width] == least[s])) for s in begins.tolist()], np.int64)
    ends = np.append(begins[1:], n)
    out_begin, out_anchor = [], []
    for s, e, a in zip(begins.tolist(), ends.tolist(), places.tolist()):
        out_begin.append(s)
        out_anchor.append(a)
        while a < e - 1:
            s = a + 1
            a = s + int(np.argmax(h[s:s + width] == least[s]))
            out_begin.append(s)
            out_anchor.append(a)
    return np.array(out_begin), np.array(out_anchor)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _batched(rows, schema: pa.Schema, size: int = 100_000):
    part = []
    for r in rows:
        part.append(r)
        if len(part) == size:
            yield _batch(part, schema)
            part = []
    if part:
        yield _batch(part, schema)


def _first_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Pieces of all texts: strings with one anchor; the key is the text behind the anchor."""
    gram = length // 2

    def pieces(batches):
        for b in batches:
            for row, raw in zip(b.column(0).to_pylist(), b.column(1)):
                raw = raw.as_py().encode()
                if len(raw) < length:
                    continue
                begins, places = anchors(raw, length)
                for lo, hi, a in zip(begins.tolist(), [*(begins[1:] - 1).tolist(), len(raw) - length], places.tolist()):
                    yield (xxhash.xxh3_64_intdigest(raw[a:a + gram]) >> 1,
                           xxhash.xxh3_64_intdigest(raw[lo:hi + length], a - lo) >> 1, row, lo, hi, a)

    return texts.select("row", "text").mapInArrow(lambda x: _batched(pieces(x), PIECE), PIECES)


def _cut(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Cut pieces to cells of ``CELL`` strings, counted back from the anchor; the key is what all strings of a cell hold."""

    def pieces(batches):
        for b in batches:
            for row, raw, found in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                raw = raw.as_py().encode()
                for s in found.as_py():
                    lo, hi, a = s["lo"], s["hi"], s["anchor"]
                    for last in range(a - (a - hi) // CELL * CELL, lo - 1, -CELL):
                        i, j = max(lo, last - CELL + 1), min(hi, last)
                        yield (xxhash.xxh3_64_intdigest(raw[last:last - CELL + 1 + length], a - last) >> 1,
                               xxhash.xxh3_64_intdigest(raw[i:j + length], last - i) >> 1, row, i, j, a)

    return _with_spans(texts, spans).mapInArrow(lambda x: _batched(pieces(x), PIECE), PIECES)


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    found = spans.groupBy("row").agg(F.collect_list(F.struct("lo", "hi", "anchor")).alias("spans"))
    return texts.join(found, "row").select("row", "text", "spans")


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces repeated as a whole, and one of each kind that shares its key with other kinds."""
    pieces = materialize(pieces, "pieces")
    # Written first, so that Spark can split a key that many pieces share when it joins them.
    shared = materialize(pieces.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys")
    pieces = materialize(pieces.join(shared, "key", "left_semi"), "pieces")
    kinds = pieces.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("row", "lo", "hi", "anchor")).alias("one"))
    kinds = materialize(kinds, "kinds")
    again = pieces.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"], "left_semi").select("row", "lo", "hi")
    mixed = materialize(kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key"), "mixed")
    return again, kinds.join(mixed, "key", "left_semi").select("one.*")


def multikey_sort(tokens: np.ndarray, small: int = 4096) -> np.ndarray:
    """Order of rows of tokens, by quicksort on one token at a time: rows equal in it go on with the next."""
    out, todo = [], [(np.arange(len(tokens)), 0)]
    while todo:
        rows, at = todo.pop()
        if at == tokens.shape[1] or len(rows) < 2:
            out.append(rows)
        elif len(rows) <= small:
            out.append(rows[np.lexsort(tokens[rows, at:].T[::-1])])
        else:
            t = tokens[rows, at]
            pivot = np.sort(t[::len(t) // 101])[50]
            todo += [(rows[t > pivot], at), (rows[t == pivot], at + 1), (rows[t < pivot], at)]
    return np.concatenate(out) if out else np.arange(0)


def _repeated_suffixes(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Starts within ``spans`` whose next ``length`` bytes stand at another start too."""
    start = pa.schema([("lead", pa.int64()), ("rest", pa.int64()), ("row", pa.int64()), ("lo", pa.int32())])
    found = pa.schema([*start, ("again", pa.bool_())])

    def suffixes(batches):
        for b in batches:
            for row, raw, spans in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                raw = raw.as_py().encode()
                for i in sorted({i for s in spans.as_py() for i in range(s["lo"], s["hi"] + 1)}):
                    yield (int.from_bytes(raw[i:i + 8], "big") - (1 << 63), _signed(xxhash.xxh3_64_intdigest(raw[i:i + length])), row, i)

    def compare(batches):
        t = pa.Table.from_batches(list(batches), start)
        if t.num_rows:
            order = multikey_sort(np.stack([t.column(0).to_numpy(), t.column(1).to_numpy()], 1))
            lead, rest = (t.column(i).to_numpy()[order] for i in (0, 1))
            same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
            again = np.append(same, False) | np.append(False, same)
            show = again.copy()
            show[[0, -1]] = True  # the neighbour may lie in another bucket
            at = order[show]
            yield pa.RecordBatch.from_arrays([*(t.column(i).to_numpy()[at] for i in range(4)), again[show]], schema=found)

    starts = _with_spans(texts, spans).mapInArrow(lambda x: _batched(suffixes(x), start), "lead long, rest long, row long, lo int")
    sorted_ = materialize(starts.repartitionByRange("lead", "rest", "row", "lo").mapInArrow(
        compare, "lead long, rest long, row long, lo int, again boolean"), "suffixes")
    # Two rows a bucket at most are alone in theirs; they count if another bucket ends or begins with the same string.
    alone = sorted_.where("NOT again")
    facing = sorted_.join(alone.select("lead", "rest").distinct(), ["lead", "rest"], "left_semi").groupBy("lead", "rest").agg(
        F.count("*").alias("n")).where("n > 1")
    return sorted_.where("again").select("row", "lo").unionByName(
        alone.join(facing, ["lead", "rest"], "left_semi").select("row", "lo"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the runs of bytes, as ``begin`` and ``end``, that lie in a string of
    ``length`` bytes which also starts elsewhere in the corpus, in the same text or another
    row; strings never reach from one text into the next. ``kept`` holds the other bytes,
    or null if nothing was removed and the text stands as it was. Null texts are empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    again, mixed = _settle(_first_pieces(rows, length))
    involved = again.select("row").unionByName(mixed.select("row")).distinct()
    texts = materialize(rows.select("row", "text").join(involved, "row", "left_semi"), "texts")
    finer, rest = _settle(_cut(texts.distinct(), mixed, length))
    single = _repeated_suffixes(texts.distinct(), rest, length)
    starts = again.unionByName(finer).unionByName(single.select("row", "lo", F.col("lo").alias("hi")))

    def strip(batches):
        for b in batches:
            out = []
            for row, raw, spans in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                raw, runs = raw.as_py().encode(), []
                for lo, hi in sorted((s["lo"], s["hi"] + length) for s in spans.as_py()):
                    if runs and lo <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], hi)
                    else:
                        runs.append([lo, hi])
                edges = [0, *(x for r in runs for x in r), len(raw)]
                out.append({"row": row, "removed": [{"begin": i, "end": j} for i, j in runs],
                            "kept": b"".join(raw[i:j] for i, j in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("row", pa.int64()), ("removed", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())]))

    stripped = _with_spans(texts.distinct(), starts.withColumn("anchor", F.lit(0))).mapInArrow(
        strip, "row long, removed array<struct<begin: int, end: int>>, kept binary")
    return rows.select("row", "doc_id", F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")).join(
        stripped, "row", "left").select(F.col("doc_id").alias(id_col), "n_bytes", F.coalesce("removed", F.array()).alias("removed"),
                                        "kept", "text_sha256")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats, and the digest of what stays."""
    out = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return out.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))
