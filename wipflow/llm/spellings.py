"""Spelling variants: words one edit apart, and the common form that each rare one belongs to.

Two words one edit apart agree before and after a short piece that holds the edit. Every
word is filed once for each piece of itself, under what stands before and after the piece,
so near words meet in one place, and a place holds no more words than a piece has
spellings. There the edit-distance rows between a word and a sorted list are filled in
list order: an entry keeps the rows of the letters it shares with the entry before, and
entries whose shared letters are already two edits away are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.operators.common import global_positions
from wipflow.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(65, 91)}

#: Code points of a piece. The words of one place differ in so many, or in one more.
PIECE = 2

#: Distinct words a task counts before it passes them on, letters it reads and rows it compares at a time.
HELD_WORDS, SLICE, ROWS = 400_000, 1 << 20, 200_000

FAR = 2  # stands for two edits or more


def runs(text: str) -> Iterator[list[str]]:
    """Runs of letters with A-Z in lower case, a bounded number at a time."""
    run, gap = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]|$")
    at = 0
    while at < len(text):
        end = gap.search(text, min(at + SLICE, len(text))).start()
        yield run.findall(text[at:end].translate(LOWER))
        at = max(end, at + 1)


def count_words(docs: DataFrame, min_length: int = 7, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_length`` code points."""

    def run(batches):
        held = Counter()
        for b in batches:
            for text in b.column(0):
                for part in runs(text.as_py() or ""):
                    held.update(part)
                    if len(held) > HELD_WORDS:
                        yield batch(held)
                        held = Counter()
        yield batch(held)

    def batch(held):
        kept = {w: n for w, n in held.items() if len(w) >= min_length}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


def filings(words: list[str]) -> tuple[np.ndarray, ...]:
    """Where words are filed: ``row`` (index of the word), ``head``, ``tail``, ``mid`` and ``piece``.

    ``head`` and ``tail`` are hashes of what stands before and after the piece, ``mid`` packs
    its code points (21 bits each) and ``piece`` is its length in the shorter words, with 4
    added where nothing follows. A word is filed as one of the shorter and as one of the longer.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    inside = np.arange(len(chars)) - np.repeat(first, lengths)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
        mixed = (chars + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(32)
        # Sums over all words in a row; differences are those of parts of one word.
        before = np.concatenate(([np.uint64(0)], np.cumsum(mixed * power[inside])))
        from_end = np.repeat(lengths, lengths) - 1 - inside
        after = np.concatenate(([np.uint64(0)], np.cumsum(mixed * power[from_end])))
        out = []
        for longer in (0, 1):
            short = lengths - longer
            pieces = np.maximum(-(-short // PIECE), 0)
            row = np.repeat(np.arange(len(words)), pieces)
            lo = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
            width = np.minimum(PIECE, short[row] - lo)
            at, end = first[row] + lo, first[row] + lo + width + longer
            mid = np.zeros(len(row), np.uint64)
            for k in range(PIECE + 1):
                held = at + k < end
                mid = (mid << np.uint64(21)) | np.where(held, chars[np.where(held, at + k, 0)] + np.uint64(1), np.uint64(0))
            stop = first[row] + lengths[row]
            out.append((row, before[at] - before[first[row]], after[stop] - after[end], mid, width + 4 * (end == stop)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _letters(mid: np.ndarray) -> np.ndarray:
    return np.stack([(mid >> (21 * (PIECE - k))) & ((1 << 21) - 1) for k in range(PIECE + 1)])


def compare(start: np.ndarray, size: np.ndarray, mid: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, both ways round.

    Rows lie in places (``start`` and ``size`` of each row's own), sorted by ``mid`` in each.
    Step j holds every shorter word against the j-th row of its place. ``rows[d]`` are the edits
    between the first d letters of that one and d - 1, d and d + 1 letters of the word.
    """
    letters, width = _letters(mid), piece & 3
    length = (letters > 0).sum(0)
    shared = np.zeros(len(mid), np.int64)  # letters shared with the entry before
    same = np.ones(len(mid), bool)
    for k in range(PIECE + 1):
        same[1:] &= (letters[k, 1:] == letters[k, :-1]) & (letters[k, 1:] > 0)
        shared[1:] += same[1:]
    q = np.flatnonzero(length == width)
    q = q[np.argsort(-size[q], kind="stable")]
    own, until = letters[:, q], -size[q]
    rows = np.full((PIECE + 2, 3, len(q)), FAR, np.int8)
    rows[0, 1], rows[0, 2] = 0, 1
    pairs = [(q[:0], q[:0])]
    for j in range(int(size.max(initial=0))):
        live = np.searchsorted(until, -j, "left")
        entry = start[q[:live]] + j
        for d in range(1, PIECE + 2):
            at = np.flatnonzero(shared[entry] < d) if j else np.arange(live)
            letter, above = letters[d - 1, entry[at]], rows[d - 1][:, at]
            alive = (above.min(0) < FAR) & (letter > 0)
            rows[d][:, at[~alive]] = FAR
            at, letter, above = at[alive], letter[alive], above[:, alive]
            left = np.full(len(at), FAR, np.int8)
            for k in range(3):
                col = d - 1 + k
                if col == 0:
                    left = np.full(len(at), min(d, FAR), np.int8)
                elif col > PIECE + 1:
                    left = np.full(len(at), FAR, np.int8)
                else:
                    mine = own[col - 1, at]
                    cell = np.minimum(above[k] + (mine != letter), left + 1)
                    if k < 2:
                        cell = np.minimum(cell, above[k + 1] + 1)
                    left = np.where(mine > 0, np.minimum(cell, FAR), FAR).astype(np.int8)
                rows[d][k, at] = left
        gap = width[q[:live]] - length[entry]
        near = np.flatnonzero((gap <= 0) & (rows[length[entry], np.maximum(gap, -1) + 1, np.arange(live)] == 1))
        a, b = q[near], entry[near]
        longer = length[b] > length[a]
        # A letter more just behind the piece is found again in the next one, if there is one.
        again = longer & (piece[a] < 4)
        for k in range(PIECE):
            again &= (letters[k, a] == letters[k, b]) | (width[a] <= k)
        pairs += [(a[~again], b[~again]), (b[longer & ~again], a[longer & ~again])]
    return tuple(np.concatenate(x) for x in zip(*pairs))


def near_words(words: DataFrame) -> DataFrame:
    """``pos``, ``n_near`` and ``best`` (``n`` negated, then ``pos``) of words with near ones.

    ``words`` holds distinct ``word``, its ``pos`` in code-point order and its ``n``.
    """

    def file(batches):
        for b in batches:
            pos, n = b.column("pos").to_numpy(), b.column("n").to_numpy()
            texts, lo = b.column("word").to_pylist(), 0
            while lo < len(texts):
                hi, letters = lo, 0
                while hi < len(texts) and (hi == lo or letters + len(texts[hi]) <= SLICE):
                    letters, hi = letters + len(texts[hi]), hi + 1
                row, head, tail, mid, piece = filings(texts[lo:hi])
                cols = (head.view(np.int64), tail.view(np.int64), piece.astype(np.int32), mid.view(np.int64), pos[lo + row], n[lo + row])
                whole = pa.RecordBatch.from_arrays([pa.array(c) for c in cols], ["head", "tail", "piece", "mid", "pos", "n"])
                yield from (whole.slice(i, ROWS) for i in range(0, len(whole), ROWS))
                lo = hi

    def scan(batches):
        held, rows = [], 0
        for b in batches:
            held, rows = held + [b], rows + len(b)
            if rows >= ROWS:
                done, rest = places(held, False)
                held, rows = [rest], len(rest)
                yield done
        if held:
            yield places(held, True)[0]

    def places(held, last):
        """Near words of all places that are whole, and the rows of the last one, which may go on."""
        b = pa.concat_batches(held)
        keys = [b.column(c).to_numpy() for c in ("head", "tail", "piece")]
        new = np.ones(len(b), bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        starts = np.flatnonzero(new)
        end = len(b) if last or not len(b) else starts[-1]
        sizes = np.diff(np.append(starts[starts < end], end))
        several = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        size = np.repeat(sizes, sizes)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        piece, mid, pos, n = (b.column(c).to_numpy()[:end][several] for c in ("piece", "mid", "pos", "n"))
        one, other = compare(start, size, mid, piece)
        out = [pos[one], -n[other], pos[other]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["pos", "less", "best"]), b.slice(end)

    filed = words.select("pos", "word", "n").mapInArrow(file, "head long, tail long, piece int, mid long, pos long, n long")
    met = filed.repartition("head", "tail", "piece").sortWithinPartitions("head", "tail", "piece", "mid")
    return met.mapInArrow(scan, "pos long, less long, best long").groupBy("pos").agg(
        F.count("*").alias("n_near"), F.min(F.struct("less", "best")).alias("best"))


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                    text_col: str = "text") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters (A to Z in lower case, U+00C0 to U+00FF as they are) of at least
    ``min_length`` code points that occur ``min_count`` times or more in all texts. A word's
    form is the most frequent word one inserted, deleted or replaced code point away, the first
    in code-point order of several, if it is at least ``ratio`` times as frequent as the word;
    its root is reached by following forms to the last. Null and empty texts hold no words, and
    no texts give no rows; repeated rows count again; other columns are ignored.
    """
    words = count_words(docs, min_length, text_col).where(F.col("n") >= min_count)
    words = materialize(global_positions(words, ["word"]), "words")
    near = words.select("pos", "n").join(near_words(words), "pos", "left").select(
        "pos", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), -F.col("best.less") >= F.col("n") * ratio, "best")
    near = near.toDF("pos", "n", "n_near", "rare", "best")
    near = materialize(near.select("pos", "n", "n_near", F.when(F.col("rare"), F.col("best.best")).alias("form_pos"),
                                   F.when(F.col("rare"), -F.col("best.less")).alias("form_n")), "near")
    # Each pass doubles the steps taken; counts grow along the way, so few are needed.
    roots = materialize(near.where("form_pos IS NOT NULL").select("pos", F.col("form_pos").alias("root_pos")), "roots")
    while True:
        on = roots.select(F.col("pos").alias("root_pos"), F.col("root_pos").alias("next"))
        if roots.join(on, "root_pos", "left_semi").isEmpty():
            break
        roots = materialize(roots.join(on, "root_pos", "left").select("pos", F.coalesce("next", "root_pos").alias("root_pos")), "roots")
    named = lambda name: words.select(F.col("pos").alias(f"{name}_pos"), F.col("word").alias(name))
    forms = near.where("form_pos IS NOT NULL").select("pos", "form_pos").join(roots, "pos").join(
        named("form"), "form_pos").join(named("root"), "root_pos").select("pos", "form", "root")
    return words.select("pos", "word").join(near, "pos").join(forms, "pos", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
