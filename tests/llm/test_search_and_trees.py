"""Spelling groups, conversation trees and exact search, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wipflow.llm import prefix_tree, spellings, top_products


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point parts two words."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelling_rows(texts, min_length, min_count, ratio):
    runs = Counter()
    for t in texts:
        runs.update(re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_count}
    close = {w: [v for v in n if near(v, w)] for w in n}
    form = {}
    for w, found in close.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters,longest,min_length", [("ab", 9, 1), ("abcÉé", 6, 1), ("xyz", 8, 3)])
def test_spellings_match_brute_force(spark, letters, longest, min_length):
    rng = random.Random(longest)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) + " " + " ".join([rng.choice(words)] * 40) for _ in range(30)]
    texts += [None, "", "1 2;3", words[0].upper() * 50, (words[0] * 50).upper()]
    docs = spark.createDataFrame([(i, t, 0, "p") for i, t in enumerate(texts)], "doc_id long, text string, n int, pos string")
    got = spellings.group_spellings(docs, min_length, 2, 3)
    assert {tuple(r) for r in got.collect()} == spelling_rows(texts, min_length, 2, 3)
    assert got.count() == len(set(got.toPandas().word))


def test_no_texts_have_no_spellings(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spellings.group_spellings(docs).count() == 0 and spellings.group_spellings(docs.where("false")).count() == 0


def test_runs_are_not_cut_between_slices(monkeypatch):
    monkeypatch.setattr(spellings, "SLICE", 5)
    text = "Hello  wide-World, " * 3 + "x" * 30
    assert [w for part in spellings.runs(text) for w in part] == ["hello", "wide", "world"] * 3 + ["x" * 30]


def tree_rows(convs: dict[int, list]):
    """All columns of the tree, from each conversation's (role, text) turns."""
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = set()
    for path, found in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(found) if len(convs[c]) == len(path))
        out.add((min(found), len(path), min(members[path[:-1]]) if path else None, len(found),
                 sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_tree_matches_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    convs = {c: [(rng.choice(["user", ""]), rng.choice(["", "hi", "é"])) for _ in range(rng.randint(0, 6))] for c in range(-3, 300)}
    convs |= {c: [("user", "copy")] * 40 for c in range(5000, 9500)}  # more copies than are joined to text at a time
    rows = [(c, None if t == 0 else t, r or None, x or None, 1, "k") for c, said in convs.items() for t, (r, x) in enumerate(said)]
    rows += [(None, 1, "user", "lost", 1, "k")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, node string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_tree.prefix_tree(turns, ids)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, tree_rows(convs)))
    assert prefix_tree.prefix_tree(turns.where("false")).count() == 0


def test_slots_are_minimal_and_know_their_digests():
    digests = np.unique(np.random.default_rng(3).integers(0, 2**63, (5000, 2)).astype(np.uint64), axis=0)
    slots = prefix_tree.Slots(digests)
    assert sorted(slots.find(digests)) == list(range(len(digests)))
    with pytest.raises(KeyError):
        slots.find(digests[:3] + np.uint64(1))


def product_rows(rows, every, k):
    sound = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for q in sound:
        if q % every == 0:
            scores = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.2, 2000.0])
def test_top_products_match_brute_force(spark, monkeypatch, spread):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=12) * spread).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 900)]  # copies
    rows += [(900, None), (920, [None] * 12), (940, [float("nan")] * 12), (960, [0.0] * 12), (980, [1.0, 2.0]), (981, [3.0, -2.0]), (1000, [])]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, vec string, row int")
    got = top_products.top_products(vectors, F.col("vec_id") % 20 == 0, k=5)
    assert {tuple(r) for r in got.collect()} == product_rows(rows, 20, 5)
    assert top_products.top_products(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0
    assert top_products.top_products(vectors, F.lit(False)).count() == 0
