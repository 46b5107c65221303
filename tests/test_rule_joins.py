"""Rule tables of many rules, against brute force; all rules and rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wipflow.operators import rule_joins as RJ

WORDS = [a + b for a in ("leak", "arc", "flow", "pump", "valve", "dose") for b in ("", " high", " low", "-1", "-22")]


def test_ten_thousand_substring_rules(spark):
    rng = random.Random(1)
    rules = [(i, rng.choice(["A", "B", None]), rng.choice(["HOLD", "all", None]), rng.choice(WORDS) + str(rng.randint(0, 999)),
              rng.choice([None, "", "x", "wait"]), None, f"t{i}") for i in range(10_000)]
    rules += [(20_000, "A", None, None, None, None, "any")]
    texts = [("A", k, " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 999)}" for _ in range(4)) + rng.choice([" wait", "", " x"]))
             for k in ("HOLD", "FTP") for _ in range(40)]
    schema = "id long, line string, type string, condition1 string, condition2 string, condition3 string, type_name string"
    table = spark.createDataFrame(rules, schema)
    got = {(r.line, r.kind, r.reason): r.rule_id for r in RJ.best_hold_rule(
        spark.createDataFrame(texts, "line string, kind string, reason string"), table).collect()}

    def best(line, kind, reason):
        fits = []
        for i, rl, rt, *conds, _ in rules:
            conds, rt = [c for c in conds if c], (rt or "all").upper()
            if rl in (None, line) and rt in ("ALL", kind) and all(c in reason for c in conds):
                fits.append((-len(conds) - (rl is not None) - (rt != "ALL"), i))
        return min(fits)[1] if fits else None

    assert got == {t: best(*t) for t in set(texts) if best(*t) is not None}
    filed = RJ.file_rules(RJ.prepared_hold_rules(table), "__h_conds", "__h_id")
    assert filed.count() == len(rules)
    assert filed.groupBy("__piece").count().agg(F.max("count")).first()[0] < 400


def number(x):
    try:
        return float(x)
    except ValueError:
        return None


def within(v, lo, hi):
    lo, hi = lo or None, hi or None
    if v is None:
        return lo is None and hi is None
    given = [x for x in (v, lo, hi) if x is not None]
    if all(number(x) is not None for x in given):
        v, lo, hi = (None if x is None else number(x) for x in (v, lo, hi))
    return (lo is None or v >= lo) and (hi is None or v <= hi)


@pytest.mark.parametrize("count", [0, 60, 3000])
def test_range_rules_match_brute_force(spark, count):
    rng = random.Random(count)
    value = lambda: rng.choice([None, "", f"{rng.randint(0, 99):03d}", str(rng.randint(0, 99)), f"S{rng.randint(0, 99)}", "5D"])
    rules = []
    for i in range(count):
        a, b, c, d = (value() for _ in range(4))
        rules.append((i, rng.choice([None, "A"]), rng.choice([None, "", f"P{rng.randint(0, 5)}"]), a, b, c, d, f"m{i}", None))
    rows = [(i, rng.choice("AB"), f"P{rng.randint(0, 5)}", value() or None, value() or None) for i in range(60)]
    table = spark.createDataFrame(rules, "id long, line string, proc_id string, start_layer string, end_layer string, "
                                         "start_stepseq string, end_stepseq string, module1 string, module2 string")
    got = {r.n: (r.rule_id, r.module2) for r in RJ.module_join(
        spark.createDataFrame(rows, "n int, line string, proc_id string, layer_id string, step_seq string"), table).collect()}

    def best(line, proc, layer, step):
        fits = [(sum(bool(x) for x in r[1:7]), r[0]) for r in rules if (r[1] or line) == line and (r[2] or proc) == proc
                and within(layer, r[3], r[4]) and within(step, r[5], r[6])]
        return (max(fits)[1], f"m{max(fits)[1]}") if fits else (None, None)

    assert got == {n: best(*rest) for n, *rest in rows}


def test_a_block_holds_one_rule_however_many_cover_it(spark):
    """Made-up rules of one line whose ranges all overlap: a step must not be tested against each of them."""
    rules = spark.range(2000).selectExpr(
        "id", "'A' AS line", "NULL AS proc_id", "CAST(id AS string) AS start_layer", "CAST(4000 - id AS string) AS end_layer",
        "NULL AS start_stepseq", "NULL AS end_stepseq", "3 AS spec", "struct(id) AS won")
    filed = RJ.file_ranges(rules, RJ.range_cuts(rules))
    assert filed.groupBy("__at", "__m_line", "__m_proc_id").count().agg(F.max("count")).first()[0] == 1


def test_the_place_of_a_value_is_found_once_for_all_block_sizes(spark):
    """The search among the bounds of rules must not run again for each block size."""
    before, _, per_size = str(RJ._around("layer", F.col("cuts"), F.col("value"))).partition("sequence(")
    assert "aggregate(" in before and per_size and "aggregate(" not in per_size


def test_longest_prefix_among_many_rules(spark):
    """Made-up rules of one line and type: each label from its own longest prefix, the lowest rule id at equal length."""
    from wipflow.operators.lots import prefix_join

    rules = [(i, "A", "PP", f"{i:04d}"[:1 + i % 4], None if i % 3 else f"p{i}", f"q{i}" if i % 5 else None, None) for i in range(3000)]
    rules += [(9000, "A", "PP", "", "any", None, "all"), (9001, "A", "PP", None, "none", "none", "none"), (9002, "B", "PP", "1", "b", "b", "b")]
    lots = [(i, "A", "PP", f"{i * 37 % 3000:04d}-{i}") for i in range(300)] + [(900, "A", "PP", ""), (901, "A", "PP", None), (902, None, "PP", "1")]

    def label(line, kind, lot, c):
        fits = [(len(r[3]), -r[0], r[c]) for r in rules if r[1] == line and r[2] == kind and r[3] is not None
                and lot is not None and lot.startswith(r[3]) and r[c] is not None]
        return max(fits)[2] if fits else None

    got = prefix_join(spark.createDataFrame(lots, "object_id long, line string, lot_type string, lot_id string"),
                      spark.createDataFrame(rules, "rule_id long, line_id string, lot_type string, id string, prod1 string, prod2 string, dept string"))
    assert {r.object_id: (r.prod1, r.prod2, r.dept) for r in got.collect()} == {
        i: tuple(label(line, kind, lot, c) for c in (4, 5, 6)) for i, line, kind, lot in lots}
