"""Rule-table joins: contains-all hold types, keyword labels and range-matched modules.

Rules test substrings or ranges, and an optional line, kind or process. Each join runs
over the *distinct* keys of the large side, and results go back to the rows by an equi-join.

No join key gathers all rules of a line. A rule that tests substrings is filed under one
short piece of them, the one that fewest rules have, and a text looks under each of its own
pieces; what meets there is then tested in full. A rule that tests ranges is filed under the
blocks of an axis that make up its range, and a value looks under the blocks it lies in, so
that of all rules with that block, line and process it meets only the best.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wipflow.config import UNCLASSIFIED
from wipflow.functions.values import blank_to_null, in_range, number_of
from wipflow.operators.common import attach_scalars, join_null_safe

# Issue kinds in the order they are tried, with their age and reason columns.
KIND_ORDER: tuple[tuple[str, str, str], ...] = (
    ("HOLD", "hold", "hold_reason"),
    ("FTP", "ftp", "ftp_reason"),
    ("EXCEPTION", "exception", "exception_reason"),
)


def rule_join(keys: DataFrame, rules: DataFrame, fields: Sequence[tuple[str, str]], fits: Column) -> DataFrame:
    """Inner join where each rule field is NULL (open) or equals its key column, and ``fits`` holds.

    Every key row looks for the rules of each way to leave fields open, so the join is
    an equi-join for any number of rules, and ``fits`` is tested only within a match.
    """
    ways = itertools.product(*[(F.col(key), F.lit(None).cast("string")) for key, _ in fields])
    # A NULL key value and an open field are the same way.
    ways = F.array_distinct(F.array(*[
        F.struct(*[c.alias(f"f{i}") for i, c in enumerate(way)]) for way in ways]))
    same = [F.col(f"__way.f{i}").eqNullSafe(F.col(rule)) for i, (_, rule) in enumerate(fields)]
    return keys.withColumn("__way", F.explode(ways)).join(rules, reduce(Column.__and__, same) & fits).drop("__way")


def prepared_hold_rules(rules: DataFrame) -> DataFrame:
    """Hold-type rules with upper-cased type (ALL as NULL), condition list and specificity."""
    conds = F.filter(F.array("condition1", "condition2", "condition3"),
                     lambda c: c.isNotNull() & (c != ""))
    rtype = F.upper(F.coalesce(F.col("type"), F.lit("ALL")))
    line_set = F.col("line").isNotNull() & (F.col("line") != "")
    spec = F.size(conds) + F.when(line_set, 1).otherwise(0) + F.when(rtype != "ALL", 1).otherwise(0)
    return rules.select(
        F.col("id").alias("__h_id"), F.when(line_set, F.col("line")).alias("__h_line"),
        F.when(rtype != "ALL", rtype).alias("__h_type"), conds.alias("__h_conds"), spec.alias("__h_spec"),
        F.col("type_name").alias("__h_name"),
    )


#: Characters of a piece that rules are filed under; shorter conditions are pieces themselves.
PIECE = 3


def _substrings(text: Column, n: int) -> Column:
    """All parts of ``n`` characters."""
    return F.when(F.length(text) >= n, F.transform(
        F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: text.substr(i, F.lit(n)))).otherwise(F.array())


def text_pieces(text: Column) -> Column:
    """Every piece that a rule contained in ``text`` may be filed under."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[_substrings(text, n) for n in range(1, PIECE + 1)]))


def file_rules(rules: DataFrame, conditions: str, key: str) -> DataFrame:
    """``rules`` with ``__piece``: of its conditions' pieces the one that fewest rules have.

    ``key`` is unique. A rule without conditions fits every text and lies under the empty piece.
    """
    parts = F.flatten(F.transform(conditions, lambda c: F.when(F.length(c) < PIECE, F.array(c)).otherwise(_substrings(c, PIECE))))
    held = rules.select(key, F.explode(F.when(F.size(conditions) > 0, F.array_distinct(parts)).otherwise(F.array(F.lit("")))).alias("__piece"))
    rare = held.join(held.groupBy("__piece").agg(F.count("*").alias("__rules")), "__piece").groupBy(key).agg(
        F.min_by("__piece", F.struct("__rules", "__piece")).alias("__piece"))
    return rules.join(rare, key)


def containing(texts: DataFrame, text: str, filed: DataFrame, conditions: str, fits: Column) -> DataFrame:
    """Pairs of a text and a filed rule whose conditions it contains, where ``fits`` holds. Each pair comes once."""
    looked = texts.withColumn("__under", F.explode(text_pieces(F.col(text))))
    return looked.join(filed, (F.col("__under") == F.col("__piece")) & fits
                       & F.forall(conditions, lambda c: F.col(text).contains(c))).drop("__under", "__piece")


def best_hold_rule(reasons: DataFrame, rules: DataFrame) -> DataFrame:
    """Best hold-type rule per distinct (line, kind, reason): most specific, then lowest id."""
    keys = reasons.select("line", "kind", "reason").distinct()
    # Of rules with the same test only the first can win.
    same = ["__h_line", "__h_type", "__h_conds", "__h_spec"]
    first = prepared_hold_rules(rules).withColumn("__h_conds", F.array_sort(F.array_distinct("__h_conds"))).groupBy(*same).agg(
        F.min(F.struct("__h_id", "__h_name")).alias("__first")).select(*same, "__first.*")
    fits = ((F.col("__h_line").isNull() | (F.col("__h_line") == F.col("line")))
            & (F.col("__h_type").isNull() | (F.col("__h_type") == F.col("kind"))))
    matched = containing(keys, "reason", file_rules(first, "__h_conds", "__h_id"), "__h_conds", fits)
    return matched.groupBy("line", "kind", "reason").agg(
        F.max_by(F.struct(F.col("__h_id").alias("rule_id"), F.col("__h_name").alias("type_name")),
                 F.struct(F.col("__h_spec"), -F.col("__h_id"))).alias("__best"),
    ).select("line", "kind", "reason", F.col("__best.rule_id").alias("rule_id"),
             F.col("__best.type_name").alias("type_name"))


def _kind_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per (row, issue kind with a record and a non-empty reason)."""
    items = F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(k).alias("kind"), F.col(reason).alias("reason"),
                 F.col(age).isNotNull().alias("present"))
        for i, (k, age, reason) in enumerate(KIND_ORDER)
    ])
    ex = rows.select(*key, "line", F.explode(items).alias("__k"))
    return ex.select(*key, "line", "__k.*").where(
        F.col("present") & F.col("reason").isNotNull() & (F.col("reason") != ""))


def hold_type_join(rows: DataFrame, rules: DataFrame,
                   key=("snapshot_at", "lot_id", "order_seq")) -> DataFrame:
    """Hold-type label of each snapshot row: the first kind (hold, FTP, exception) with a match."""
    key = list(key)
    kinds = _kind_rows(rows, key)
    best = best_hold_rule(kinds, rules)
    hits = kinds.join(best, ["line", "kind", "reason"])
    first = hits.groupBy(*key).agg(
        F.min_by(F.struct("kind", "rule_id", "type_name"), F.col("ord")).alias("__h"))
    out = rows.select(*key).join(first, key, "left")
    return out.select(*key, F.col("__h.kind").alias("kind"), F.col("__h.rule_id").alias("rule_id"),
                      F.col("__h.type_name").alias("type_name"))


def issue_reason_rows(rows: DataFrame, key=("snapshot_at", "lot_id", "order_seq")) -> DataFrame:
    """The one reason a held or blocked row is labelled by, with its kind.

    `HOLD` lots use the hold reason; `BLOCKED` lots the exception reason if there is
    an exception, else the FTP reason if there is an FTP record.
    """
    st = F.col("lot_status")
    kind = (F.when(st == "HOLD", F.lit("HOLD"))
            .when((st == "BLOCKED") & F.col("exception").isNotNull(), F.lit("EXCEPTION"))
            .when((st == "BLOCKED") & F.col("ftp").isNotNull(), F.lit("FTP")))
    reason = (F.when(kind == "HOLD", F.col("hold_reason"))
              .when(kind == "EXCEPTION", F.col("exception_reason"))
              .when(kind == "FTP", F.col("ftp_reason")))
    return rows.select(*key, "line", kind.alias("kind"), reason.alias("reason")).where(F.col("kind").isNotNull())


def first_keyword(reasons: DataFrame, cause_rules: DataFrame) -> DataFrame:
    """Per distinct (kind, reason): the label of the first keyword rule, by sort_no then id.

    The keyword must occur in the trimmed reason; the label is taken even when NULL.
    """
    keys = reasons.where(F.col("reason").isNotNull()).select("kind", "reason", F.trim("reason").alias("__text")).distinct()
    r = cause_rules.where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).select(
        F.col("category").alias("__c_cat"), F.array("keyword").alias("__c_kw"), F.col("label").alias("__c_label"),
        F.col("sort_no").alias("__c_sort"), F.col("id").alias("__c_id"))
    matched = containing(keys, "__text", file_rules(r, "__c_kw", "__c_id"), "__c_kw", F.col("__c_cat") == F.col("kind"))
    return matched.groupBy("kind", "reason").agg(
        F.min_by(F.struct(F.col("__c_label").alias("label")), F.struct("__c_sort", "__c_id")).alias("__kw"))


def reason_labels(reasons: DataFrame, hold_rules: DataFrame, cause_rules: DataFrame,
                  key=("snapshot_at", "lot_id", "order_seq"), width: int = 40) -> DataFrame:
    """Third-level cause label: hold-type rule, keyword rule, first characters, UNCLASSIFIED."""
    key = list(key)
    nonempty = reasons.where(F.col("reason").isNotNull() & (F.col("reason") != ""))
    best = best_hold_rule(nonempty, hold_rules).select(
        "line", "kind", "reason", F.col("type_name").alias("__rule_label"), F.lit(True).alias("__rule_hit"))
    kw = first_keyword(reasons, cause_rules)
    out = (reasons.join(best, ["line", "kind", "reason"], "left")
           .join(kw, ["kind", "reason"], "left"))
    trimmed = F.trim("reason")
    text = F.when(trimmed != "", F.left(trimmed, F.lit(width)))
    label = (F.when(F.col("__rule_hit"), F.col("__rule_label"))
             .when(F.col("__kw").isNotNull(), F.col("__kw.label"))
             .when(text.isNotNull(), text)
             .otherwise(F.lit(UNCLASSIFIED)))
    source = (F.when(F.col("__rule_hit"), F.lit("rule"))
              .when(F.col("__kw").isNotNull(), F.lit("keyword"))
              .when(text.isNotNull(), F.lit("text"))
              .otherwise(F.lit("none")))
    return out.select(*key, "line", "kind", "reason", label.alias("label"), source.alias("source"))


MODULE_KEYS = ("line", "proc_id", "layer_id", "step_seq")

# Ranges that a module rule tests: the row's column, and the rule's first and last value.
RANGES = (("layer_id", "start_layer", "end_layer"), ("step_seq", "start_stepseq", "end_stepseq"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once for a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _cuts_up_to(cuts: Column, value: Column) -> Column:
    """How many of the sorted ``cuts`` are no greater than ``value``, by halving."""
    def halve(v):
        return F.aggregate(F.array(*[F.lit(1 << k) for k in reversed(range(24))]), F.lit(0), lambda found, width: F.when(
            (found + width <= F.size(cuts)) & (F.try_element_at(cuts, found + width) <= v), found + width).otherwise(found))

    return _once(value, halve)


def _block(axis: str, level: Column | int, place: Column | int) -> Column:
    return F.struct(F.lit(axis).alias("axis"), F.lit(level).cast("int").alias("level"), F.lit(place).cast("int").alias("place"))


def _place(cuts: Column, value: Column) -> Column:
    """Where ``value`` lies among the sorted ``cuts``: odd numbers are cuts, even ones lie between them."""
    return _once(value, lambda v: _once(_cuts_up_to(cuts, v), lambda n: 2 * n - F.when(F.get(cuts, n - 1) == v, 1).otherwise(0)))


def _levels(cuts: Column) -> Column:
    """Block sizes as powers of two, up to one that nearly holds the whole axis."""
    return F.sequence(F.lit(0), F.length(F.bin(2 * F.size(cuts) + 1)) - 1)


def _covering(axis: str, cuts: Column, low: Column, high: Column) -> Column:
    """The fewest blocks that hold the values from ``low`` to ``high`` and no others; NULL is open."""
    first = F.when(low.isNull(), 0).otherwise(_place(cuts, low))
    end = F.when(high.isNull(), 2 * F.size(cuts)).otherwise(_place(cuts, high)) + 1

    def blocks(ends):
        def of_size(k):
            # Of the blocks of this size from a to b, those that are no half of a larger one in the range.
            a, b = _shift(ends["first"] - 1, k) + 1, _shift(ends["end"], k)
            outer = F.array(F.when((a < b) & (a % 2 == 1), a), F.when((a < b) & (b % 2 == 1), b - 1))
            return F.transform(F.filter(outer, lambda place: place.isNotNull()), lambda place: _block(axis, k, place))

        return F.flatten(F.transform(_levels(cuts), of_size))

    return _once(F.struct(first.alias("first"), end.alias("end")), blocks)


def _shift(place: Column, level: Column) -> Column:
    return F.floor(place / F.pow(F.lit(2), level)).cast("int")


def _around(axis: str, cuts: Column, value: Column) -> Column:
    """The blocks of every size that ``value`` lies in."""
    return _once(_place(cuts, value), lambda place: F.transform(_levels(cuts), lambda k: _block(axis, k, _shift(place, k))))


def range_cuts(rules: DataFrame) -> DataFrame:
    """One row: the sorted bounds of each range as numbers (``n0``, ``n1``) and as texts (``t0``, ``t1``).

    Its size is that of the rule table, which people edit by hand.
    """
    bounds = [F.array(blank_to_null(lo), blank_to_null(hi)) for _, lo, hi in RANGES]
    flat = lambda sets: F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_set(sets)), lambda x: x.isNotNull())))
    return rules.agg(*[flat(b).alias(f"t{i}") for i, b in enumerate(bounds)],
                     *[flat(F.transform(b, number_of)).alias(f"n{i}") for i, b in enumerate(bounds)])


def rule_blocks(i: int) -> tuple[Column, Column]:
    """Blocks of a rule on range ``i``, and the share of the axis that it covers.

    Values and bounds compare as numbers if all are numbers, else as texts. So every range is
    filed among texts for values that are texts, and for numbers among numbers if its bounds
    are numbers, else among texts too, but apart.
    """
    low, high = (blank_to_null(c) for c in RANGES[i][1:])
    ln, hn, cuts, texts = number_of(low), number_of(high), F.col(f"n{i}"), F.col(f"t{i}")
    numeric = (low.isNull() | ln.isNotNull()) & (high.isNull() | hn.isNotNull())
    width = lambda c, lo, hi: (F.when(hi.isNull(), F.size(c)).otherwise(_cuts_up_to(c, hi))
                               - F.when(lo.isNull(), 0).otherwise(_cuts_up_to(c, lo)) + 1) / (F.size(c) + 1)
    blocks = F.concat(_covering(f"text{i}", texts, low, high), F.when(numeric, _covering(f"number{i}", cuts, ln, hn)).otherwise(
        _covering(f"mixed{i}", texts, low, high)))
    share = F.when(low.isNull() & high.isNull(), F.lit(2.0)).when(numeric, width(cuts, ln, hn)).otherwise(width(texts, low, high))
    return blocks, share


def value_blocks(i: int) -> Column:
    """Blocks of range ``i`` under which a row's value finds all rules that cover it."""
    value = F.trim(RANGES[i][0])
    number = number_of(value)
    cuts, texts = F.col(f"n{i}"), F.col(f"t{i}")
    return F.when(value.isNull(), F.array()).when(number.isNull(), _around(f"text{i}", texts, value)).otherwise(
        F.concat(_around(f"number{i}", cuts, number), _around(f"mixed{i}", texts, value)))


# A rule that is open on both ranges fits every value, and every value looks here.
ANYWHERE = ("open", 0, 0)


def file_ranges(rules: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rules filed under the blocks (``__at``) of the range of which they cover less.

    Values in these blocks lie in that range, so only the rule's other range is left to test.
    Of rules that are alike in a block, line, process and other range, only the one that wins is kept.
    """
    (layers, layer_share), (steps, step_share) = rule_blocks(0), rule_blocks(1)
    by_layer = F.col("__ls") <= F.col("__ss")
    filed = attach_scalars(rules, cuts).withColumns({"__ls": layer_share, "__ss": step_share}).withColumn("__at", F.explode(
        F.when((F.col("__ls") > 1) & (F.col("__ss") > 1), F.array(_block(*ANYWHERE))).when(by_layer, layers).otherwise(steps)))
    left = [F.when(other, F.col(c)).alias(f"__m_{c}") for (_, *ends), other in zip(RANGES, (~by_layer, by_layer)) for c in ends]
    return filed.groupBy("__at", F.col("line").alias("__m_line"), F.col("proc_id").alias("__m_proc_id"), *left).agg(
        F.max(F.struct("spec", "won")).alias("__m_best"))


def module_join(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Module of each row by the most specific covering rule, then the highest id.

    Rules test an optional line and process and inclusive layer and step ranges
    (numeric when all parse, else text; blank bounds open).
    """
    keys = rows.select(*MODULE_KEYS).distinct()
    six = ("line", "proc_id", "start_layer", "end_layer", "start_stepseq", "end_stepseq")
    # Of rules with the same test only the last can win.
    r = rules.select("id", *[blank_to_null(c).alias(c) for c in six], "module1", F.coalesce("module2", "module1").alias("module2"))
    r = r.groupBy(*six).agg(F.max(F.struct("id", "module1", "module2")).alias("won")).withColumn(
        "spec", reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in six]))
    cuts = range_cuts(r)
    looked = attach_scalars(keys, cuts).withColumn("__in", F.explode(
        F.concat(F.array(_block(*ANYWHERE)), value_blocks(0), value_blocks(1)))).select(*MODULE_KEYS, "__in")
    fits = reduce(Column.__and__, [in_range(v, f"__m_{lo}", f"__m_{hi}") for v, lo, hi in RANGES])
    matched = rule_join(looked, file_ranges(r, cuts), [(c, f"__m_{c}") for c in ("line", "proc_id")], (F.col("__in") == F.col("__at")) & fits)
    best = matched.groupBy(*MODULE_KEYS).agg(F.max("__m_best").alias("__best"))
    won = F.col("__best.won")
    return join_null_safe(rows, best, MODULE_KEYS, "left").withColumns({
        "rule_id": won["id"], "module1": won["module1"], "module2": won["module2"]}).drop("__best")


def keep_lowest(rules: DataFrame, fields: Sequence[str], valid: Column) -> tuple[DataFrame, Observation]:
    """Of valid rules with equal ``fields`` the one of lowest id, and the numbers of ``kept`` and of ``all`` rules.

    The numbers are known once the rules are written; see ``distinct_counted``.
    """
    seen = Observation()
    groups = rules.groupBy(*fields).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("__n"))
    counted = groups.observe(seen, F.count_if(valid).alias("kept"), F.sum("__n").alias("all"))
    return counted.where(valid).select("id", *fields), seen


def clean_hold_rules(rules: DataFrame) -> tuple[DataFrame, Observation]:
    """Clean an edited hold-type rule table: trimmed, blanks NULL, type default ALL.

    Rows lacking a type name or every condition drop; identical rules keep the lowest id.
    """
    text = ("line", "type", "condition1", "condition2", "condition3", "type_name")
    trimmed = rules.select("id", *[blank_to_null(c).alias(c) for c in text]).withColumn(
        "type", F.upper(F.coalesce("type", F.lit("ALL"))))
    return keep_lowest(trimmed, text, F.col("type_name").isNotNull() & F.coalesce("condition1", "condition2", "condition3").isNotNull())


def clean_module_rules(rules: DataFrame) -> tuple[DataFrame, Observation]:
    """Clean an edited module rule table: trimmed, blanks NULL, ``module2`` by default ``module1``.

    Rows lacking ``module1`` drop; identical rules keep the lowest id.
    """
    text = ("line", "proc_id", "start_layer", "end_layer", "start_stepseq", "end_stepseq", "module1", "module2")
    trimmed = rules.select("id", *[blank_to_null(c).alias(c) for c in text]).withColumn("module2", F.coalesce("module2", "module1"))
    return keep_lowest(trimmed, text, F.col("module1").isNotNull())


def rule_wins(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with the rows (``won_rows``) and lots (``won_lots``) of ``rows`` whose module each decides."""
    won = module_join(rows, rules).where("rule_id IS NOT NULL").groupBy(F.col("rule_id").alias("id")).agg(
        F.count(F.lit(1)).alias("won_rows"), F.count_distinct("lot_id").alias("won_lots"))
    return rules.join(won, "id", "left").fillna(0, ["won_rows", "won_lots"])
