"""Cause jobs: rule labels of issue reasons, modules, the three-level cause and its reports.

A held or blocked lot's cause is a tree path: ``cause1`` (status), ``cause2`` (issue
kind, equipment, restriction, virtual step or area) and ``cause3`` (reason labels or
names of tools and chambers, several per lot). Reports split a lot evenly over its
``cause3`` names, and once more over the lot's own tools under each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, SHIFTS, UNCLASSIFIED, UNKNOWN_TOOL
from wipflow.functions.calendar import shift_start
from wipflow.functions.timestamps import ts_literal
from wipflow.functions.values import round_half_up, sorted_distinct
from wipflow.jobs.history import LATEST_CTES, blocked_tools_of, history, latest
from wipflow.operators import history as H
from wipflow.operators import rule_joins as RJ
from wipflow.operators.common import attach_scalars
from wipflow.sources.tables import read_table

ROW_KEY = ("snapshot_at", "lot_id", "order_seq")


def _rules(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "hold_type_rules"), read_table(spark, root, "cause_rules")


def hold_type_join(spark: SparkSession, root: str) -> DataFrame:
    """Hold-type label of every stored snapshot row's hold, FTP or exception reason."""
    rows = history(spark, root)
    return RJ.hold_type_join(rows, read_table(spark, root, "hold_type_rules")).select(
        "snapshot_at", "lot_id", "order_seq", "kind", "rule_id", "type_name")


# Hold-type rules prepared for matching (``hr``).
HOLD_RULE_CTES = """
hr AS (
  SELECT id, CASE WHEN line IS NOT NULL AND line <> '' THEN line END AS rline, upper(coalesce(type, 'ALL')) AS rtype,
         list_filter([condition1, condition2, condition3], lambda c: c IS NOT NULL AND c <> '') AS conds, type_name,
         len(list_filter([condition1, condition2, condition3], lambda c: c IS NOT NULL AND c <> ''))
           + CASE WHEN line IS NOT NULL AND line <> '' THEN 1 ELSE 0 END
           + CASE WHEN upper(coalesce(type, 'ALL')) <> 'ALL' THEN 1 ELSE 0 END AS spec
  FROM hold_type_rules)
"""


def _hold_match_sql(reason: str, kind: str, line: str) -> str:
    return (f"(hr.rtype = 'ALL' OR hr.rtype = {kind}) AND (hr.rline IS NULL OR hr.rline = {line}) "
            f"AND len(list_filter(hr.conds, lambda c: NOT contains({reason}, c))) = 0")


HOLD_TYPE_JOIN_SQL = f"""WITH {HOLD_RULE_CTES},
k AS (
  SELECT snapshot_at, lot_id, order_seq, line, 0 AS ord, 'HOLD' AS kind, hold_reason AS reason FROM wip_history WHERE hold IS NOT NULL
  UNION ALL SELECT snapshot_at, lot_id, order_seq, line, 1, 'FTP', ftp_reason FROM wip_history WHERE ftp IS NOT NULL
  UNION ALL SELECT snapshot_at, lot_id, order_seq, line, 2, 'EXCEPTION', exception_reason FROM wip_history WHERE exception IS NOT NULL),
m AS (
  SELECT k.snapshot_at, k.lot_id, k.order_seq, k.ord, k.kind, arg_max(hr.id, (hr.spec, -hr.id)) AS rule_id,
         arg_max(hr.type_name, (hr.spec, -hr.id)) AS type_name
  FROM k JOIN hr ON {_hold_match_sql('k.reason', 'k.kind', 'k.line')}
  WHERE k.reason IS NOT NULL AND k.reason <> ''
  GROUP BY ALL),
f AS (SELECT snapshot_at, lot_id, order_seq, arg_min(kind, ord) AS kind, arg_min(rule_id, ord) AS rule_id,
             arg_min(type_name, ord) AS type_name FROM m GROUP BY ALL)
SELECT w.snapshot_at, w.lot_id, w.order_seq, f.kind, f.rule_id, f.type_name
FROM wip_history w LEFT JOIN f USING (snapshot_at, lot_id, order_seq)
"""


def reason_label(spark: SparkSession, root: str) -> DataFrame:
    """Third-level cause label of each held or blocked stored row's reason, with its source."""
    hold_rules, cause_rules = _rules(spark, root)
    reasons = RJ.issue_reason_rows(history(spark, root))
    return RJ.reason_labels(reasons, hold_rules, cause_rules).select(
        "snapshot_at", "lot_id", "order_seq", "kind", "label", "source")


REASON_LABEL_SQL = f"""WITH {HOLD_RULE_CTES},
r AS (
  SELECT snapshot_at, lot_id, order_seq, line,
         CASE WHEN lot_status = 'HOLD' THEN 'HOLD' WHEN lot_status = 'BLOCKED' AND exception IS NOT NULL THEN 'EXCEPTION'
              WHEN lot_status = 'BLOCKED' AND ftp IS NOT NULL THEN 'FTP' END AS kind,
         CASE WHEN lot_status = 'HOLD' THEN hold_reason WHEN lot_status = 'BLOCKED' AND exception IS NOT NULL THEN exception_reason
              WHEN lot_status = 'BLOCKED' AND ftp IS NOT NULL THEN ftp_reason END AS reason
  FROM wip_history),
r2 AS (SELECT * FROM r WHERE kind IS NOT NULL),
hm AS (SELECT r2.snapshot_at, r2.lot_id, r2.order_seq, arg_max(hr.type_name, (hr.spec, -hr.id)) AS lbl
       FROM r2 JOIN hr ON {_hold_match_sql('r2.reason', 'r2.kind', 'r2.line')}
       WHERE r2.reason IS NOT NULL AND r2.reason <> '' GROUP BY ALL),
km AS (SELECT r2.snapshot_at, r2.lot_id, r2.order_seq, arg_min(c.label, (c.sort_no, c.id)) AS lbl, true AS hit
       FROM r2 JOIN cause_rules c ON c.category = r2.kind AND c.keyword IS NOT NULL AND c.keyword <> ''
         AND contains(trim(r2.reason), c.keyword) GROUP BY ALL)
SELECT r2.snapshot_at, r2.lot_id, r2.order_seq, r2.kind,
  CASE WHEN hm.lot_id IS NOT NULL THEN hm.lbl WHEN km.hit THEN km.lbl
       WHEN trim(r2.reason) <> '' THEN left(trim(r2.reason), 40) ELSE 'UNCLASSIFIED' END AS label,
  CASE WHEN hm.lot_id IS NOT NULL THEN 'rule' WHEN km.hit THEN 'keyword'
       WHEN trim(r2.reason) <> '' THEN 'text' ELSE 'none' END AS source
FROM r2 LEFT JOIN hm USING (snapshot_at, lot_id, order_seq) LEFT JOIN km USING (snapshot_at, lot_id, order_seq)
"""


def module_join(spark: SparkSession, root: str) -> DataFrame:
    """Process module of every stored row by the most specific covering rule."""
    rows = history(spark, root).select(*ROW_KEY, "line", "proc_id", "layer_id", "step_seq")
    return RJ.module_join(rows, read_table(spark, root, "module_rules")).select(
        *ROW_KEY, "rule_id", "module1", "module2")


def _range_sql(v: str, lo: str, hi: str) -> str:
    tv, tl, th = f"trim({v})", f"nullif(trim({lo}), '')", f"nullif(trim({hi}), '')"
    num = (f"(TRY_CAST({tv} AS DOUBLE) IS NOT NULL AND ({tl} IS NULL OR TRY_CAST({tl} AS DOUBLE) IS NOT NULL) "
           f"AND ({th} IS NULL OR TRY_CAST({th} AS DOUBLE) IS NOT NULL))")
    fits_num = (f"(({tl} IS NULL OR TRY_CAST({tv} AS DOUBLE) >= TRY_CAST({tl} AS DOUBLE)) AND "
                f"({th} IS NULL OR TRY_CAST({tv} AS DOUBLE) <= TRY_CAST({th} AS DOUBLE)))")
    fits_txt = f"(({tl} IS NULL OR {tv} >= {tl}) AND ({th} IS NULL OR {tv} <= {th}))"
    return (f"(CASE WHEN {v} IS NULL THEN {tl} IS NULL AND {th} IS NULL "
            f"WHEN {num} THEN {fits_num} ELSE {fits_txt} END)")


MODULE_JOIN_SQL = f"""
WITH mr AS (
  SELECT *, (CASE WHEN nullif(trim(line), '') IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN nullif(trim(proc_id), '') IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN nullif(trim(start_layer), '') IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN nullif(trim(end_layer), '') IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN nullif(trim(start_stepseq), '') IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN nullif(trim(end_stepseq), '') IS NOT NULL THEN 1 ELSE 0 END) AS spec
  FROM module_rules),
m AS (
  SELECT w.snapshot_at, w.lot_id, w.order_seq, arg_max(mr.id, (mr.spec, mr.id)) AS rule_id,
         arg_max(mr.module1, (mr.spec, mr.id)) AS module1, arg_max(coalesce(mr.module2, mr.module1), (mr.spec, mr.id)) AS module2
  FROM wip_history w JOIN mr
    ON (nullif(trim(mr.line), '') IS NULL OR trim(mr.line) = w.line)
   AND (nullif(trim(mr.proc_id), '') IS NULL OR trim(mr.proc_id) = w.proc_id)
   AND {_range_sql('w.layer_id', 'mr.start_layer', 'mr.end_layer')}
   AND {_range_sql('w.step_seq', 'mr.start_stepseq', 'mr.end_stepseq')}
  GROUP BY ALL)
SELECT w.snapshot_at, w.lot_id, w.order_seq, m.rule_id, m.module1, m.module2
FROM wip_history w LEFT JOIN m USING (snapshot_at, lot_id, order_seq)
"""


RECLASSIFY_SNAPSHOT_SQL = f"""WITH {LATEST_CTES}, {HOLD_RULE_CTES},
k AS (
  SELECT snapshot_at, lot_id, order_seq, line, 0 AS ord, 'HOLD' AS kind, hold_reason AS reason FROM lat WHERE hold IS NOT NULL
  UNION ALL SELECT snapshot_at, lot_id, order_seq, line, 1, 'FTP', ftp_reason FROM lat WHERE ftp IS NOT NULL
  UNION ALL SELECT snapshot_at, lot_id, order_seq, line, 2, 'EXCEPTION', exception_reason FROM lat WHERE exception IS NOT NULL),
m AS (SELECT k.lot_id, k.order_seq, k.ord, arg_max(hr.type_name, (hr.spec, -hr.id)) AS type_name
      FROM k JOIN hr ON {_hold_match_sql('k.reason', 'k.kind', 'k.line')}
      WHERE k.reason IS NOT NULL AND k.reason <> '' GROUP BY ALL),
f AS (SELECT lot_id, order_seq, arg_min(type_name, ord) AS type_name FROM m GROUP BY ALL),
d AS (SELECT lot_id, arg_min(type_name, order_seq) AS detail FROM f WHERE type_name IS NOT NULL GROUP BY lot_id)
SELECT lat.snapshot_at, lat.lot_id, lat.order_seq, d.detail AS cause_detail FROM lat LEFT JOIN d USING (lot_id)
"""


# --- the three-level cause -------------------------------------------------------------


def _virtual(rows_cur: DataFrame) -> Column:
    names = F.coalesce(F.col("eqpline"), F.array())
    return (F.coalesce(F.upper("recipe_id").contains("WAIT"), F.lit(False))
            | F.coalesce(F.upper("step_seq").contains("WAIT"), F.lit(False))
            | F.exists(names, lambda x: F.coalesce(F.upper(x).contains("WAIT"), F.lit(False))))


def cause_lots(rows: DataFrame, hold_rules: DataFrame, cause_rules: DataFrame) -> DataFrame:
    """One row per held, blocked or waiting lot of each snapshot with its three-level cause.

    Lot values come from the current row, falling back to the lot's other rows (a
    lot blocked by a later block step takes its cause from that step). A waiting lot
    that some tool could still take is put under the tools and chambers that are
    blocked. ``tools`` are the lot's own. Reason labels are joined on distinct (line,
    kind, reason) keys.
    """
    flags = blocked_tools_of(rows).select(*ROW_KEY, "blocked", "free_cnt", "all_blocked", "partial")
    r = rows.join(flags, list(ROW_KEY), "left").withColumn("__virtual", _virtual(rows))
    cur = F.col("is_current")
    tools = sorted_distinct(F.col("eqpline"))

    def of_current(c: str) -> Column:
        return F.coalesce(F.min(F.when(cur, F.col(c))), F.min(c)).alias(c)

    g = r.groupBy("snapshot_at", "lot_id").agg(
        F.min("line").alias("line"), F.min("lot_status").alias("lot_status"), F.min("qty").alias("qty"),
        F.min("event_age_days").alias("event_age_days"),
        *[of_current(c) for c in ("area", "hold", "exception", "ftp", "hold_reason", "exception_reason", "ftp_reason")],
        F.bool_or(F.coalesce(F.size("down") > 0, F.lit(False))).alias("__down"),
        F.bool_or(F.coalesce(F.size("tip") > 0, F.lit(False))).alias("__tip"),
        F.bool_or(cur & F.col("__virtual")).alias("__virtual"),
        F.bool_or(cur & (F.size("blocked") > 0) & (F.col("free_cnt") > 0)).alias("__partial"),
        F.max(F.when(cur, F.col("blocked"))).alias("__blocked"),
        F.max(F.when(cur, tools)).alias("__tools_cur"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(tools)))).alias("__tools_all"),
    ).where(F.col("lot_status").isin("HOLD", "BLOCKED", "WAIT"))
    tools_l = F.when(F.size(F.coalesce("__tools_cur", F.array())) > 0, F.col("__tools_cur")).otherwise(
        F.col("__tools_all"))
    tool_names = F.when(F.size(tools_l) > 0, tools_l).otherwise(F.array(F.lit(UNKNOWN_TOOL)))
    st = F.col("lot_status")
    kind = (F.when(st == "HOLD", "HOLD").when((st == "BLOCKED") & F.col("exception").isNotNull(), "EXCEPTION")
            .when((st == "BLOCKED") & F.col("ftp").isNotNull(), "FTP"))
    g = g.withColumn("kind", kind).withColumn(
        "reason", F.when(kind == "HOLD", F.col("hold_reason")).when(kind == "EXCEPTION", F.col("exception_reason"))
        .when(kind == "FTP", F.col("ftp_reason")))
    labels = RJ.reason_labels(
        g.where(F.col("kind").isNotNull()).select("line", "kind", "reason").distinct(), hold_rules, cause_rules,
        key=()).select(F.col("line").alias("__l_line"), F.col("kind").alias("__l_kind"),
                       F.col("reason").alias("__l_reason"), F.col("label").alias("__label")).distinct()
    g = g.join(labels, F.col("line").eqNullSafe(F.col("__l_line")) & (F.col("kind") == F.col("__l_kind"))
               & F.col("reason").eqNullSafe(F.col("__l_reason")), "left").drop("__l_line", "__l_kind", "__l_reason")
    area = F.coalesce(F.col("area"), F.lit(UNCLASSIFIED))
    cause1 = F.when(st == "HOLD", "HOLD").when(st == "BLOCKED", "BLOCKED").when(
        F.col("__virtual"), "BLOCKED").otherwise("BOTTLENECK")
    cause2 = (F.when(st == "HOLD", F.lit(None).cast("string"))
              .when(kind == "EXCEPTION", "EXCEPTION").when(kind == "FTP", "FTP")
              .when((st == "BLOCKED") & F.col("__down"), "EQUIPMENT")
              .when((st == "BLOCKED") & F.col("__tip"), "RESTRICTION")
              .when(F.col("__virtual"), "VIRTUAL_STEP")
              .when(st == "BLOCKED", "OTHER")
              .otherwise(area))
    cause3 = (F.when(kind.isNotNull(), F.array(F.col("__label")))
              .when((st == "BLOCKED") & (F.col("__down") | F.col("__tip")), tool_names)
              .when(F.col("__virtual"), F.array(F.lit("VIRTUAL_STEP")))
              .when(st == "BLOCKED", F.array(F.lit(UNCLASSIFIED)))
              .when(F.coalesce(F.col("__partial"), F.lit(False)), F.col("__blocked"))
              .otherwise(tool_names))
    return g.select("snapshot_at", "lot_id", "line", "lot_status", "qty", "event_age_days",
                    cause1.alias("cause1"), cause2.alias("cause2"), cause3.alias("cause3"), tools_l.alias("tools"))


def tree_cause(spark: SparkSession, root: str) -> DataFrame:
    """Three-level cause of every waiting, blocked or held lot of every stored snapshot."""
    hold_rules, cause_rules = _rules(spark, root)
    return cause_lots(history(spark, root), hold_rules, cause_rules).drop("tools")


def _latest_causes(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    hold_rules, cause_rules = _rules(spark, root)
    return cause_lots(latest(spark, root) if rows is None else rows, hold_rules, cause_rules)


def _level4(lots: DataFrame) -> DataFrame:
    """Level-3 rows split once more over the lot's tools that the name covers, or over all of them."""
    under = F.filter("tools", lambda t: t.startswith(F.col("cause3_name")))
    tools = F.when(F.size(under) > 0, under).otherwise(F.col("tools"))
    eligible = (F.col("cause1").isin("BLOCKED", "BOTTLENECK") & (F.col("cause3_name") != UNKNOWN_TOOL)
                & (F.size("tools") > 0))
    return lots.where(eligible).withColumn("__under", tools).select(
        "*", F.explode("__under").alias("cause4"), (F.col("share") / F.size("__under")).alias("share4"))


def cause_tree(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Lots, wafers and mean event age of the latest snapshot at four cause levels.

    Levels 1 and 2 count a lot once, level 3 splits it evenly over its names and
    level 4 again over the lot's tools under each. Mean age is unweighted.
    """
    lots = _latest_causes(spark, root, rows)
    qty = F.coalesce("qty", F.lit(0)).cast("double")
    l12 = lots.select("line", "cause1", "cause2", "cause3", "tools", "event_age_days", qty.alias("q"),
                      "lot_id")
    lvl3 = l12.select("*", F.posexplode("cause3").alias("__i", "cause3_name")).withColumn(
        "share", F.lit(1.0) / F.size("cause3"))
    lvl4 = _level4(lvl3)

    def agg(df: DataFrame, level: int, keys: list[str], share: str | None) -> DataFrame:
        w = F.col(share) if share else F.lit(1.0)
        out = df.groupBy(*keys).agg(
            F.sum(w).alias("lots"), F.sum(w * F.col("q")).alias("wafers"),
            F.avg("event_age_days").alias("mean_age"))
        names = {"cause2": F.lit(None).cast("string"), "cause3": F.lit(None).cast("string"),
                 "cause4": F.lit(None).cast("string")}
        for k in keys:
            names.pop(k if k != "cause3_name" else "cause3", None)
        cols = [F.lit(level).alias("level"), "cause1"]
        cols.append(F.col("cause2") if "cause2" in keys else names["cause2"].alias("cause2"))
        cols.append(F.col("cause3_name").alias("cause3") if "cause3_name" in keys else F.lit(None).cast("string").alias("cause3"))
        cols.append(F.col("cause4") if "cause4" in keys else F.lit(None).cast("string").alias("cause4"))
        return out.select(*cols, "lots", "wafers", round_half_up(F.col("mean_age"), 1).alias("mean_age"))

    parts = [
        agg(l12, 1, ["cause1"], None),
        agg(l12, 2, ["cause1", "cause2"], None),
        agg(lvl3, 3, ["cause1", "cause2", "cause3_name"], "share"),
        agg(lvl4, 4, ["cause1", "cause2", "cause3_name", "cause4"], "share4"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cause_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The whole cause tree of the latest snapshot at full weight, with child counts and leaf flags."""
    lots = _latest_causes(spark, root).select(
        "lot_id", "cause1", "cause2", F.explode_outer("cause3").alias("cause3"), F.coalesce("qty", F.lit(0)).alias("q"))
    nodes = lots.select(F.lit(1).alias("level"), "cause1", F.lit(None).cast("string").alias("cause2"),
                        F.lit(None).cast("string").alias("cause3"), "lot_id", "q").unionByName(
        lots.select(F.lit(2).alias("level"), "cause1", "cause2", F.lit(None).cast("string").alias("cause3"),
                    "lot_id", "q")).unionByName(
        lots.select(F.lit(3).alias("level"), "cause1", "cause2", "cause3", "lot_id", "q"))
    counts = nodes.groupBy("level", "cause1", "cause2", "cause3").agg(
        F.count_distinct("lot_id").cast("long").alias("lots"))
    wafers = nodes.dropDuplicates(["level", "cause1", "cause2", "cause3", "lot_id"]).groupBy(
        "level", "cause1", "cause2", "cause3").agg(F.sum("q").cast("long").alias("wafers"))
    keys4 = ("level", "cause1", "cause2", "cause3")
    out = counts.join(wafers, [counts[c].eqNullSafe(wafers[c]) for c in keys4], "left").select(
        *[counts[c] for c in keys4], "lots", "wafers")
    parent = nodes.select(
        (F.col("level") - 1).alias("level"), "cause1",
        F.when(F.col("level") == 3, F.col("cause2")).alias("cause2"),
        F.lit(None).cast("string").alias("cause3"),
        F.when(F.col("level") == 2, F.coalesce("cause2", F.lit("-"))).otherwise(
            F.coalesce("cause3", F.lit("-"))).alias("__child")).where(F.col("level") >= 1)
    kids = parent.groupBy("level", "cause1", "cause2", "cause3").agg(
        F.count_distinct("__child").cast("long").alias("child_cnt"))
    keys = [out[c].eqNullSafe(kids[c]) for c in ("level", "cause1", "cause2", "cause3")]
    j = out.join(kids, keys, "left").select(
        out["level"], out["cause1"], out["cause2"], out["cause3"], "lots", "wafers",
        F.coalesce(kids["child_cnt"], F.lit(0)).alias("child_cnt"))
    return j.withColumn("is_leaf", (F.col("level") == 3) | (F.col("child_cnt") == 0))


def top_causes(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Top ``k`` children of every cause-tree node by wafers then name, with the full child count.

    Level-4 children are shown only where there are two or more.
    """
    tree = cause_tree(spark, root)
    child = (F.when(F.col("level") == 1, F.col("cause1")).when(F.col("level") == 2, F.col("cause2"))
             .when(F.col("level") == 3, F.col("cause3")).otherwise(F.col("cause4")))
    parent = F.concat_ws(" / ", *[F.when(F.col("level") > i, F.coalesce(F.col(f"cause{i}"), F.lit("-")))
                                  for i in (1, 2, 3)])
    t = tree.withColumn("child", child).withColumn("parent", parent)
    w = Window.partitionBy("level", "parent")
    t = t.withColumn("child_cnt", F.count(F.lit(1)).over(w)).where((F.col("level") < 4) | (F.col("child_cnt") >= 2))
    ranked = t.withColumn("rank", F.row_number().over(w.orderBy(F.col("wafers").desc(), F.col("child").asc_nulls_last())))
    return ranked.where(F.col("rank") <= k).select(
        "level", "parent", F.col("rank").cast("int"), "child", "lots", "wafers", "mean_age",
        F.col("child_cnt").cast("long"))


def cause_trend(spark: SparkSession, root: str, mode: str = "day", drill: str | None = None,
                shift: str = "GY", days: int = 7, top: int = 5, now=None) -> DataFrame:
    """Wafers per cause series at each point of a day's shifts, or of seven days at one shift.

    Points come from a calendar grid (the shifts of the latest stored day that have
    started by ``now``, plus the newest snapshot as ``NOW`` when it is of that day;
    or the ``days`` days ending there at one shift) left-joined to the stored
    snapshots, so missing points read 0. Series are `HOLD` and `BLOCKED`; drilling into `BLOCKED`
    gives its ``cause2`` values, any other drill the first ``cause3`` name at full weight.
    Only the ``top`` series with the most wafers over all points are kept (ties by
    name); the ranking runs over one row per series name.
    """
    now = now or DEFAULT_CONFIG.now
    rows = history(spark, root)
    hold_rules, cause_rules = _rules(spark, root)
    last_day = rows.agg(F.max("biz_date").alias("__day"), F.max("snapshot_at").alias("__latest"),
                        F.max_by("biz_date", "snapshot_at").alias("__latest_day"))
    if mode == "day":
        shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(s).alias("s")) for i, s in enumerate(SHIFTS)])
        grid = last_day.select(F.col("__day").alias("biz_date"), F.explode(shifts).alias("__s"))
        # Only shifts that have started by the clock are points.
        grid = grid.where(shift_start(F.col("biz_date"), F.col("__s.i")) <= ts_literal(now)).select(
            "biz_date", F.col("__s.s").alias("shift"))
    else:
        grid = last_day.select(F.explode(F.sequence(F.date_sub("__day", days - 1), F.col("__day"))).alias("biz_date"),
                               F.lit(shift).alias("shift"))
    points = rows.select("biz_date", "shift", "snapshot_at").groupBy("biz_date", "shift").agg(
        F.min("snapshot_at").alias("snapshot_at"))
    grid = grid.join(points, ["biz_date", "shift"], "left")
    if mode == "day":
        # The newest snapshot is the "now" point when it belongs to the day shown.
        live = last_day.where(F.col("__latest_day") == F.col("__day")).select(
            F.col("__day").alias("biz_date"), F.lit("NOW").alias("shift"), F.col("__latest").alias("snapshot_at"))
        grid = grid.unionByName(live)
    chosen = rows.join(F.broadcast(grid.where(F.col("snapshot_at").isNotNull()).select("snapshot_at")),
                       "snapshot_at", "left_semi")
    lots = H.collapse_lots(chosen).select("snapshot_at", "lot_id", F.coalesce("qty", F.lit(0)).alias("q"),
                                          "lot_status")
    causes = cause_lots(chosen, hold_rules, cause_rules).select("snapshot_at", "lot_id", "cause1", "cause2",
                                                                "cause3")
    j = lots.join(causes, ["snapshot_at", "lot_id"], "left")
    if drill is None:
        series = F.when(F.col("lot_status").isin("HOLD", "BLOCKED"), F.col("lot_status"))
    elif drill == "BLOCKED":
        series = F.when(F.col("cause1") == "BLOCKED", F.col("cause2"))
    else:
        series = F.when(F.col("cause1") == drill, F.element_at("cause3", 1))
    totals = j.groupBy("snapshot_at").agg(F.sum("q").cast("long").alias("total_wafers"))
    per = j.withColumn("series", series).where(F.col("series").isNotNull()).groupBy("snapshot_at", "series").agg(
        F.sum("q").cast("long").alias("wafers"))
    ranked = per.groupBy("series").agg(F.sum("wafers").alias("__t")).withColumn(
        "__r", F.row_number().over(Window.orderBy(F.col("__t").desc(), F.col("series").asc())))
    names = ranked.where(F.col("__r") <= top).select("series")
    series_grid = attach_series(grid, names)
    out = series_grid.join(per, ["snapshot_at", "series"], "left").join(totals, "snapshot_at", "left")
    return out.select("biz_date", "shift", "snapshot_at", "series", F.coalesce("wafers", F.lit(0)).alias("wafers"),
                      F.coalesce("total_wafers", F.lit(0)).alias("total_wafers"))


def attach_series(grid: DataFrame, names: DataFrame) -> DataFrame:
    """Every (point, series) pair: the series list is a handful of cause names."""
    arr = names.agg(F.collect_set("series").alias("__s"))
    return attach_scalars(grid, arr).select("biz_date", "shift", "snapshot_at", F.explode("__s").alias("series"))
