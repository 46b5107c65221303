"""Dashboard reports over stored snapshots: WIP, flow metrics, mixes, queues and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, REPORT_STATUSES
from wipflow.functions.values import round_half_up
from wipflow.jobs.history import (
    COLLAPSE_CTES, FLAT_CAUSE_CTES, LATEST_CTES, LOT_TURN_CTES, REPRESENTATIVE_CTES, flat_cause_of, history, latest,
    lot_move_rows,
)
from wipflow.jobs.moves import DAILY_MOVE_CTES, events
from wipflow.operators import history as H
from wipflow.operators import metrics as X
from wipflow.operators import moves as M
from wipflow.operators.common import attach_scalars, global_positions
from wipflow.operators.selection import IDLE_BINS, TURN_BINS, Selection, idle_bin, selection_filter, turn_bin
from wipflow.session import materialize, write_report
from wipflow.sources.tables import read_table


def daily_wip(spark: SparkSession, root: str) -> DataFrame:
    """Daily WIP per line from each day's representative snapshot."""
    return X.daily_wip(history(spark, root), DEFAULT_CONFIG).select(
        "biz_date", "line", "wip_qty", "wip_lots", "hold_qty", "hold_lots", "blocked_qty", "blocked_lots")


DAILY_WIP_CTES = f"""{REPRESENTATIVE_CTES}, {COLLAPSE_CTES},
dw AS (
  SELECT rep.biz_date, cl.line, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS wip_qty, count(*) AS wip_lots,
         CAST(coalesce(sum(coalesce(qty, 0)) FILTER (WHERE lot_status = 'HOLD'), 0) AS BIGINT) AS hold_qty,
         count(*) FILTER (WHERE lot_status = 'HOLD') AS hold_lots,
         CAST(coalesce(sum(coalesce(qty, 0)) FILTER (WHERE lot_status = 'BLOCKED'), 0) AS BIGINT) AS blocked_qty,
         count(*) FILTER (WHERE lot_status = 'BLOCKED') AS blocked_lots
  FROM cl JOIN rep ON cl.snapshot_at = rep.snapshot_at
  WHERE cl.lot_type IN ('PP', 'PB', 'PG') GROUP BY rep.biz_date, cl.line)
"""

DAILY_WIP_SQL = f"""WITH {DAILY_WIP_CTES}
SELECT * FROM dw
"""


def flow(spark: SparkSession, root: str) -> DataFrame:
    daily = M.daily_totals(M.shift_totals(M.lot_moves(events(spark, root))))
    return X.flow_metrics(X.daily_wip(history(spark, root), DEFAULT_CONFIG), daily)


def flow_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily moves, starting WIP, WIP turn, hold and blocked shares per line."""
    return flow(spark, root).select("biz_date", "line", "move_qty", "wip_qty", "wip_turn", "hold_pct", "blocked_pct")


FLOW_CTES = f"""{DAILY_WIP_CTES}, {DAILY_MOVE_CTES},
fm AS (
  SELECT coalesce(w.biz_date, m.biz_date) AS biz_date, coalesce(w.line, m.sys_line_id) AS line,
         CAST(m.move_qty AS BIGINT) AS move_qty, w.wip_qty,
         CASE WHEN w.wip_qty <> 0 THEN m.move_qty / w.wip_qty END AS wip_turn,
         CASE WHEN w.wip_qty <> 0 THEN 100.0 * w.hold_qty / w.wip_qty END AS hold_pct,
         CASE WHEN w.wip_qty <> 0 THEN 100.0 * w.blocked_qty / w.wip_qty END AS blocked_pct
  FROM dw w FULL OUTER JOIN dm m ON w.biz_date = m.biz_date AND w.line = m.sys_line_id)
"""

FLOW_METRICS_SQL = f"""WITH {FLOW_CTES}
SELECT * FROM fm
"""


def period_panel(spark: SparkSession, root: str) -> DataFrame:
    """Month, week and day means of each flow metric per line, ending at the metric's latest date."""
    return X.period_panel(flow(spark, root)).select("metric", "line", "bucket_kind", "label", "value")


PERIOD_PANEL_SQL = f"""WITH {FLOW_CTES},
pp_long AS (
  SELECT biz_date, line, metric, value FROM (
    UNPIVOT (SELECT biz_date, line, CAST(move_qty AS DOUBLE) AS move_qty, CAST(wip_qty AS DOUBLE) AS wip_qty,
                    CAST(wip_turn AS DOUBLE) AS wip_turn, CAST(hold_pct AS DOUBLE) AS hold_pct,
                    CAST(blocked_pct AS DOUBLE) AS blocked_pct FROM fm)
    ON move_qty, wip_qty, wip_turn, hold_pct, blocked_pct INTO NAME metric VALUE value)
  WHERE value IS NOT NULL),
pp_anchor AS (SELECT metric, max(biz_date) AS anchor FROM pp_long GROUP BY metric),
pp_buckets AS (
  SELECT metric, 'month' AS bucket_kind, strftime(s, '%Y-%m') AS label, s AS b_start, least(last_day(s), anchor) AS b_end
  FROM (SELECT metric, anchor, CAST(date_trunc('month', anchor) - k * INTERVAL 1 MONTH AS DATE) AS s
        FROM pp_anchor, range(3) r(k))
  UNION ALL
  SELECT metric, 'week', 'W' || lpad(CAST(CAST(floor((dayofyear(s + INTERVAL 6 DAY) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0'),
         s, least(CAST(s + INTERVAL 6 DAY AS DATE), anchor)
  FROM (SELECT metric, anchor, CAST(anchor - dayofweek(anchor) * INTERVAL 1 DAY - k * INTERVAL 7 DAY AS DATE) AS s
        FROM pp_anchor, range(4) r(k))
  UNION ALL
  SELECT metric, 'day', strftime(d, '%Y-%m-%d'), d, d
  FROM (SELECT metric, CAST(anchor - k * INTERVAL 1 DAY AS DATE) AS d FROM pp_anchor, range(7) r(k))),
pp_lines AS (SELECT DISTINCT metric, line FROM pp_long),
pp_means AS (
  SELECT l.metric, l.line, b.bucket_kind, b.label, avg(l.value) AS mean
  FROM pp_long l JOIN pp_buckets b ON b.metric = l.metric AND l.biz_date BETWEEN b.b_start AND b.b_end
  GROUP BY ALL)
SELECT g.metric, g.line, b.bucket_kind, b.label,
       CASE WHEN g.metric IN ('move_qty', 'wip_qty') THEN CAST(round(CAST(m.mean AS DECIMAL(38, 10)), 0) AS DOUBLE)
            ELSE CAST(round(CAST(m.mean AS DECIMAL(38, 10)), 1) AS DOUBLE) END AS value
FROM pp_lines g JOIN pp_buckets b ON b.metric = g.metric
LEFT JOIN pp_means m ON m.metric = g.metric AND m.line = g.line AND m.bucket_kind = b.bucket_kind AND m.label = b.label
"""


def _lots_latest(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    return H.collapse_lots(latest(spark, root) if rows is None else rows)


def status_mix(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Lots and wafers by line, lot type and status in the latest snapshot, with lot shares.

    Each lot is emitted twice (its own type and ``ALL``) and counted per status; the
    grid of groups and the fixed statuses is zero-filled by a left join.
    """
    lots = _lots_latest(spark, root, rows).select(
        "line", "lot_type", "lot_status", F.coalesce("qty", F.lit(0)).alias("q"))
    both = lots.withColumn("lot_type", F.explode(F.array(F.col("lot_type"), F.lit("ALL"))))
    counts = both.groupBy("line", "lot_type", "lot_status").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("q").alias("wafers"))
    totals = counts.groupBy("line", "lot_type").agg(F.sum("lots").alias("__group"))
    statuses = F.array(*[F.lit(s) for s in (*REPORT_STATUSES, "HOLD_BLOCKED")])
    grid = totals.select("line", "lot_type", "__group", F.explode(statuses).alias("status"))
    per = counts.withColumn("status", F.explode(F.when(
        F.col("lot_status").isin("HOLD", "BLOCKED"), F.array(F.col("lot_status"), F.lit("HOLD_BLOCKED"))
    ).otherwise(F.array(F.col("lot_status"))))).groupBy("line", "lot_type", "status").agg(
        F.sum("lots").alias("lots"), F.sum("wafers").alias("wafers"))
    out = grid.join(per, ["line", "lot_type", "status"], "left")
    lots_c = F.coalesce("lots", F.lit(0)).cast("long")
    pct = F.when(F.col("__group") > 0, round_half_up(lots_c * 100.0 / F.col("__group"), 1)).otherwise(F.lit(0.0))
    return out.select("line", "lot_type", "status", lots_c.alias("lots"),
                      F.coalesce("wafers", F.lit(0)).cast("long").alias("wafers"), pct.alias("pct"))


STATUS_MIX_SQL = f"""WITH {COLLAPSE_CTES},
l AS (SELECT line, lot_type, lot_status, coalesce(qty, 0) AS q FROM cl
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history)),
g AS (SELECT line, lot_type, lot_status, q FROM l UNION ALL SELECT line, 'ALL', lot_status, q FROM l),
t AS (SELECT line, lot_type, count(*) AS n FROM g GROUP BY ALL),
s AS (SELECT * FROM (VALUES ('RUN'), ('WAIT'), ('HOLD'), ('BLOCKED'), ('HOLD_BLOCKED')) v(status))
SELECT t.line, t.lot_type, s.status,
  (SELECT count(*) FROM g WHERE g.line = t.line AND g.lot_type = t.lot_type
     AND (g.lot_status = s.status OR (s.status = 'HOLD_BLOCKED' AND g.lot_status IN ('HOLD', 'BLOCKED')))) AS lots,
  CAST((SELECT coalesce(sum(q), 0) FROM g WHERE g.line = t.line AND g.lot_type = t.lot_type
     AND (g.lot_status = s.status OR (s.status = 'HOLD_BLOCKED' AND g.lot_status IN ('HOLD', 'BLOCKED')))) AS BIGINT) AS wafers,
  round(CAST(100.0 * (SELECT count(*) FROM g WHERE g.line = t.line AND g.lot_type = t.lot_type
     AND (g.lot_status = s.status OR (s.status = 'HOLD_BLOCKED' AND g.lot_status IN ('HOLD', 'BLOCKED')))) / t.n AS DECIMAL(38, 10)), 1) AS pct
FROM t, s
"""


def tool_queue_of(rows: DataFrame) -> DataFrame:
    """Each waiting or blocked lot split evenly over its distinct candidate tools."""
    cur = rows.where(F.col("is_current") & F.col("lot_status").isin("WAIT", "BLOCKED"))
    tools = F.array_distinct(F.filter(F.coalesce("eqpline", F.array()), lambda x: x.isNotNull()))
    per = cur.select("line", "qty", tools.alias("__tools")).where(F.size("__tools") > 0)
    ex = per.select("line", (F.lit(1.0) / F.size("__tools")).alias("__lot"),
                    (F.col("qty") / F.size("__tools")).alias("__wafers"), F.explode("__tools").alias("tool"))
    return ex.groupBy("line", "tool").agg(F.sum("__lot").alias("lots"), F.sum("__wafers").alias("wafers"))


def tool_queue(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Share of waiting and blocked work queued on each tool in the latest snapshot."""
    return tool_queue_of(latest(spark, root) if rows is None else rows).select("line", "tool", "lots", "wafers")


TOOL_QUEUE_CTES = f"""{LATEST_CTES},
tq0 AS (SELECT line, qty, list_distinct(list_filter(coalesce(eqpline, []), lambda x: x IS NOT NULL)) AS tools
        FROM lat WHERE is_current AND lot_status IN ('WAIT', 'BLOCKED')),
tq AS (SELECT line, tool, sum(1.0 / len(tools)) AS lots, sum(qty / len(tools)) AS wafers
       FROM (SELECT line, qty, tools, unnest(tools) AS tool FROM tq0 WHERE len(tools) > 0) GROUP BY ALL)
"""

TOOL_QUEUE_SQL = f"""WITH {TOOL_QUEUE_CTES}
SELECT * FROM tq
"""


def top_tools(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k tools per line with the most queued lots, and separately wafers."""
    q = tool_queue_of(latest(spark, root))
    both = q.select("line", "tool", F.explode(F.array(
        F.struct(F.lit("lots").alias("metric"), F.col("lots").alias("value")),
        F.struct(F.lit("wafers").alias("metric"), F.col("wafers").alias("value")))).alias("__m")
    ).select("line", "tool", "__m.*")
    w = Window.partitionBy("line", "metric").orderBy(F.col("value").desc(), F.col("tool").asc())
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "line", "metric", F.col("rank").cast("int"), "tool", "value")


TOP_TOOLS_SQL = f"""WITH {TOOL_QUEUE_CTES},
m AS (SELECT line, tool, 'lots' AS metric, lots AS value FROM tq UNION ALL SELECT line, tool, 'wafers', wafers FROM tq),
r AS (SELECT *, row_number() OVER (PARTITION BY line, metric ORDER BY value DESC, tool) AS rank FROM m)
SELECT line, metric, CAST(rank AS INTEGER) AS rank, tool, value FROM r WHERE rank <= 5
"""


def _latest_turns(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    rows = latest(spark, root) if rows is None else rows
    return H.lot_turn(rows, lot_move_rows(spark, root))


def turn_histogram(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Lots and wafers of the latest snapshot per line by turn bin, every bin shown."""
    t = _latest_turns(spark, root, rows)
    counts = t.groupBy("line", turn_bin(F.col("turn")).alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("lots"), F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("wafers"))
    lines = (latest(spark, root) if rows is None else rows).select("line").distinct()
    grid = lines.select("line", F.explode(F.array(*[F.lit(b) for b in TURN_BINS])).alias("bin"))
    return grid.join(counts, ["line", "bin"], "left").select(
        "line", "bin", F.coalesce("lots", F.lit(0)).alias("lots"), F.coalesce("wafers", F.lit(0)).alias("wafers"))


TURN_HISTOGRAM_SQL = f"""WITH {LOT_TURN_CTES},
x AS (SELECT line, qty, CASE WHEN turn <= 0 THEN '0' WHEN turn <= 1 THEN '0-1' WHEN turn <= 2 THEN '1-2'
                             WHEN turn <= 3 THEN '2-3' WHEN turn <= 4 THEN '3-4' WHEN turn <= 5 THEN '4-5' ELSE '>5' END AS bin
      FROM lt WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history)),
lines AS (SELECT DISTINCT line FROM wip_history WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history)),
bins AS (SELECT * FROM (VALUES ('0'), ('0-1'), ('1-2'), ('2-3'), ('3-4'), ('4-5'), ('>5')) v(bin))
SELECT l.line, b.bin, count(x.line) AS lots, CAST(coalesce(sum(coalesce(x.qty, 0)), 0) AS BIGINT) AS wafers
FROM lines l CROSS JOIN bins b LEFT JOIN x ON x.line = l.line AND x.bin = b.bin
GROUP BY l.line, b.bin
"""


def idle_histogram(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Lots that moved nothing by days since last track-out and status, with both margins."""
    t = _latest_turns(spark, root, rows).where(F.col("turn") == 0)
    cube = t.select(idle_bin(F.col("trackout_age_days")).alias("bin"), F.col("lot_status").alias("status"), "qty").cube("bin", "status").agg(
        F.count(F.lit(1)).cast("long").alias("lots"), F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("wafers"),
        F.grouping_id().alias("__g"))
    return cube.select(
        F.when(F.col("__g").bitwiseAND(2) > 0, F.lit("ALL")).otherwise(F.col("bin")).alias("bin"),
        F.when(F.col("__g").bitwiseAND(1) > 0, F.lit("ALL")).otherwise(F.col("status")).alias("status"),
        "lots", "wafers")


IDLE_HISTOGRAM_SQL = f"""WITH {LOT_TURN_CTES},
x AS (SELECT lot_status AS status, qty,
             CASE WHEN coalesce(trackout_age_days, 0) <= 1 THEN '<=1' WHEN coalesce(trackout_age_days, 0) <= 2 THEN '1-2'
                  WHEN coalesce(trackout_age_days, 0) <= 3 THEN '2-3' WHEN coalesce(trackout_age_days, 0) <= 4 THEN '3-4'
                  WHEN coalesce(trackout_age_days, 0) <= 5 THEN '4-5' WHEN coalesce(trackout_age_days, 0) <= 7 THEN '5-7'
                  WHEN coalesce(trackout_age_days, 0) <= 15 THEN '7-15' ELSE '>15' END AS bin
      FROM lt WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history) AND turn = 0)
SELECT CASE WHEN grouping(bin) = 1 THEN 'ALL' ELSE bin END AS bin,
       CASE WHEN grouping(status) = 1 THEN 'ALL' ELSE status END AS status,
       count(*) AS lots, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS wafers
FROM x GROUP BY CUBE (bin, status)
"""


def layer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Lots and wafers of the latest snapshot by layer and status, in total and per product.

    The layer axis and the product list are code lists of one snapshot; the grid is
    built by exploding the (small) axis onto each group, then zero-filled.
    """
    lots = _lots_latest(spark, root).where(F.col("layer_id").isNotNull() & (F.trim("layer_id") != ""))
    lots = lots.select("layer_id", "lot_status", F.coalesce("qty", F.lit(0)).alias("q"),
                       F.explode(F.array(F.lit("ALL"), F.coalesce("prod1", F.lit("UNCLASSIFIED")))).alias("grp"))
    counts = lots.groupBy("grp", "layer_id", "lot_status").agg(
        F.count(F.lit(1)).cast("long").alias("lots"), F.sum("q").cast("long").alias("wafers"))
    axis = lots.select("layer_id").distinct().agg(F.collect_list("layer_id").alias("__axis"))
    groups = lots.select("grp").distinct()
    statuses = F.array(*[F.lit(s) for s in REPORT_STATUSES])
    grid = attach_scalars(groups, axis).select(
        "grp", F.explode("__axis").alias("layer_id")).select("grp", "layer_id", F.explode(statuses).alias("status"))
    out = grid.join(counts.withColumnRenamed("lot_status", "status"), ["grp", "layer_id", "status"], "left")
    return out.select("grp", "layer_id", "status", F.coalesce("lots", F.lit(0)).alias("lots"),
                      F.coalesce("wafers", F.lit(0)).alias("wafers"))


LAYER_BALANCE_SQL = f"""WITH {COLLAPSE_CTES},
l AS (SELECT layer_id, lot_status, coalesce(qty, 0) AS q, coalesce(prod1, 'UNCLASSIFIED') AS p FROM cl
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history) AND layer_id IS NOT NULL AND trim(layer_id) <> ''),
g AS (SELECT 'ALL' AS grp, layer_id, lot_status, q FROM l UNION ALL SELECT p, layer_id, lot_status, q FROM l),
grid AS (SELECT gr.grp, ax.layer_id, s.status FROM (SELECT DISTINCT grp FROM g) gr, (SELECT DISTINCT layer_id FROM l) ax,
         (VALUES ('RUN'), ('WAIT'), ('HOLD'), ('BLOCKED')) s(status))
SELECT grid.grp, grid.layer_id, grid.status, count(g.grp) AS lots, CAST(coalesce(sum(g.q), 0) AS BIGINT) AS wafers
FROM grid LEFT JOIN g ON g.grp = grid.grp AND g.layer_id = grid.layer_id AND g.lot_status = grid.status
GROUP BY ALL
"""


def low_turn(spark: SparkSession, root: str, max_turn: float = 0.5) -> DataFrame:
    """Share of lots that barely moved on the latest day per line, per shift and whole day."""
    hist = history(spark, root)
    day = hist.agg(F.max("biz_date").alias("__day"))
    on_day = hist.join(F.broadcast(day), F.col("biz_date") == F.col("__day")).drop("__day")
    # One snapshot per shift of the day (the earliest), and the day's representative one.
    per_shift = on_day.groupBy("biz_date", "shift").agg(F.min("snapshot_at").alias("snapshot_at")).select(
        "snapshot_at", F.col("shift").alias("scope"))
    rep = H.representative_shift(on_day).select("snapshot_at", F.lit("ALL").alias("scope"))
    scopes = per_shift.unionByName(rep)
    rows = on_day.join(F.broadcast(scopes), "snapshot_at")
    lots = rows.where(F.col("is_current") & F.col("lot_type").isin(*DEFAULT_CONFIG.move_types)).groupBy(
        "scope", "snapshot_at", "lot_id").agg(
        F.min("line").alias("line"), F.min("qty").alias("qty"), F.min("lot_status").alias("lot_status"))
    causes = flat_cause_of(rows.drop("scope"))
    mv = lot_move_rows(spark, root).join(F.broadcast(day), F.col("biz_date") == F.col("__day")).groupBy(
        "lot_id", "shift").agg(F.sum("move_qty").alias("__mq"))
    by_scope = mv.select("lot_id", F.col("shift").alias("scope"), "__mq").unionByName(
        mv.groupBy("lot_id").agg(F.sum("__mq").alias("__mq")).select("lot_id", F.lit("ALL").alias("scope"), "__mq"))
    j = lots.join(by_scope, ["lot_id", "scope"], "left").join(causes, ["snapshot_at", "lot_id"], "left")
    turn = (F.when(F.col("qty") == 0, F.lit(0.0))
            .when(F.col("__mq").isNull(), F.when(F.col("lot_status") == "RUN", 1.0).otherwise(0.0))
            .otherwise(F.col("__mq") / F.col("qty")))
    low = turn <= max_turn
    out = j.groupBy("line", "scope").agg(
        F.count(F.lit(1)).cast("long").alias("base_lots"), F.count_if(low).cast("long").alias("low_lots"),
        *[F.count_if(low & (F.col("cause") == c)).cast("long").alias(f"low_{c.lower()}")
          for c in ("HOLD", "BLOCKED", "EQUIPMENT", "RESTRICTION", "OTHER")])
    rate = round_half_up(F.col("low_lots") * 100.0 / F.col("base_lots"), 1)
    return out.select("line", "scope", "base_lots", "low_lots", rate.alias("rate"), "low_hold", "low_blocked",
                      "low_equipment", "low_restriction", "low_other")


LOW_TURN_SQL = f"""WITH {LOT_TURN_CTES}, {REPRESENTATIVE_CTES}, {FLAT_CAUSE_CTES},
dd AS (SELECT max(biz_date) AS d FROM wip_history),
sc AS (SELECT min(snapshot_at) AS snapshot_at, shift AS scope FROM wip_history WHERE biz_date = (SELECT d FROM dd) GROUP BY shift
       UNION ALL SELECT snapshot_at, 'ALL' FROM rep WHERE biz_date = (SELECT d FROM dd)),
lotsx AS (SELECT sc.scope, c.* FROM cur c JOIN sc ON c.snapshot_at = sc.snapshot_at WHERE c.lot_type IN ('PP', 'PB', 'PG')),
mv AS (SELECT lot_id, shift AS scope, sum(move_qty) AS mq FROM lm WHERE biz_date = (SELECT d FROM dd) GROUP BY ALL
       UNION ALL SELECT lot_id, 'ALL', sum(move_qty) FROM lm WHERE biz_date = (SELECT d FROM dd) GROUP BY ALL),
j AS (SELECT l.line, l.scope, fc.cause,
             CASE WHEN l.qty = 0 THEN 0.0 WHEN mv.mq IS NULL THEN (CASE WHEN l.lot_status = 'RUN' THEN 1.0 ELSE 0.0 END)
                  ELSE mv.mq / l.qty END AS turn
      FROM lotsx l LEFT JOIN mv ON mv.lot_id = l.lot_id AND mv.scope = l.scope
      LEFT JOIN fc ON fc.snapshot_at = l.snapshot_at AND fc.lot_id = l.lot_id)
SELECT line, scope, count(*) AS base_lots, count(*) FILTER (WHERE turn <= 0.5) AS low_lots,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE turn <= 0.5) / count(*) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS rate,
       count(*) FILTER (WHERE turn <= 0.5 AND cause = 'HOLD') AS low_hold,
       count(*) FILTER (WHERE turn <= 0.5 AND cause = 'BLOCKED') AS low_blocked,
       count(*) FILTER (WHERE turn <= 0.5 AND cause = 'EQUIPMENT') AS low_equipment,
       count(*) FILTER (WHERE turn <= 0.5 AND cause = 'RESTRICTION') AS low_restriction,
       count(*) FILTER (WHERE turn <= 0.5 AND cause = 'OTHER') AS low_other
FROM j GROUP BY line, scope
"""


def _lot_list_rows(spark: SparkSession, root: str, line: str = "A", status: str = "BLOCKED") -> DataFrame:
    rows = latest(spark, root)
    lots = H.collapse_lots(rows).where((F.col("line") == line) & (F.col("lot_status") == status))
    turns = H.lot_turn(rows, lot_move_rows(spark, root)).select("snapshot_at", "lot_id", "turn")
    causes = flat_cause_of(rows)
    return (lots.join(turns, ["snapshot_at", "lot_id"], "left").join(causes, ["snapshot_at", "lot_id"], "left")
            .withColumn("turn", round_half_up(F.col("turn"), 2)))


def lot_list(spark: SparkSession, root: str) -> DataFrame:
    """Blocked lots of line A in the latest snapshot, ordered by turn then lot, with cause.

    The lot count and wafer total of the selection are written as a report.
    """
    selected = materialize(_lot_list_rows(spark, root), "lot-list")
    write_report(selection_totals(selected), "lot-list-totals")
    rows = global_positions(selected, [F.col("turn").asc_nulls_last(), F.col("lot_id").asc()])
    return rows.select(F.col("pos").cast("int"), "lot_id", "lot_type", "qty", "turn", "step_seq", "cause")


def selection_totals(lots: DataFrame) -> DataFrame:
    """Lot count and wafer total of a drill-down selection."""
    return lots.agg(F.count(F.lit(1)).alias("lots"), F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("wafers"))


LOT_LIST_SQL = f"""WITH {LOT_TURN_CTES}, {COLLAPSE_CTES}, {FLAT_CAUSE_CTES},
x AS (SELECT cl.lot_id, cl.lot_type, cl.qty, CAST(round(CAST(lt.turn AS DECIMAL(38, 10)), 2) AS DOUBLE) AS turn,
             cl.step_seq, fc.cause
      FROM cl LEFT JOIN lt ON lt.snapshot_at = cl.snapshot_at AND lt.lot_id = cl.lot_id
      LEFT JOIN fc ON fc.snapshot_at = cl.snapshot_at AND fc.lot_id = cl.lot_id
      WHERE cl.snapshot_at = (SELECT max(snapshot_at) FROM wip_history) AND cl.line = 'A' AND cl.lot_status = 'BLOCKED')
SELECT CAST(row_number() OVER (ORDER BY turn NULLS LAST, lot_id) AS INTEGER) AS pos, * FROM x
"""


def explain_lots(spark: SparkSession, root: str) -> DataFrame:
    """Per lot of the latest snapshot: steps, status, the day's moves, raw turn, look-alike ids, hold check.

    Look-alike ids are found on distinct track-out lot ids only, grouped by their
    trimmed upper-case form, so the track-out table is reduced before any join.
    """
    from wipflow.jobs.issues import latest_issues

    rows = latest(spark, root)
    per = rows.groupBy("snapshot_at", "lot_id").agg(
        F.count(F.lit(1)).cast("long").alias("step_cnt"),
        F.min(F.when(F.col("is_current"), F.col("lot_status"))).alias("lot_status"))
    turns = H.lot_turn(rows, lot_move_rows(spark, root)).select("snapshot_at", "lot_id", "qty", "moves")
    ids = read_table(spark, root, "track_outs").select("lot_id").distinct()
    norm = F.upper(F.trim(F.col("lot_id")))
    looks = ids.select(norm.alias("__norm"), F.col("lot_id").alias("__raw"))
    lots = per.join(turns, ["snapshot_at", "lot_id"], "left").withColumn("__norm", norm)
    variants = lots.select("lot_id", "__norm").distinct().join(looks, "__norm").where(
        F.col("__raw") != F.col("lot_id")).groupBy("lot_id").agg(F.count_distinct("__raw").alias("variants"))
    holds = latest_issues(spark, root).where(F.col("kind") == "hold").select("lot_id").distinct().withColumn(
        "open_hold", F.lit(True))
    out = lots.join(variants, "lot_id", "left").join(holds, "lot_id", "left")
    open_hold = F.coalesce(F.col("open_hold"), F.lit(False))
    return out.select(
        "lot_id", "step_cnt", "lot_status", F.col("moves").cast("long"),
        F.when(F.col("qty") != 0, F.col("moves") / F.col("qty")).alias("raw_turn"),
        F.coalesce(F.col("variants"), F.lit(0)).cast("long").alias("variants"), open_hold.alias("open_hold"),
        (open_hold != (F.col("lot_status") == "HOLD")).alias("hold_mismatch"))


def _explain_sql() -> str:
    from wipflow.jobs.issues import LATEST_ISSUE_CTES

    return f"""WITH {LOT_TURN_CTES}, {LATEST_ISSUE_CTES},
xl AS (SELECT * FROM wip_history WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history)),
xp AS (SELECT snapshot_at, lot_id, count(*) AS step_cnt, min(lot_status) FILTER (WHERE is_current) AS lot_status
      FROM xl GROUP BY ALL),
xids AS (SELECT DISTINCT lot_id AS raw FROM track_outs),
xv AS (SELECT p.lot_id, count(DISTINCT ids.raw) AS variants FROM xp p JOIN xids ids
        ON upper(trim(ids.raw)) = upper(trim(p.lot_id)) AND ids.raw <> p.lot_id GROUP BY ALL),
xh AS (SELECT DISTINCT lot_id FROM li WHERE kind = 'hold')
SELECT p.lot_id, p.step_cnt, p.lot_status, CAST(lt.moves AS BIGINT) AS moves,
       CASE WHEN lt.qty <> 0 THEN lt.moves / lt.qty END AS raw_turn, CAST(coalesce(v.variants, 0) AS BIGINT) AS variants,
       h.lot_id IS NOT NULL AS open_hold, (h.lot_id IS NOT NULL) <> (p.lot_status = 'HOLD') AS hold_mismatch
FROM xp p LEFT JOIN lt ON lt.snapshot_at = p.snapshot_at AND lt.lot_id = p.lot_id
LEFT JOIN xv v ON v.lot_id = p.lot_id LEFT JOIN xh h ON h.lot_id = p.lot_id
"""


EXPLAIN_LOTS_SQL = _explain_sql()


def summary_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The summary page of the latest snapshot in one long frame: report, line, two dimensions, lots, wafers.

    The latest snapshot is read once and written to the checkpoint folder; status
    mix, tool queue, turn and idle histograms and the cause tree are each an
    aggregate over that one copy, stacked with ``unionByName`` so one action
    produces the whole page.
    """
    from wipflow.jobs.causes import cause_tree

    def part(name: str, df: DataFrame, d1: str | None, d2: str | None, line: str | None = "line") -> DataFrame:
        def txt(c):
            return F.col(c).cast("string") if c else F.lit(None).cast("string")
        return df.select(F.lit(name).alias("report"), txt(line).alias("line"), txt(d1).alias("dim1"),
                         txt(d2).alias("dim2"), F.col("lots").cast("double").alias("lots"),
                         F.col("wafers").cast("double").alias("wafers"))

    rows = materialize(latest(spark, root), "latest-snapshot")
    tree = cause_tree(spark, root, rows)
    tree_dims = tree.select("*", F.concat_ws(" / ", *[F.col(c) for c in tree.columns
                                                     if c.startswith("cause")]).alias("__path"))
    return (part("status_mix", status_mix(spark, root, rows), "lot_type", "status")
            .unionByName(part("tool_queue", tool_queue(spark, root, rows), "tool", None))
            .unionByName(part("turn_histogram", turn_histogram(spark, root, rows), "bin", None))
            .unionByName(part("idle_histogram", idle_histogram(spark, root, rows), "bin", "status", None))
            .unionByName(part("cause_tree", tree_dims, "level", "__path", None)))


# The drill-down the dashboard opens from the cause tree: held lots, and blocked lots
# whose cause is equipment or restriction, of production types.
DRILL_SELECTION = Selection(
    values={"lot_type": ("PP", "PB", "PG")},
    causes=(("HOLD", "", ""), ("BLOCKED", "EQUIPMENT", ""), ("BLOCKED", "RESTRICTION", "")),
)


def drill_filter(spark: SparkSession, root: str, selection: Selection = DRILL_SELECTION) -> DataFrame:
    """Lots of the latest snapshot matching a dashboard drill-down selection, with their causes.

    Selections may name ``line``, ``lot_type``, ``lot_status``, ``area``, ``layer_id``, ``prod1``
    and ``prod2``, turns, idle times and causes. Track-outs are read only if turns matter.
    """
    from wipflow.jobs.causes import _latest_causes

    key, rows = ["snapshot_at", "lot_id"], latest(spark, root)
    causes = _latest_causes(spark, root, rows).select(*key, "line", "lot_status", "qty", "cause1", "cause2", "cause3")
    fields = H.collapse_lots(rows).select(*key, "lot_type", "area", "layer_id", "prod1", "prod2", "trackout_age_days")
    lots = causes.join(fields, key, "left")
    if selection.turns or selection.idle:
        lots = lots.join(H.lot_turn(rows, lot_move_rows(spark, root)).select(*key, "turn"), key, "left")
    return lots.where(selection_filter(selection)).select(
        "lot_id", "line", "lot_type", "lot_status", "qty", "cause1", "cause2", "cause3")
