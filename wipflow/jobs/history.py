"""Jobs over the stored snapshot history: calendars, chosen snapshots, lots and turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import SHIFTS
from wipflow.functions.calendar import shift_index_of
from wipflow.functions.values import sorted_distinct
from wipflow.jobs.moves import MOVE_EVENT_CTES, events
from wipflow.operators import history as H
from wipflow.operators import moves as M
from wipflow.operators.common import attach_scalars, global_positions
from wipflow.sources.tables import read_table


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wip_history")


def lot_move_rows(spark: SparkSession, root: str) -> DataFrame:
    return M.lot_moves(events(spark, root))


def add_shift(spark: SparkSession, root: str) -> DataFrame:
    """Business date, shift and shift bounds of every stored snapshot time."""
    return H.snapshot_shifts(history(spark, root)).select(
        "snapshot_at", "biz_date", "shift", "shift_start", "shift_end")


ADD_SHIFT_SQL = """
WITH s AS (SELECT DISTINCT snapshot_at, snapshot_at + INTERVAL 2 HOUR AS u FROM wip_history),
t AS (SELECT snapshot_at, CAST(u AS DATE) AS biz_date, CAST(floor(hour(u) / 8) AS INTEGER) AS idx FROM s)
SELECT snapshot_at, biz_date, ['GY', 'DAY', 'SW'][idx + 1] AS shift,
       CAST(biz_date AS TIMESTAMP) - INTERVAL 2 HOUR + idx * INTERVAL 8 HOUR AS shift_start,
       CAST(biz_date AS TIMESTAMP) + INTERVAL 6 HOUR + idx * INTERVAL 8 HOUR AS shift_end
FROM t
"""


def add_week(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-start week label of every stored business date."""
    return H.snapshot_weeks(history(spark, root))


ADD_WEEK_SQL = """
WITH d AS (SELECT DISTINCT biz_date FROM wip_history),
s AS (SELECT biz_date, CAST(biz_date - dayofweek(biz_date) * INTERVAL 1 DAY AS DATE) AS ws FROM d)
SELECT biz_date, 'W' || lpad(CAST(CAST(floor((dayofyear(ws + INTERVAL 6 DAY) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS week,
       ws AS week_start
FROM s
"""


def representative_shift(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot standing for each business day: GY, else DAY, else SW."""
    return H.representative_shift(history(spark, root)).select("biz_date", "shift", "snapshot_at")


# The snapshot chosen for each business day (``rep``).
REPRESENTATIVE_CTES = """
rep AS (
  SELECT biz_date, arg_min(shift, (CASE shift WHEN 'GY' THEN 0 WHEN 'DAY' THEN 1 WHEN 'SW' THEN 2 END, snapshot_at)) AS shift,
         arg_min(snapshot_at, (CASE shift WHEN 'GY' THEN 0 WHEN 'DAY' THEN 1 WHEN 'SW' THEN 2 END, snapshot_at)) AS snapshot_at
  FROM (SELECT DISTINCT biz_date, shift, snapshot_at FROM wip_history WHERE shift IN ('GY', 'DAY', 'SW'))
  GROUP BY biz_date)
"""

REPRESENTATIVE_SHIFT_SQL = f"""WITH {REPRESENTATIVE_CTES}
SELECT * FROM rep
"""


def nearest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """For every shift start of the stored range, the nearest stored snapshot either way."""
    return H.nearest_snapshot(history(spark, root))


NEAREST_SNAPSHOT_SQL = """
WITH days AS (SELECT unnest(generate_series(min(biz_date), max(biz_date), INTERVAL 1 DAY)) AS d FROM wip_history),
b AS (SELECT CAST(d AS DATE) AS biz_date, s.shift, CAST(d AS TIMESTAMP) - INTERVAL 2 HOUR + s.idx * INTERVAL 8 HOUR AS shift_start
      FROM days, (VALUES ('GY', 0), ('DAY', 1), ('SW', 2)) s(shift, idx)),
c AS (SELECT DISTINCT snapshot_at FROM wip_history),
p AS (SELECT b.*, c.snapshot_at, abs(epoch_us(c.snapshot_at) - epoch_us(b.shift_start)) AS dus FROM b, c)
SELECT biz_date, shift, shift_start, arg_min(snapshot_at, (dus, snapshot_at)) AS snapshot_at,
       CAST(floor(min(dus) / 1000000) AS BIGINT) AS dist_sec
FROM p GROUP BY biz_date, shift, shift_start
"""


def collapse_lots(spark: SparkSession, root: str) -> DataFrame:
    """One row per lot per stored snapshot, preferring the current step's values."""
    return H.collapse_lots(history(spark, root))


# One row per (snapshot, lot) (``cl``).
COLLAPSE_CTES = """
cl AS (
  SELECT snapshot_at, lot_id, count(*) AS step_cnt, min(line) AS line, min(lot_type) AS lot_type, min(qty) AS qty,
         min(lot_status) AS lot_status,
""" + ",\n".join(
    f"         coalesce(min({c}) FILTER (WHERE is_current), min({c})) AS {c}"
    for c in ("step_status", "step_seq", "layer_id", "area", "eqpgroup", "prod1", "prod2")) + """,
         min(event_age_days) AS event_age_days, min(trackout_age_days) AS trackout_age_days,
         min(hold) AS hold, min(exception) AS exception, min(ftp) AS ftp
  FROM wip_history GROUP BY snapshot_at, lot_id)
"""

COLLAPSE_LOTS_SQL = f"""WITH {COLLAPSE_CTES}
SELECT * FROM cl
"""


def lot_turn(spark: SparkSession, root: str) -> DataFrame:
    """Turn of every lot in every stored snapshot against its snapshot's business day."""
    return H.lot_turn(history(spark, root), lot_move_rows(spark, root)).select(
        "snapshot_at", "lot_id", "qty", "moves", "turn")


# Turn of every lot of every snapshot (``lt``), after the move expressions.
LOT_TURN_CTES = f"""{MOVE_EVENT_CTES},
dmv AS (SELECT lot_id, biz_date, sum(move_qty) AS moves FROM lm GROUP BY ALL),
cur AS (SELECT snapshot_at, lot_id, min(biz_date) AS biz_date, min(line) AS line, min(qty) AS qty,
               min(lot_status) AS lot_status, min(lot_type) AS lot_type, min(trackout_age_days) AS trackout_age_days
        FROM wip_history WHERE is_current GROUP BY snapshot_at, lot_id),
lt AS (
  SELECT c.*, CAST(m.moves AS BIGINT) AS moves,
         CASE WHEN c.qty = 0 THEN 0.0 WHEN m.moves IS NULL THEN (CASE WHEN c.lot_status = 'RUN' THEN 1.0 ELSE 0.0 END)
              ELSE m.moves / c.qty END AS turn
  FROM cur c LEFT JOIN dmv m ON m.lot_id = c.lot_id AND m.biz_date = c.biz_date)
"""

LOT_TURN_SQL = f"""WITH {LOT_TURN_CTES}
SELECT snapshot_at, lot_id, qty, moves, turn FROM lt
"""


def flat_cause_of(rows: DataFrame) -> DataFrame:
    """One-word cause per (snapshot, lot) over all of the lot's rows; first match wins."""
    g = rows.groupBy("snapshot_at", "lot_id").agg(
        F.bool_or(F.col("hold").isNotNull() | (F.col("lot_status") == "HOLD")).alias("__h"),
        F.bool_or(F.col("exception").isNotNull() | F.col("ftp").isNotNull()).alias("__b"),
        F.bool_or(F.coalesce(F.size("down") > 0, F.lit(False))).alias("__e"),
        F.bool_or(F.coalesce(F.size("tip") > 0, F.lit(False))).alias("__r"),
    )
    cause = (F.when(F.col("__h"), "HOLD").when(F.col("__b"), "BLOCKED").when(F.col("__e"), "EQUIPMENT")
             .when(F.col("__r"), "RESTRICTION").otherwise("OTHER"))
    return g.select("snapshot_at", "lot_id", cause.alias("cause"))


def flat_cause(spark: SparkSession, root: str) -> DataFrame:
    """One-word cause of every lot of every stored snapshot."""
    return flat_cause_of(history(spark, root))


FLAT_CAUSE_CTES = """
fc AS (
  SELECT snapshot_at, lot_id,
         CASE WHEN bool_or(hold IS NOT NULL OR lot_status = 'HOLD') THEN 'HOLD'
              WHEN bool_or(exception IS NOT NULL OR ftp IS NOT NULL) THEN 'BLOCKED'
              WHEN bool_or(coalesce(len(down) > 0, false)) THEN 'EQUIPMENT'
              WHEN bool_or(coalesce(len(tip) > 0, false)) THEN 'RESTRICTION' ELSE 'OTHER' END AS cause
  FROM wip_history GROUP BY snapshot_at, lot_id)
"""

FLAT_CAUSE_SQL = f"""WITH {FLAT_CAUSE_CTES}
SELECT * FROM fc
"""


def latest(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_snapshot(history(spark, root))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored snapshot's rows without bookkeeping columns."""
    rows = latest(spark, root).drop("snapshot_at", "biz_date", "shift")
    return rows.select("lot_id", "order_seq", "line", "lot_status", "step_status", "is_current", "qty")


LATEST_CTES = """
lat AS (SELECT * FROM wip_history WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history))
"""

READ_SNAPSHOT_SQL = f"""WITH {LATEST_CTES}
SELECT lot_id, order_seq, line, lot_status, step_status, is_current, qty FROM lat
"""


def ordered_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps of the latest snapshot in display order with their 1-based position."""
    order = [F.col("line").asc_nulls_last(), F.col("lot_id").asc_nulls_last(),
             F.col("order_seq").asc_nulls_last(), F.col("eqpgroup").asc_nulls_last()]
    rows = global_positions(latest(spark, root), order)
    return rows.select("pos", "line", "lot_id", "order_seq", "step_seq", "step_status")


ORDERED_STEPS_SQL = f"""WITH {LATEST_CTES}
SELECT row_number() OVER (ORDER BY line, lot_id, order_seq NULLS LAST, eqpgroup NULLS LAST) AS pos,
       line, lot_id, order_seq, step_seq, step_status
FROM lat
"""


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest sixty stored snapshots with row and lot counts."""
    return H.snapshot_catalog(history(spark, root), 60).select(
        "snapshot_at", "biz_date", "shift", "row_count", "lot_count")


SNAPSHOT_CATALOG_SQL = """
SELECT snapshot_at, min(biz_date) AS biz_date, min(shift) AS shift, count(*) AS row_count,
       count(DISTINCT lot_id) AS lot_count
FROM wip_history GROUP BY snapshot_at ORDER BY snapshot_at DESC LIMIT 60
"""


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter values of the latest snapshot: lines, types, areas, products and sub-products."""
    u = "UNCLASSIFIED"
    items = F.array(
        *[F.struct(F.lit(f).alias("facet"), F.lit("-").alias("parent"), F.coalesce(F.col(f), F.lit(u)).alias("value"))
          for f in ("line", "lot_type", "area", "prod1")],
        F.struct(F.lit("prod2").alias("facet"), F.coalesce(F.col("prod1"), F.lit(u)).alias("parent"),
                 F.coalesce(F.col("prod2"), F.lit(u)).alias("value")),
    )
    return latest(spark, root).select(F.explode(items).alias("__f")).select("__f.*").distinct()


FACET_VALUES_SQL = f"""WITH {LATEST_CTES}
SELECT DISTINCT * FROM (
  SELECT 'line' AS facet, '-' AS parent, coalesce(line, 'UNCLASSIFIED') AS value FROM lat
  UNION ALL SELECT 'lot_type', '-', coalesce(lot_type, 'UNCLASSIFIED') FROM lat
  UNION ALL SELECT 'area', '-', coalesce(area, 'UNCLASSIFIED') FROM lat
  UNION ALL SELECT 'prod1', '-', coalesce(prod1, 'UNCLASSIFIED') FROM lat
  UNION ALL SELECT 'prod2', coalesce(prod1, 'UNCLASSIFIED'), coalesce(prod2, 'UNCLASSIFIED') FROM lat)
"""


def blocked_tools_of(rows: DataFrame) -> DataFrame:
    """Per stored step: down or restricted names, free candidates, full and partial blockage."""
    names = F.array_union(
        F.transform(F.coalesce(F.col("down"), F.array()), lambda x: x["name"]),
        F.transform(F.coalesce(F.col("tip"), F.array()), lambda x: x["name"]))
    blocked = sorted_distinct(names)
    cands = sorted_distinct(F.col("eqpline"))
    free = F.size(F.array_except(cands, blocked))
    hit = F.size(F.array_intersect(cands, blocked)) > 0
    return rows.select(
        "snapshot_at", "lot_id", "order_seq", blocked.alias("blocked"), free.cast("int").alias("free_cnt"),
        ((F.size(cands) > 0) & (free == 0)).alias("all_blocked"), (hit & (free > 0)).alias("partial"))


def blocked_tools(spark: SparkSession, root: str) -> DataFrame:
    """Down or restricted candidate tools of every stored step."""
    return blocked_tools_of(history(spark, root))


BLOCKED_TOOLS_SQL = """
WITH x AS (
  SELECT snapshot_at, lot_id, order_seq,
         list_sort(list_distinct(list_filter(list_concat(coalesce(list_transform(down, lambda d: d.name), []),
                                                         coalesce(list_transform(tip, lambda t: t.name), [])), lambda n: n IS NOT NULL))) AS blocked,
         list_distinct(list_filter(coalesce(eqpline, []), lambda n: n IS NOT NULL)) AS cands
  FROM wip_history),
y AS (SELECT *, CAST(len(list_filter(cands, lambda c: NOT list_contains(blocked, c))) AS INTEGER) AS free_cnt,
             len(list_filter(cands, lambda c: list_contains(blocked, c))) AS hit FROM x)
SELECT snapshot_at, lot_id, order_seq, blocked, free_cnt, len(cands) > 0 AND free_cnt = 0 AS all_blocked,
       hit > 0 AND free_cnt > 0 AS partial
FROM y
"""


def module_bands(spark: SparkSession, root: str) -> DataFrame:
    """Runs of adjacent layers sharing one module on each line's layer axis, latest snapshot.

    The axis position is a dense rank of the line's distinct layers; a band is an
    island of consecutive positions with one module (position minus its rank within
    the module is constant along a run).
    """
    rows = latest(spark, root).where(F.col("layer_id").isNotNull() & (F.trim("layer_id") != ""))
    layers = rows.groupBy("line", "layer_id").agg(F.min("module1").alias("module1"))
    # One window per line over its distinct layers: the axis is a code list, not data volume.
    pos = layers.withColumn("pos", (F.dense_rank().over(Window.partitionBy("line").orderBy("layer_id")) - 1))
    named = pos.where(F.col("module1").isNotNull())
    island = named.withColumn(
        "__isl", F.col("pos") - F.row_number().over(Window.partitionBy("line", "module1").orderBy("pos")))
    return island.groupBy("line", "module1", "__isl").agg(
        F.min("pos").cast("int").alias("band_from"), F.max("pos").cast("int").alias("band_to")
    ).select("line", "module1", "band_from", "band_to")


MODULE_BANDS_SQL = f"""WITH {LATEST_CTES},
l AS (SELECT line, layer_id, min(module1) AS module1 FROM lat WHERE layer_id IS NOT NULL AND trim(layer_id) <> ''
      GROUP BY ALL),
p AS (SELECT *, dense_rank() OVER (PARTITION BY line ORDER BY layer_id) - 1 AS pos FROM l),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY line, module1 ORDER BY pos) AS isl FROM p WHERE module1 IS NOT NULL)
SELECT line, module1, CAST(min(pos) AS INTEGER) AS band_from, CAST(max(pos) AS INTEGER) AS band_to
FROM i GROUP BY line, module1, isl
"""


def _health(df: DataFrame, name: str, line_col: str) -> DataFrame:
    """Rows, date span, distinct days and lines, and the five latest shifts of a stored table.

    The table is first reduced to one row per (day, shift, line) with its row count
    (a partial aggregate on each task); every statistic then comes from that small
    calendar-sized frame, which both branches share through exchange reuse.
    """
    per = df.groupBy("biz_date", "shift", F.col(line_col).alias("__line")).agg(F.count(F.lit(1)).alias("__n"))
    days = per.select("biz_date").distinct().agg(F.count(F.lit(1)).cast("long").alias("days"))
    lines = per.select("__line").where(F.col("__line").isNotNull()).distinct().agg(
        F.count(F.lit(1)).cast("long").alias("lines"))
    stats = per.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"), F.min("biz_date").alias("first_day"),
        F.max("biz_date").alias("last_day"))
    shifts = per.select("biz_date", "shift").distinct()
    order = [F.col("biz_date").desc(), shift_index_of(F.col("shift")).desc()]
    top = shifts.orderBy(*order).limit(5).select(F.struct(
        F.col("biz_date").alias("d"), shift_index_of(F.col("shift")).alias("i"),
        F.concat_ws(" ", F.date_format("biz_date", "yyyy-MM-dd"), F.col("shift")).alias("label")).alias("s"))
    last = top.agg(F.transform(F.sort_array(F.collect_list("s"), asc=False), lambda s: s["label"]).alias(
        "last_shifts"))
    out = attach_scalars(attach_scalars(attach_scalars(stats, days), lines), last)
    return out.select(F.lit(name).alias("table_name"), "rows", "first_day", "last_day", "days", "lines",
                      "last_shifts")


def store_health(spark: SparkSession, root: str) -> DataFrame:
    """Rows, date span, distinct days and lines and the latest shifts of the stored tables."""
    hist = _health(history(spark, root), "history", "line")
    shift_tbl = M.shift_totals(M.lot_moves(events(spark, root)))
    return hist.unionByName(_health(shift_tbl, "move_shift", "sys_line_id"))


STORE_HEALTH_SQL = f"""WITH {MOVE_EVENT_CTES},
h AS (SELECT biz_date, shift, line FROM wip_history),
s AS (SELECT biz_date, shift, sys_line_id AS line FROM sm),
t AS (SELECT 'history' AS table_name, * FROM h UNION ALL SELECT 'move_shift', * FROM s),
ls AS (
  SELECT table_name, list(strftime(biz_date, '%Y-%m-%d') || ' ' || shift
                          ORDER BY biz_date DESC, CASE shift WHEN 'GY' THEN 0 WHEN 'DAY' THEN 1 ELSE 2 END DESC) AS l
  FROM (SELECT DISTINCT table_name, biz_date, shift FROM t) GROUP BY table_name)
SELECT t.table_name, count(*) AS rows, min(biz_date) AS first_day, max(biz_date) AS last_day,
       count(DISTINCT biz_date) AS days, count(DISTINCT line) AS lines, any_value(ls.l)[1:5] AS last_shifts
FROM t JOIN ls USING (table_name) GROUP BY t.table_name
"""

