"""Jobs over track-outs: counted moves and their totals per lot, shift, day and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.operators import moves as M
from wipflow.operators.common import attach_scalars
from wipflow.sources.tables import read_table


def events(spark: SparkSession, root: str) -> DataFrame:
    """Counted track-outs of the configured refresh range."""
    return M.move_events(read_table(spark, root, "track_outs"), DEFAULT_CONFIG)


def move_events(spark: SparkSession, root: str) -> DataFrame:
    """Track-outs that count as moves, one row per kept input row."""
    return events(spark, root)


# Counted track-outs (``ev``) with their right-closed business date and shift.
MOVE_EVENT_CTES = """
ev AS (
  SELECT sys_line_id, lot_id, lot_type, coalesce(move, 0) AS move_qty, tkout_date
  FROM track_outs
  WHERE lot_transn_type = 'TrackOut' AND lot_type IN ('PP', 'PB', 'PG') AND sys_line_id IN ('A', 'B', 'C')
    AND tkout_date IS NOT NULL AND tkout_date > TIMESTAMP '2026-03-02 22:00:00'
    AND tkout_date <= TIMESTAMP '2026-04-06 22:00:00'),
evs AS (
  SELECT *, CAST(tkout_date - INTERVAL 1 MICROSECOND + INTERVAL 2 HOUR AS DATE) AS biz_date,
         CASE WHEN hour(tkout_date - INTERVAL 1 MICROSECOND + INTERVAL 2 HOUR) < 8 THEN 'GY'
              WHEN hour(tkout_date - INTERVAL 1 MICROSECOND + INTERVAL 2 HOUR) < 16 THEN 'DAY' ELSE 'SW' END AS shift
  FROM ev),
lm AS (
  SELECT biz_date, shift, sys_line_id, lot_id, sum(move_qty) AS move_qty, count(*) AS tkout_cnt
  FROM evs GROUP BY ALL),
sm AS (
  SELECT biz_date, shift, sys_line_id, sum(move_qty) AS move_qty, count(DISTINCT lot_id) AS lot_cnt
  FROM evs GROUP BY ALL)
"""

MOVE_EVENTS_SQL = f"""WITH {MOVE_EVENT_CTES}
SELECT * FROM ev
"""


def lot_moves(spark: SparkSession, root: str) -> DataFrame:
    """Wafers and track-outs per lot, business day, shift and system line."""
    return M.lot_moves(events(spark, root)).select(
        "biz_date", "shift", "sys_line_id", "lot_id", "move_qty", "tkout_cnt")


LOT_MOVES_SQL = f"""WITH {MOVE_EVENT_CTES}
SELECT * FROM lm
"""


def shift_rows(spark: SparkSession, root: str) -> DataFrame:
    """Wafers and exact distinct lots per business day, shift and system line."""
    return M.shift_totals(M.lot_moves(events(spark, root))).select(
        "biz_date", "shift", "sys_line_id", "move_qty", "lot_cnt")


SHIFT_ROWS_SQL = f"""WITH {MOVE_EVENT_CTES}
SELECT * FROM sm
"""


def daily_moves(spark: SparkSession, root: str) -> DataFrame:
    """Wafers and lot count per business day and system line, summed from shifts."""
    return M.daily_totals(M.shift_totals(M.lot_moves(events(spark, root)))).select(
        "biz_date", "sys_line_id", "move_qty", "lot_cnt")


DAILY_MOVE_CTES = f"""{MOVE_EVENT_CTES},
dm AS (SELECT biz_date, sys_line_id, sum(move_qty) AS move_qty, sum(lot_cnt) AS lot_cnt FROM sm GROUP BY ALL)
"""

DAILY_MOVES_SQL = f"""WITH {DAILY_MOVE_CTES}
SELECT biz_date, sys_line_id, CAST(move_qty AS BIGINT) AS move_qty, CAST(lot_cnt AS BIGINT) AS lot_cnt FROM dm
"""


def shift_moves(spark: SparkSession, root: str) -> DataFrame:
    """The latest business day's wafers per system line by shift, with the day total."""
    return M.shift_moves(M.shift_totals(M.lot_moves(events(spark, root))))


SHIFT_MOVES_SQL = f"""WITH {MOVE_EVENT_CTES},
d AS (SELECT * FROM sm WHERE biz_date = (SELECT max(biz_date) FROM sm))
SELECT biz_date, sys_line_id,
       CAST(coalesce(sum(move_qty) FILTER (WHERE shift = 'GY'), 0) AS BIGINT) AS gy,
       CAST(coalesce(sum(move_qty) FILTER (WHERE shift = 'DAY'), 0) AS BIGINT) AS day_qty,
       CAST(coalesce(sum(move_qty) FILTER (WHERE shift = 'SW'), 0) AS BIGINT) AS sw,
       CAST(sum(move_qty) AS BIGINT) AS total
FROM d GROUP BY ALL
"""


def approx_shift_lots(spark: SparkSession, root: str) -> DataFrame:
    """Shift totals with an estimated distinct lot count, for cheap wide scans."""
    return M.approx_shift_lots(events(spark, root)).select(
        "biz_date", "shift", "sys_line_id", "move_qty", "lot_cnt_approx")


def profile_table(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top tools of the track-out table by rows, with share, distinct tools and repeated rows.

    Whole-row repeats are counted by grouping on every column (partial aggregation
    keeps a hot tool's rows from piling onto one task); the ranking runs over the
    per-tool counts, one row per tool.
    """
    t = read_table(spark, root, "track_outs")
    per_tool = t.groupBy("process_eqp_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_tool.agg(F.sum("rows").alias("__all"), F.count(F.lit(1)).alias("__distinct"))
    distinct_rows = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.count(F.lit(1)).alias("__distinct_rows"))
    order = [F.col("rows").desc(), F.col("process_eqp_id").asc()]
    # Top-k per partition, then a merge of k rows per partition; only k rows get ranked.
    top_rows = per_tool.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return attach_scalars(attach_scalars(top_rows, totals), distinct_rows).select(
        F.col("rank").cast("int"), F.col("process_eqp_id").alias("value"), F.col("rows").cast("long"),
        (F.col("rows") / F.col("__all")).alias("share"), F.col("__distinct").cast("long").alias("distinct_keys"),
        (F.col("__all") - F.col("__distinct_rows")).cast("long").alias("dup_rows"))


PROFILE_TABLE_SQL = """
WITH pt AS (SELECT process_eqp_id, count(*) AS rows FROM track_outs GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, process_eqp_id) AS rank FROM pt)
SELECT CAST(rank AS INTEGER) AS rank, process_eqp_id AS value, rows, rows / (SELECT count(*) FROM track_outs) AS share,
       (SELECT count(*) FROM pt) AS distinct_keys,
       (SELECT count(*) FROM track_outs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_outs)) AS dup_rows
FROM r WHERE rank <= 10
"""
