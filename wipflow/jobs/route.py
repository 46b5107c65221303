"""Jobs over lot routes: blocks, usable steps, the remaining route and the current block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.jobs.lots import ACTIVE_LOTS_CTES
from wipflow.operators import route as R
from wipflow.operators.common import distinct_counted
from wipflow.operators.lots import active_lots
from wipflow.session import work_dir
from wipflow.sources.tables import read_table


def _active(spark: SparkSession, root: str) -> DataFrame:
    return active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)


def number_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Block number of every linked step of every route."""
    return R.number_blocks(read_table(spark, root, "route_steps")).select(
        "line_id", "lot_id", "order_seq", "delay_step_type", "block_no")


# Distinct route rows with the block number of linked steps, as DuckDB expressions.
ROUTE_BLOCK_CTES = """
r AS (SELECT DISTINCT * FROM route_steps),
blk AS (
  SELECT line_id, lot_id, order_seq, delay_step_type,
         (SELECT count(*) FROM r s WHERE s.line_id = r.line_id AND s.lot_id = r.lot_id
            AND s.delay_step_type = 'S' AND s.order_seq <= r.order_seq) AS block_no
  FROM r WHERE delay_step_type IN ('S', 'Y')),
rb AS (SELECT r.*, blk.block_no FROM r LEFT JOIN blk USING (line_id, lot_id, order_seq))
"""

NUMBER_BLOCKS_SQL = f"""WITH {ROUTE_BLOCK_CTES}
SELECT line_id, lot_id, order_seq, delay_step_type, block_no FROM blk
"""


def usable_steps(spark: SparkSession, root: str) -> DataFrame:
    """Route rows a lot will visit, with block marks, delay minutes and track-in detail."""
    return R.usable_steps(read_table(spark, root, "route_steps")).select(
        "line_id", "lot_id", "order_seq", "step_seq", "is_block_start", "delay_mins", "ein")


USABLE_STEPS_SQL = """
SELECT DISTINCT line_id, lot_id, order_seq, step_seq,
       coalesce(delay_step_type = 'S', false) AS is_block_start,
       CASE WHEN delay_step_type = 'Y' THEN CAST(trunc(delay_time_mins) AS BIGINT) END AS delay_mins,
       CASE WHEN tkin_type_detail IS NULL OR tkin_type_detail = '-' THEN ext_1st_vals ELSE tkin_type_detail END AS ein
FROM route_steps WHERE step_skip_yn IS NOT NULL AND step_skip_yn <> 'Y'
"""


def remaining_route(spark: SparkSession, root: str) -> DataFrame:
    """Route rows of active lots at or after the current step, plus every linked step."""
    return R.remaining_route(read_table(spark, root, "route_steps"), _active(spark, root)).select(
        "line_id", "lot_id", "order_seq", "step_seq", "delay_step_type", "step_skip_yn", "is_after")


REMAINING_ROUTE_SQL = f"""WITH {ACTIVE_LOTS_CTES},
r AS (SELECT DISTINCT * FROM route_steps)
SELECT r.line_id, r.lot_id, r.order_seq, r.step_seq, r.delay_step_type, r.step_skip_yn,
       CASE WHEN r.order_seq > a.order_seq THEN true WHEN r.order_seq = a.order_seq THEN false END AS is_after
FROM r JOIN act a ON r.lot_id = a.lot_id AND r.line_id = a.line
WHERE r.order_seq >= a.order_seq OR r.delay_step_type IN ('S', 'Y')
"""


def current_block(spark: SparkSession, root: str) -> DataFrame:
    """Each active lot's current step plus the later steps of its block."""
    return R.current_block(read_table(spark, root, "route_steps"), _active(spark, root)).select(
        "line_id", "lot_id", "order_seq", "step_seq", "eqp_group_id", "recipe_id", "is_current", "block_no"
    ).distinct()


# Current-block rows of active lots (``cb``), after the active-lot and block expressions.
CURRENT_BLOCK_CTES = f"""{ACTIVE_LOTS_CTES}, {ROUTE_BLOCK_CTES},
j AS (SELECT rb.*, a.order_seq AS lot_seq FROM rb JOIN act a ON rb.lot_id = a.lot_id
      WHERE rb.step_skip_yn IS NOT NULL AND rb.step_skip_yn <> 'Y'),
cur AS (SELECT line_id, lot_id, block_no AS cb FROM j WHERE order_seq = lot_seq),
cb AS (
  SELECT DISTINCT j.line_id, j.lot_id, j.order_seq, j.step_seq, j.eqp_group_id, j.recipe_id,
         j.order_seq = j.lot_seq AS is_current, j.block_no
  FROM j JOIN cur ON j.line_id = cur.line_id AND j.lot_id = cur.lot_id
  WHERE j.order_seq = j.lot_seq OR (j.order_seq > j.lot_seq AND j.block_no = cur.cb))
"""

CURRENT_BLOCK_SQL = f"""WITH {CURRENT_BLOCK_CTES}
SELECT * FROM cb
"""


def add_area(spark: SparkSession, root: str) -> DataFrame:
    """Fab area of every tool group named on the routes."""
    return R.step_areas(read_table(spark, root, "route_steps"), DEFAULT_CONFIG).select("eqp_group_id", "area")


ADD_AREA_SQL = """
SELECT eqp_group_id,
       CASE left(upper(trim(eqp_group_id)), 1)
         WHEN 'E' THEN 'ETCH' WHEN 'P' THEN 'PHOTO' WHEN 'M' THEN 'METRO' WHEN 'I' THEN 'IMP' WHEN 'F' THEN 'IMP'
         WHEN 'D' THEN 'DIFF' WHEN 'W' THEN 'CLN' WHEN 'T' THEN 'CVD' WHEN 'S' THEN 'METAL' WHEN 'C' THEN 'CMP' END AS area
FROM (SELECT DISTINCT eqp_group_id FROM route_steps)
"""


def flag_virtual(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder steps of every route."""
    return R.flag_virtual(read_table(spark, root, "route_steps"))


FLAG_VIRTUAL_SQL = """
SELECT DISTINCT line_id, lot_id, order_seq,
       coalesce(upper(eqp_group_id) LIKE '%WAIT%', false) OR coalesce(upper(recipe_id) LIKE '%WAIT%', false)
       OR coalesce(upper(step_seq) LIKE '%WAIT%', false) OR coalesce(upper(step_desc) LIKE '%WAIT%', false) AS is_virtual
FROM route_steps
"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats removed from the route extract, with rows before, after and removed.

    The de-duplicated route is written to a fresh folder under the shared checkpoint
    folder; rows are counted while they are written.
    """
    dedup, seen = distinct_counted(read_table(spark, root, "route_steps"))
    dedup.write.parquet(f"{work_dir(spark, 'route-dedup')}/route_steps.parquet")
    before, after = seen.get["before"] or 0, seen.get["after"]
    return spark.createDataFrame([(before, after, before - after)], "rows_before long, rows_after long, removed long")


DISTINCT_ROWS_SQL = """
SELECT (SELECT count(*) FROM route_steps) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM route_steps)) AS rows_after,
       (SELECT count(*) FROM route_steps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM route_steps)) AS removed
"""
