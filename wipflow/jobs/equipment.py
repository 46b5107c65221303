"""Jobs over equipment and tool groups: current states, members, paths and tool fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.jobs.lots import parsed_time_sql
from wipflow.jobs.route import CURRENT_BLOCK_CTES
from wipflow.operators import equipment as E
from wipflow.operators.lots import active_lots
from wipflow.operators.route import current_block
from wipflow.sources.tables import read_table


def equipment_dims(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every tool and chamber from its line's newest equipment load."""
    return E.equipment_dims(read_table(spark, root, "equipment")).select(
        "line_id", "eqp_id", "tool_kind", "eqp_status", "batch_kind", "changed_at", "loaded_at")


# Newest equipment load per line (``dims``) and newest load per tool group (``mem``).
EQUIPMENT_CTES = f"""
dims AS (
  SELECT DISTINCT ON (line_id, eqp_id) line_id, eqp_id, tool_kind, eqp_status, batch_kind,
         {parsed_time_sql('eqp_status_change_time')} AS changed_at, loaded_at
  FROM equipment e
  WHERE loaded_at = (SELECT max(loaded_at) FROM equipment x WHERE x.line_id = e.line_id)
    AND tool_kind IN ('EQP', 'CHAMBER')),
mem AS (
  SELECT DISTINCT line_id, eqp_group_name, eqp_id, loaded_at FROM tool_groups g
  WHERE loaded_at = (SELECT max(loaded_at) FROM tool_groups x
                     WHERE x.line_id = g.line_id AND x.eqp_group_name = g.eqp_group_name)
    AND NOT contains(upper(eqp_id), 'OFF'))
"""

EQUIPMENT_DIMS_SQL = f"""WITH {EQUIPMENT_CTES}
SELECT * FROM dims
"""


def latest_members(spark: SparkSession, root: str) -> DataFrame:
    """Current members of each tool group."""
    return E.latest_members(read_table(spark, root, "tool_groups"))


LATEST_MEMBERS_SQL = f"""WITH {EQUIPMENT_CTES}
SELECT * FROM mem
"""


def chamber_status(spark: SparkSession, root: str) -> DataFrame:
    """Every chamber paired with its parent tool's state; chamberless tools as their own path."""
    return E.chamber_status(E.equipment_dims(read_table(spark, root, "equipment")))


# One row per (line, path) of the current equipment (``paths``).
CHAMBER_CTES = f"""{EQUIPMENT_CTES},
ch AS (SELECT line_id, eqp_id AS path,
              CASE WHEN contains(eqp_id, '-') THEN split_part(eqp_id, '-', 1)
                   WHEN contains(eqp_id, '_') THEN split_part(eqp_id, '_', 1) ELSE eqp_id END AS tool_id,
              eqp_status AS chamber_status FROM dims WHERE tool_kind = 'CHAMBER'),
tl AS (SELECT line_id, eqp_id AS path, eqp_id AS tool_id, CAST(NULL AS VARCHAR) AS chamber_status
       FROM dims d WHERE tool_kind = 'EQP'
         AND NOT EXISTS (SELECT 1 FROM ch WHERE ch.line_id = d.line_id AND ch.tool_id = d.eqp_id)),
paths AS (
  SELECT p.line_id, p.path, p.tool_id, t.eqp_status AS tool_status, p.chamber_status, t.batch_kind
  FROM (SELECT * FROM ch UNION ALL SELECT * FROM tl) p
  LEFT JOIN dims t ON t.line_id = p.line_id AND t.eqp_id = p.tool_id AND t.tool_kind = 'EQP')
"""

CHAMBER_STATUS_SQL = f"""WITH {CHAMBER_CTES}
SELECT * FROM paths
"""


def expand_group_names(spark: SparkSession, root: str) -> DataFrame:
    """Member tool ids encoded by abbreviated tool-group names."""
    return E.expand_group_names(read_table(spark, root, "tool_groups"))


def stray_members(spark: SparkSession, root: str) -> DataFrame:
    """Current members that their group's abbreviated name does not account for."""
    return E.stray_members(E.latest_members(read_table(spark, root, "tool_groups")))


# Member ids derived from group names with `_` (``gm``): tokens left to right, digits-only
# tokens taking the prefix and last number of the nearest id token before them.
GROUP_MEMBER_CTES = """
gn AS (SELECT DISTINCT eqp_group_name AS n FROM tool_groups WHERE contains(eqp_group_name, '_')),
gt AS (SELECT n, unnest(string_split(n, '_')) AS tok, unnest(generate_series(1, len(string_split(n, '_')))) AS pos
       FROM gn),
gk AS (SELECT n, pos, tok, regexp_matches(tok, '[^0-9]') AS is_id FROM gt WHERE tok <> ''),
gs AS (SELECT *,
         last_value(CASE WHEN is_id THEN regexp_replace(tok, '[0-9]', '', 'g') END IGNORE NULLS)
           OVER (PARTITION BY n ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prefix,
         last_value(CASE WHEN is_id THEN regexp_replace(tok, '[^0-9]', '', 'g') END IGNORE NULLS)
           OVER (PARTITION BY n ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lastnum
       FROM gk),
gm AS (
  SELECT n AS eqp_group_name, tok AS member_id FROM gs WHERE is_id OR prefix IS NULL
  UNION SELECT n, prefix || tok FROM gs WHERE NOT is_id AND prefix IS NOT NULL
  UNION SELECT n, prefix || left(lastnum, length(lastnum) - length(tok)) || tok FROM gs
        WHERE NOT is_id AND prefix IS NOT NULL AND length(tok) < length(lastnum))
"""

EXPAND_GROUP_NAMES_SQL = f"""WITH {GROUP_MEMBER_CTES}
SELECT * FROM gm
"""

STRAY_MEMBERS_SQL = f"""WITH {EQUIPMENT_CTES}, {GROUP_MEMBER_CTES}
SELECT DISTINCT m.line_id, m.eqp_group_name, m.eqp_id FROM mem m
WHERE contains(m.eqp_group_name, '_')
  AND NOT EXISTS (SELECT 1 FROM gm WHERE gm.eqp_group_name = m.eqp_group_name AND upper(gm.member_id) = upper(m.eqp_id))
"""


def mixed_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tool groups in use whose current members mix batch, single and unmatched tools."""
    return E.mixed_groups(
        read_table(spark, root, "route_steps"),
        E.latest_members(read_table(spark, root, "tool_groups")),
        E.equipment_dims(read_table(spark, root, "equipment")),
    ).select("line_id", "eqp_group_name", "classes", "member_cnt")


MIXED_GROUPS_SQL = f"""WITH {EQUIPMENT_CTES},
used AS (SELECT DISTINCT line_id, eqp_group_id AS eqp_group_name FROM route_steps),
cls AS (
  SELECT m.line_id, m.eqp_group_name, m.eqp_id,
         CASE WHEN starts_with(d.batch_kind, 'BATCH') THEN 'batch' WHEN d.batch_kind IS NOT NULL THEN 'single'
              ELSE 'unmatched' END AS c
  FROM mem m JOIN used u ON u.line_id = m.line_id AND u.eqp_group_name = m.eqp_group_name
  LEFT JOIN dims d ON d.line_id = m.line_id AND d.eqp_id = m.eqp_id AND d.tool_kind = 'EQP')
SELECT line_id, eqp_group_name, list_sort(list_distinct(list(c))) AS classes, count(*) AS member_cnt
FROM cls GROUP BY line_id, eqp_group_name HAVING count(DISTINCT c) > 1
"""


def candidate_tools(spark: SparkSession, root: str) -> DataFrame:
    """Current-block steps fanned out to their group members, with the lot's type and process."""
    lots = active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)
    steps = current_block(read_table(spark, root, "route_steps"), lots)
    fanned = E.expand_tools(
        steps, E.latest_members(read_table(spark, root, "tool_groups")),
        E.equipment_dims(read_table(spark, root, "equipment")))
    return fanned.select(
        "line_id", "lot_id", F.col("lot_lot_type").alias("lot_type"), F.col("lot_proc_id").alias("proc_id"),
        "order_seq", "step_seq", "recipe_id", "eqp_group_id", "eqp_id", "eqp_status", "batch_kind"
    ).distinct()


def expand_tools(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope step fanned out to its group's current members and their state."""
    return candidate_tools(spark, root)


# Candidate steps and tools (``cand``) after the current-block and equipment expressions.
CANDIDATE_CTES = f"""{CURRENT_BLOCK_CTES}, {EQUIPMENT_CTES},
cand AS (
  SELECT DISTINCT cb.line_id, cb.lot_id, a.lot_type, a.proc_id, cb.order_seq, cb.step_seq, cb.recipe_id, cb.eqp_group_id,
         m.eqp_id, d.eqp_status, d.batch_kind
  FROM cb JOIN act a ON cb.lot_id = a.lot_id
  LEFT JOIN mem m ON m.line_id = cb.line_id AND m.eqp_group_name = cb.eqp_group_id
  LEFT JOIN dims d ON d.line_id = cb.line_id AND d.eqp_id = m.eqp_id AND d.tool_kind = 'EQP')
"""

EXPAND_TOOLS_SQL = f"""WITH {CANDIDATE_CTES}
SELECT * FROM cand
"""
