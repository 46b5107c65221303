"""Jobs over lot issues: open records of the newest version, one record per kind and step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wipflow.config import DEFAULT_CONFIG
from wipflow.jobs.lots import ACTIVE_LOTS_CTES
from wipflow.jobs.sql_parts import age_sql
from wipflow.operators import issues as I
from wipflow.operators.lots import active_lots
from wipflow.sources.tables import read_table


def _open(spark: SparkSession, root: str) -> DataFrame:
    lots = active_lots(read_table(spark, root, "lots"), DEFAULT_CONFIG)
    return I.open_issues(read_table(spark, root, "lot_issues"), lots)


def open_issues(spark: SparkSession, root: str) -> DataFrame:
    """Open issue records of work-in-process lots from the newest extract version."""
    return _open(spark, root).select(
        "line_id", "item_type", "status_seq", "lot_id", "step_seq", "hold_user_name", "issue_reason_cont",
        "issue_date", "version_desc")


# Open issues of active lots (``oi``) after the active-lot expressions.
OPEN_ISSUE_CTES = f"""{ACTIVE_LOTS_CTES},
oi AS (
  SELECT line_id, item_type, status_seq, lot_id, step_seq, hold_user_name, issue_reason_cont, issue_date, version_desc
  FROM lot_issues
  WHERE version_desc = (SELECT max(version_desc) FROM lot_issues)
    AND status_seq IN ('0', '1', '3') AND lot_id IN (SELECT lot_id FROM act))
"""

OPEN_ISSUES_SQL = f"""WITH {OPEN_ISSUE_CTES}
SELECT * FROM oi
"""


def latest_issues(spark: SparkSession, root: str) -> DataFrame:
    """One hold, exception and FTP record per lot and step, with age and reason."""
    return I.latest_issues(_open(spark, root), DEFAULT_CONFIG)


LATEST_ISSUE_CTES = f"""{OPEN_ISSUE_CTES},
li AS (
  SELECT line_id, lot_id, step_seq, kind, item_type, issue_date, {age_sql('issue_date')} AS age_days,
         issue_reason_cont AS reason, hold_user_name IS NOT NULL AS present
  FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id, lot_id, step_seq, kind
      ORDER BY item_type DESC, issue_date DESC, hold_user_name ASC NULLS LAST, issue_reason_cont ASC NULLS LAST) AS rn
    FROM (SELECT *, CASE item_type WHEN 'HOLD LOT' THEN 'hold' WHEN 'FUTUREHOLD' THEN 'hold'
                                   WHEN 'EXCEPTION' THEN 'exception' WHEN 'FTkinPvLot' THEN 'ftp' END AS kind
          FROM oi WHERE issue_date IS NOT NULL) k
    WHERE kind IS NOT NULL) x
  WHERE rn = 1)
"""

LATEST_ISSUES_SQL = f"""WITH {LATEST_ISSUE_CTES}
SELECT * FROM li
"""
