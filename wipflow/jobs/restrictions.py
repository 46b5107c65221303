"""Jobs over track-in restriction rules: states, resolution, paths and the wildcard match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.jobs.equipment import CANDIDATE_CTES, EQUIPMENT_CTES, candidate_tools
from wipflow.operators import restrictions as T
from wipflow.operators.equipment import equipment_dims
from wipflow.session import materialize, write_report
from wipflow.sources.tables import read_table


def _states(spark: SparkSession, root: str) -> DataFrame:
    return T.restriction_state(read_table(spark, root, "tip_rules"), DEFAULT_CONFIG)


def restriction_state(spark: SparkSession, root: str) -> DataFrame:
    """Raw restriction rules as states per tool or chamber unit."""
    return _states(spark, root)


# Restriction states (``st``), resolved rules (``res``) and paths (``rp``) in DuckDB.
RULE_CTES = f"""
st AS (
  SELECT DISTINCT line_id, process, step, ppid, eqpid,
         CASE WHEN eqpid IS NULL THEN NULL
              WHEN chamberid IS NULL OR chamberid IN ('-', 'MAIN') THEN eqpid
              ELSE eqpid || '-' || chamberid END AS unit,
         CASE WHEN type = 'DOING' THEN 'DOING'
              WHEN type = 'PREVENT' THEN (CASE WHEN checkcount = 0 OR coalesce(tkin_count, 0) >= checkcount
                                               THEN 'PREVENT' ELSE 'DOING' END) END AS state,
         coalesce(eventtime, updated) AS rule_time, coalesce(lot_type, '-') AS lot_type
  FROM tip_rules WHERE owner IN ('ENG', 'MFG', 'QA', 'PIE', 'YE')),
stg AS (
  SELECT *,
    max(CASE WHEN state = 'DOING' THEN rule_time END) OVER g AS newest_doing,
    max(rule_time) OVER g AS newest
  FROM st WHERE state IS NOT NULL
  WINDOW g AS (PARTITION BY line_id, process, step, ppid, unit, lot_type)),
res AS (
  SELECT DISTINCT line_id, process, step, ppid, eqpid, unit, state, rule_time, lot_type FROM stg
  WHERE CASE WHEN newest_doing IS NOT NULL THEN state = 'DOING' AND rule_time = newest_doing
             ELSE rule_time = newest END)
"""

RESTRICTION_STATE_SQL = f"""WITH {RULE_CTES}
SELECT * FROM st
"""


def resolve_restrictions(spark: SparkSession, root: str) -> DataFrame:
    """Conflicting restriction rules resolved per key; the newest in-progress rule wins."""
    return T.resolve_restrictions(_states(spark, root))


RESOLVE_RESTRICTIONS_SQL = f"""WITH {RULE_CTES}
SELECT * FROM res
"""


def restriction_paths(spark: SparkSession, root: str) -> DataFrame:
    """Tool and chamber rules combined into one state per restricted path."""
    dims = equipment_dims(read_table(spark, root, "equipment"))
    return T.restriction_paths(T.resolve_restrictions(_states(spark, root)), dims).select(
        "line_id", "process", "step", "ppid", "eqpid", "lot_type", "path", "state", "path_time").distinct()


PATH_CTES = f"""{RULE_CTES},
tr AS (SELECT * FROM res WHERE unit IS NOT DISTINCT FROM eqpid),
cr AS (SELECT * FROM res WHERE unit IS DISTINCT FROM eqpid),
rp AS (
  SELECT DISTINCT t.line_id, t.process, t.step, t.ppid, t.eqpid, t.lot_type,
    CASE WHEN coalesce(starts_with(d.batch_kind, 'BATCH'), false) OR c.unit IS NULL THEN t.eqpid ELSE c.unit END AS path,
    CASE WHEN t.state = 'PREVENT' OR c.state = 'PREVENT' THEN 'PREVENT' ELSE 'DOING' END AS state,
    CASE WHEN coalesce(starts_with(d.batch_kind, 'BATCH'), false) OR c.unit IS NULL THEN t.rule_time
         ELSE c.rule_time END AS path_time
  FROM tr t
  LEFT JOIN cr c ON t.line_id IS NOT DISTINCT FROM c.line_id AND t.process IS NOT DISTINCT FROM c.process
    AND t.step IS NOT DISTINCT FROM c.step AND t.ppid IS NOT DISTINCT FROM c.ppid AND t.eqpid IS NOT DISTINCT FROM c.eqpid
  LEFT JOIN dims d ON d.line_id = t.line_id AND d.eqp_id = t.eqpid AND d.tool_kind = 'EQP')
"""

RESTRICTION_PATHS_SQL = f"""WITH {EQUIPMENT_CTES}, {PATH_CTES}
SELECT * FROM rp
"""


def _is_wild_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '' OR {c} = '-')"


def _candidates_and_paths(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cands = materialize(candidate_tools(spark, root))
    dims = equipment_dims(read_table(spark, root, "equipment"))
    states = T.prune_restrictions(_states(spark, root), cands)
    return cands, T.restriction_paths(T.resolve_restrictions(states), dims)


def wildcard_restriction_match(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate step and tool matched to every restriction rule covering it."""
    return T.restriction_matches(*_candidates_and_paths(spark, root))


MATCH_CTES = f"""{CANDIDATE_CTES}, {PATH_CTES},
wm AS (
  SELECT DISTINCT c.lot_id, c.order_seq, c.eqp_id, r.process, r.step, r.ppid, r.eqpid,
         r.lot_type AS rule_lot_type, r.path, r.state, r.path_time,
         CASE WHEN {_is_wild_sql('r.lot_type')} OR {_is_wild_sql('r.process')} OR {_is_wild_sql('r.step')}
                OR {_is_wild_sql('r.ppid')} OR {_is_wild_sql('r.eqpid')} THEN 'wildcard' ELSE 'exact' END AS match_kind
  FROM cand c JOIN rp r ON c.line_id = r.line_id
   AND ({_is_wild_sql('r.lot_type')} OR r.lot_type = c.lot_type)
   AND ({_is_wild_sql('r.process')} OR r.process = c.proc_id)
   AND ({_is_wild_sql('r.step')} OR r.step = c.step_seq)
   AND ({_is_wild_sql('r.ppid')} OR r.ppid = c.recipe_id)
   AND ({_is_wild_sql('r.eqpid')} OR r.eqpid = c.eqp_id))
"""

WILDCARD_RESTRICTION_MATCH_SQL = f"""WITH {MATCH_CTES}
SELECT * FROM wm
"""


def prune_restrictions(spark: SparkSession, root: str) -> DataFrame:
    """Restriction rules that can meet some candidate step and tool; no match is lost."""
    return T.prune_restrictions(_states(spark, root), candidate_tools(spark, root)).select(
        "line_id", "process", "step", "ppid", "eqpid", "unit", "state", "rule_time", "lot_type")


PRUNE_RESTRICTIONS_SQL = f"""WITH {CANDIDATE_CTES}, {RULE_CTES}
SELECT s.* FROM st s
WHERE ({_is_wild_sql('s.process')} OR EXISTS (SELECT 1 FROM cand c WHERE c.line_id = s.line_id AND c.proc_id = s.process))
  AND ({_is_wild_sql('s.step')} OR EXISTS (SELECT 1 FROM cand c WHERE c.line_id = s.line_id AND c.step_seq = s.step))
  AND ({_is_wild_sql('s.ppid')} OR EXISTS (SELECT 1 FROM cand c WHERE c.line_id = s.line_id AND c.recipe_id = s.ppid))
  AND ({_is_wild_sql('s.eqpid')} OR EXISTS (SELECT 1 FROM cand c WHERE c.line_id = s.line_id AND c.eqp_id = s.eqpid))
"""


def match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate with the rules it matched, or one row showing it matched none."""
    m = T.candidate_matches(*_candidates_and_paths(spark, root), "left")
    # Each candidate row has its own copy of the matches.
    return m.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("candidates").cast("int")))).select(
        "lot_id", "order_seq", "eqp_id", F.col("match_kind").isNotNull().alias("matched"), "path", "state", "match_kind")


MATCH_AUDIT_SQL = f"""WITH {MATCH_CTES}
SELECT c.lot_id, c.order_seq, c.eqp_id, w.lot_id IS NOT NULL AS matched, w.path, w.state, w.match_kind
FROM cand c LEFT JOIN wm w ON c.lot_id = w.lot_id AND c.order_seq = w.order_seq AND c.eqp_id IS NOT DISTINCT FROM w.eqp_id
"""


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per line, overlap of rule processes and route processes, wildcards counted apart.

    Up to 20 processes that only one side has are written as the report ``key-overlap-samples``.
    """
    report, samples = T.key_overlap(_states(spark, root), read_table(spark, root, "route_steps"), 20)
    write_report(samples, "key-overlap-samples")
    return report


KEY_OVERLAP_SQL = f"""WITH {RULE_CTES},
rp AS (SELECT DISTINCT line_id, process AS p FROM st WHERE NOT {_is_wild_sql('process')}),
qp AS (SELECT DISTINCT line_id, proc_id AS p FROM route_steps),
lines AS (SELECT line_id FROM rp UNION SELECT line_id FROM qp UNION SELECT line_id FROM st WHERE {_is_wild_sql('process')})
SELECT l.line_id,
  (SELECT count(*) FROM rp JOIN qp USING (line_id, p) WHERE rp.line_id = l.line_id) AS both,
  (SELECT count(*) FROM rp WHERE rp.line_id = l.line_id AND NOT EXISTS (SELECT 1 FROM qp WHERE qp.line_id = rp.line_id AND qp.p = rp.p)) AS rules_only,
  (SELECT count(*) FROM qp WHERE qp.line_id = l.line_id AND NOT EXISTS (SELECT 1 FROM rp WHERE qp.line_id = rp.line_id AND qp.p = rp.p)) AS route_only,
  (SELECT count(*) FROM st WHERE st.line_id = l.line_id AND {_is_wild_sql('st.process')}) AS wildcard_rules
FROM lines l
"""
