"""Jobs that maintain stores: moves, extract batches, live and shift snapshots, corrections.

Each job writes its stores under a fresh folder of the session's shared checkpoint
folder, and returns what it reads back, so the result shows the stored state.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG
from wipflow.functions.calendar import RefreshPolicy, between, refresh_range
from wipflow.functions.timestamps import ts_literal
from wipflow.functions.values import blank_to_null
from wipflow.jobs.causes import MODULE_JOIN_SQL
from wipflow.jobs.history import history
from wipflow.operators import moves as M
from wipflow.operators.common import attach_scalars
from wipflow.operators.history import latest_snapshot
from wipflow.operators import rule_joins as RJ
from wipflow.plans import snapshot as P
from wipflow.plans.status import StatusInputs
from wipflow.session import materialize, work_dir, write_report
from wipflow.sources import stores as ST
from wipflow.sources.schemas import TABLE_KEYS
from wipflow.sources.tables import Tables, read_table, table_path


def move_refresh(spark: SparkSession, root: str,
                 policy: RefreshPolicy = between(*DEFAULT_CONFIG.move_range)) -> DataFrame:
    """Refresh the stored move tables for the shifts that ``policy`` names, and read the shift table."""
    store = work_dir(spark, "moves")
    start, end = refresh_range(policy, DEFAULT_CONFIG.now)
    evs = M.move_events(read_table(spark, root, "track_outs"), DEFAULT_CONFIG, start, end)
    ST.refresh_moves(store, M.lot_moves(evs), start, end, datetime.now())
    return ST.read_moves(spark, f"{store}/move_shift").select(
        "biz_date", "shift", "sys_line_id", "move_qty", "lot_cnt")


def changed_moves(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh stored moves where track-outs have changed, and return those shifts with their number of moves.

    ``store`` is the folder of a store to bring up to date; a new one takes every shift.
    """
    evs = M.counted_moves(read_table(spark, root, "track_outs"), DEFAULT_CONFIG)
    return ST.refresh_changed_moves(store or work_dir(spark, "moves"), evs, datetime.now())


CHANGED_MOVES_SQL = """
WITH e AS (
  SELECT tkout_date - INTERVAL 1 MICROSECOND + INTERVAL 2 HOUR AS u FROM track_outs
  WHERE lot_transn_type = 'TrackOut' AND lot_type IN ('PP', 'PB', 'PG') AND sys_line_id IN ('A', 'B', 'C')
    AND tkout_date IS NOT NULL)
SELECT CAST(u AS DATE) AS biz_date, ['GY', 'DAY', 'SW'][CAST(floor(hour(u) / 8) AS INTEGER) + 1] AS shift, count(*) AS events
FROM e GROUP BY ALL
"""


# The tables of one extract batch, in manifest order.
MANIFEST_TABLES = ("lots", "route_steps", "tip_rules", "equipment", "tool_groups", "lot_issues", "track_outs",
                   "product_rules")


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def extract_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write the eight extract tables as one batch and return the manifest of its day."""
    store = work_dir(spark, "extract")
    tables = {n: (_raw(spark, root, n), TABLE_KEYS[n]) for n in MANIFEST_TABLES}
    ST.write_extract_batch(f"{store}/batch", tables, DEFAULT_CONFIG.now, f"{store}/manifests")
    return ST.day_manifest(spark, f"{store}/manifests", DEFAULT_CONFIG.now).select(
        "table_name", "row_count", "col_count", "first_cols")


EXTRACT_MANIFEST_SQL = """
WITH t AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in MANIFEST_TABLES) + """),
c AS (SELECT table_name, count(*) AS n,
             string_agg(CASE WHEN ordinal_position <= 5 THEN lower(column_name) END, ',' ORDER BY ordinal_position) AS first_cols
      FROM information_schema.columns GROUP BY table_name)
SELECT t.table_name, t.row_count, CAST(c.n AS INTEGER) AS col_count, c.first_cols FROM t JOIN c USING (table_name)
"""

STATUS_TABLES = ("lots", "route_steps", "tip_rules", "equipment", "tool_groups", "lot_issues")


def batch_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Gate a freshly written batch: first look, after marking it processed, and forced."""
    batch = work_dir(spark, "batch")
    processed = work_dir(spark, "processed")
    ST.write_extract_batch(batch, {n: (_raw(spark, root, n), TABLE_KEYS[n]) for n in STATUS_TABLES},
                           DEFAULT_CONFIG.now, f"{batch}/_manifests")
    manifest = ST.manifest_path(f"{batch}/_manifests", batch, DEFAULT_CONFIG.now)
    first = ST.batch_readiness(spark, manifest, STATUS_TABLES, processed)
    finished = first.first()["finished_at"]
    ST.mark_processed(spark, processed, finished)
    again = ST.batch_readiness(spark, manifest, STATUS_TABLES, processed)
    forced = ST.batch_readiness(spark, manifest, STATUS_TABLES, processed, force=True)
    wider = ST.batch_readiness(spark, manifest, (*STATUS_TABLES, "track_outs"), work_dir(spark, "processed"))
    return (first.withColumn("check", F.lit("new batch"))
            .unionByName(again.withColumn("check", F.lit("already processed")))
            .unionByName(forced.withColumn("check", F.lit("forced")))
            .unionByName(wider.withColumn("check", F.lit("table missing"))))


LIVE_COLUMNS = ("snapshot_at", "lot_id", "order_seq", "lot_status", "step_status")


def publish_live(spark: SparkSession, root: str) -> DataFrame:
    """Publish every stored snapshot into a live store and read the store back."""
    rows = history(spark, root)
    store = work_dir(spark, "live")
    log = ST.log_rows(rows, "publish", datetime.now(), datetime.now())
    return ST.publish_live(f"{store}/live", f"{store}/load_log", rows, log, DEFAULT_CONFIG.live_keep).select(*LIVE_COLUMNS)


PUBLISH_LIVE_SQL = """
SELECT snapshot_at, lot_id, order_seq, lot_status, step_status FROM wip_history
WHERE snapshot_at IN (SELECT DISTINCT snapshot_at FROM wip_history ORDER BY snapshot_at DESC LIMIT 2)
"""


def load_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot build from the load log: first start, last end, sums, wall time, extract range.

    A last row with NULL ``snapshot_at`` gives the totals of all builds.
    """
    log = read_table(spark, root, "load_log").withColumn("extract_at", blank_to_null("query_time").try_cast("timestamp_ntz"))
    t = log.rollup("snapshot_at").agg(
        F.min("load_start").alias("first_start"), F.max("load_end").alias("last_end"),
        F.sum("elapsed_sec").alias("sum_seconds"), F.sum("row_count").alias("sum_rows"),
        F.min("extract_at").alias("first_extract"), F.max("extract_at").alias("last_extract"))
    return t.withColumn("wall_seconds", F.timestamp_diff("MICROSECOND", "first_start", "last_end") / 1e6)


LOAD_TOTALS_SQL = """
SELECT snapshot_at, min(load_start) AS first_start, max(load_end) AS last_end, sum(elapsed_sec) AS sum_seconds,
       CAST(sum(row_count) AS BIGINT) AS sum_rows, min(TRY_CAST(query_time AS TIMESTAMP)) AS first_extract,
       max(TRY_CAST(query_time AS TIMESTAMP)) AS last_extract, (epoch_us(max(load_end)) - epoch_us(min(load_start))) / 1e6 AS wall_seconds
FROM load_log GROUP BY ROLLUP (snapshot_at)
"""


def promote_history(spark: SparkSession, root: str) -> DataFrame:
    """Offer every stored snapshot to its shift and return the kept metadata."""
    store = work_dir(spark, "history")
    meta = ST.promote_history(f"{store}/history", f"{store}/meta", history(spark, root))
    return meta.select("biz_date", "shift", "snapshot_at", "dist_sec", "row_count")


PROMOTE_HISTORY_SQL = """
WITH s AS (SELECT snapshot_at, count(*) AS row_count FROM wip_history GROUP BY 1),
t AS (SELECT *, CAST(snapshot_at + INTERVAL 2 HOUR AS DATE) AS biz_date,
             CAST(floor(hour(snapshot_at + INTERVAL 2 HOUR) / 8) AS INTEGER) AS idx FROM s),
u AS (SELECT *, ['GY', 'DAY', 'SW'][idx + 1] AS shift,
             CAST(biz_date AS TIMESTAMP) - INTERVAL 2 HOUR + idx * INTERVAL 8 HOUR AS shift_start FROM t),
d AS (SELECT biz_date, shift, snapshot_at, row_count,
             abs(epoch_us(snapshot_at) - epoch_us(shift_start)) // 1000000 AS dist FROM u)
SELECT biz_date, shift, arg_min(snapshot_at, (dist, snapshot_at)) AS snapshot_at, CAST(min(dist) AS BIGINT) AS dist_sec,
       CAST(arg_min(row_count, (dist, snapshot_at)) AS BIGINT) AS row_count
FROM d GROUP BY biz_date, shift
"""


def _history_store(spark: SparkSession, root: str) -> str:
    """A store of the snapshot history with a partition for each snapshot."""
    store = work_dir(spark, "history")
    ST.overwrite_snapshots(history(spark, root), store)
    return store


def backfill_virtual(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with waiting lots on a virtual current step turned BLOCKED.

    How many rows and snapshots change is written as the report ``backfill-preview``
    first; then only those snapshots are rewritten.
    """
    store = _history_store(spark, root)
    fixed = ST.backfill_virtual(spark.read.parquet(store))
    write_report(fixed.agg(F.count_if("changed").alias("rows"),
                           F.count_distinct(F.when(F.col("changed"), F.col("snapshot_at"))).alias("snapshots")),
                 "backfill-preview")
    changed = fixed.where("changed").select("snap_id").distinct()
    # Staged, since the store cannot be read while it is written.
    ST.overwrite_snapshots(materialize(fixed.join(changed, "snap_id", "left_semi").drop("changed"), "backfill"), store)
    return spark.read.parquet(store).select(*LIVE_COLUMNS)


BACKFILL_VIRTUAL_SQL = """
WITH v AS (
  SELECT DISTINCT snapshot_at, lot_id FROM wip_history
  WHERE is_current AND lot_status = 'WAIT'
    AND (contains(upper(recipe_id), 'WAIT') OR contains(upper(step_seq), 'WAIT')
         OR len(list_filter(coalesce(eqpline, []), lambda x: contains(upper(x), 'WAIT'))) > 0))
SELECT w.snapshot_at, w.lot_id, w.order_seq,
       CASE WHEN v.lot_id IS NOT NULL THEN 'BLOCKED' ELSE w.lot_status END AS lot_status,
       CASE WHEN v.lot_id IS NOT NULL AND w.is_current THEN 'BLOCKED' ELSE w.step_status END AS step_status
FROM wip_history w LEFT JOIN v USING (snapshot_at, lot_id)
"""


def reclassify_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored snapshot with ``cause_detail`` recomputed from the hold-type rules.

    Only that snapshot is rewritten. How many of its lots a rule matched is written as the
    report ``reclassified-lots``.
    """
    store = _history_store(spark, root)
    rules = read_table(spark, root, "hold_type_rules")
    fixed = materialize(P.with_cause_detail(latest_snapshot(spark.read.parquet(store)), rules), "reclassified")
    lots = fixed.groupBy("lot_id").agg(F.bool_or(F.col("cause_detail").isNotNull()).alias("matched"))
    write_report(lots.agg(F.count_if("matched").alias("matched_lots"), F.count(F.lit(1)).alias("lots")), "reclassified-lots")
    ST.overwrite_snapshots(fixed, store)
    return latest_snapshot(spark.read.parquet(store)).select("snapshot_at", "lot_id", "order_seq", "cause_detail")


def clean_rules(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hold-type rules, committed as the new version of a rule store and read back.

    How many rules were kept and dropped is written as the report ``clean-rules``.
    """
    return store_rules(spark, *RJ.clean_hold_rules(read_table(spark, root, "hold_type_rules")), "clean-rules")


def store_rules(spark: SparkSession, kept: DataFrame, seen: Observation, report: str) -> DataFrame:
    """Commit cleaned rules as the new version of a rule store, report their counts and read them back."""
    store = work_dir(spark, "rules")
    ST.commit_version(kept, store)
    n = seen.get
    write_report(spark.createDataFrame([(n["kept"], (n["all"] or 0) - n["kept"])], "kept long, dropped long"), report)
    return ST.read_current(spark, store, kept.schema)


CLEAN_RULES_SQL = """
WITH t AS (
  SELECT id, nullif(trim(line), '') AS line, upper(coalesce(nullif(trim(type), ''), 'ALL')) AS type,
         nullif(trim(condition1), '') AS condition1, nullif(trim(condition2), '') AS condition2,
         nullif(trim(condition3), '') AS condition3, nullif(trim(type_name), '') AS type_name
  FROM hold_type_rules)
SELECT min(id) AS id, line, type, condition1, condition2, condition3, type_name FROM t
WHERE type_name IS NOT NULL AND coalesce(condition1, condition2, condition3) IS NOT NULL
GROUP BY line, type, condition1, condition2, condition3, type_name
"""


def clean_module_rules(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned module rules, stored like those of ``clean_rules``, with what each decides in the latest snapshot.

    A rule that decides nothing is never the most specific one, or covers no step in process.
    """
    rules = store_rules(spark, *RJ.clean_module_rules(read_table(spark, root, "module_rules")), "clean-module-rules")
    return RJ.rule_wins(latest_snapshot(history(spark, root)).select("lot_id", *RJ.MODULE_KEYS), rules)


CLEAN_MODULE_RULES_SQL = f"""
WITH t AS (
  SELECT id, {", ".join(f"nullif(trim({c}), '') AS {c}" for c in ("line", "proc_id", "start_layer", "end_layer", "start_stepseq", "end_stepseq", "module1"))},
         coalesce(nullif(trim(module2), ''), nullif(trim(module1), '')) AS module2
  FROM module_rules),
k AS (SELECT min(id) AS id, * EXCLUDE (id) FROM t WHERE module1 IS NOT NULL GROUP BY ALL),
w AS (SELECT rule_id, count(*) AS won_rows, count(DISTINCT lot_id) AS won_lots
      FROM ({MODULE_JOIN_SQL.replace("FROM module_rules)", "FROM k)")})
      WHERE snapshot_at = (SELECT max(snapshot_at) FROM wip_history) GROUP BY rule_id)
SELECT k.*, coalesce(won_rows, 0) AS won_rows, coalesce(won_lots, 0) AS won_lots FROM k LEFT JOIN w ON w.rule_id = k.id
"""


EVOLVE_SNAPSHOT_SQL = """
SELECT snapshot_at, lot_id, order_seq,
       CASE WHEN snapshot_at < TIMESTAMP '2026-03-20 00:00:00' THEN NULL ELSE module1 END AS module1,
       CASE WHEN snapshot_at < TIMESTAMP '2026-03-20 00:00:00' THEN NULL ELSE cause_detail END AS cause_detail
FROM wip_history
"""

SNAPSHOT_TABLES = (*STATUS_TABLES, "product_rules", "hold_type_rules", "cause_rules", "module_rules")


def wip_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The lot-step snapshot of the extract at the configured clock, in stored shape."""
    t = Tables(spark, root)
    return P.wip_snapshot(StatusInputs.from_tables(t), t.product_rules, t.hold_type_rules, t.module_rules,
                          DEFAULT_CONFIG)


def snapshot_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled cycle over a batch written from ``root``; returns the live store.

    Gate on the batch manifest, build the snapshot from the batch, publish it as
    live, promote it to its shift, log each stage, and only then mark the batch
    processed, so a failed cycle is retried by the next one.
    """
    store = work_dir(spark, "cycle")
    batch, processed = f"{store}/batch", f"{store}/processed"
    ST.write_extract_batch(batch, {n: (_raw(spark, root, n), TABLE_KEYS[n]) for n in SNAPSHOT_TABLES},
                           DEFAULT_CONFIG.now, f"{store}/manifests")
    gate = ST.batch_readiness(spark, ST.manifest_path(f"{store}/manifests", batch, DEFAULT_CONFIG.now), SNAPSHOT_TABLES,
                              processed).first()
    live_root, log_root = f"{store}/live", f"{store}/load_log"
    schema = None
    if gate["ready"]:
        started = time.time()
        snap = wip_snapshot(spark, batch)
        snap = ST.materialize_to(snap, f"{store}/staged")
        built = datetime.now()
        log = ST.log_rows(snap, "build", datetime.fromtimestamp(started), built)
        ST.publish_live(live_root, log_root, snap, log, DEFAULT_CONFIG.live_keep)
        ST.promote_history(f"{store}/history", f"{store}/meta", snap)
        ST.mark_processed(spark, processed, gate["finished_at"])
        schema = snap.schema
    if schema is None:
        return spark.createDataFrame([], "snapshot_at timestamp_ntz")
    return ST.read_live_store(spark, live_root, schema).select(*P.SNAPSHOT_COLUMNS)


def export_table(spark: SparkSession, root: str) -> DataFrame:
    """Export the latest stored snapshot as sorted CSV in files of at most 500 rows; read it back.

    The result carries each row as exported and the number of files it came from.
    """
    from wipflow.jobs.history import latest

    rows = latest(spark, root).select("snapshot_at", "line", "lot_id", "order_seq", "step_seq", "lot_status",
                                      "step_status", "qty")
    out = work_dir(spark, "export")
    ST.export_table(rows, out, ("line", "lot_id", "order_seq"), "csv", 500)
    back = spark.read.option("header", True).schema(rows.schema).csv(out).withColumn("__file", F.input_file_name())
    files = back.agg(F.count_distinct("__file").cast("long").alias("files"))
    return attach_scalars(back.drop("__file"), files)
