"""Stored tables: the live snapshot store, shift history, move tables, extract batches.

Plain Parquet has no transactions, so every store is written so that a reader never
sees half a write and a replay changes nothing:

* live snapshots lie in folders of their own, and the newest of a series of small
  commit files names those that count.
* small stores that are rewritten whole (shift metadata, the load log, rule tables)
  are *versioned*: each commit writes a new ``v=<n>`` folder,
  and readers take the greatest committed version (one with ``_SUCCESS``). A
  failed commit leaves an incomplete folder that no reader sees. Superseded
  versions are not removed here; the storage's lifecycle rules expire them.
* large stores (shift history, per-lot and per-shift moves) are partitioned by
  business date and shift and replaced partition by partition with Spark's
  dynamic partition overwrite, so only refreshed shifts are rewritten.

Writes that would read the path they replace are staged through the session's
checkpoint folder first.
"""

from __future__ import annotations

import json
import uuid
import zlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.functions.calendar import add_shift_columns, holding_shift_start
from wipflow.functions.timestamps import ts_literal
from wipflow.operators.common import attach_scalars
from wipflow.operators.history import latest_snapshot
from wipflow.operators.moves import lot_moves, with_move_shift
from wipflow.session import materialize


# --- file-system helpers --------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str, encoding: str = "utf-8") -> None:
    """Write a small text file (a manifest or marker) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode(encoding)))
    finally:
        out.close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only what they have written themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def materialize_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and continue from the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_evolved(spark: SparkSession, root: str) -> DataFrame:
    """Read a store whose older partitions lack newer columns; old rows show NULL there."""
    return spark.read.option("mergeSchema", True).parquet(root)


def export_table(df: DataFrame, path: str, order: tuple[str, ...], fmt: str = "parquet",
                 max_rows: int | None = None) -> None:
    """Write ``df`` sorted by ``order`` as Parquet or CSV, at most ``max_rows`` rows per file.

    The sort is a range shuffle, so files come out in key order without one task
    holding the whole table; ``maxRecordsPerFile`` bounds every file.
    """
    w = df.orderBy(*order).write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if max_rows:
        w = w.option("maxRecordsPerFile", max_rows)
    w.save(path)


# --- versioned stores -----------------------------------------------------------------------


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in child_names(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of the newest committed version, or an empty frame of ``schema``."""
    v = current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(f"{root}/v={v:06d}")
    # Partition columns of the version are added by discovery; keep the declared ones only.
    names = schema.names if hasattr(schema, "names") else spark.createDataFrame([], schema).columns
    return df.select(*names)


def commit_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as the next version of the store at ``root`` and return its number."""
    spark = df.sparkSession
    v = (current_version(spark, root) or 0) + 1
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root}/v={v:06d}")
    return v


# --- the live snapshot store ----------------------------------------------------------------


def snap_id(c: str = "snapshot_at") -> F.Column:
    """A path-safe partition value for a snapshot time."""
    return F.date_format(F.col(c), "yyyyMMddHHmmss")


# Folders of live snapshots that this process has written, and may therefore delete.
_written: set[str] = set()


def _live_commit(spark: SparkSession, live_root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest commit of a live store, and the folder of each snapshot that counts."""
    names = [n for n in child_names(spark, f"{live_root}/_commits") if n.endswith(".json")]
    if not names:
        return 0, {}
    last = max(names)
    return int(last[:-5]), json.loads(read_text(spark, f"{live_root}/_commits/{last}"))


def log_rows(rows: DataFrame, stage: str, started: datetime, finished: datetime) -> DataFrame:
    """One load-log row per snapshot for a stage that ran from ``started`` to ``finished``."""
    secs = (finished - started).total_seconds()
    return rows.groupBy("snapshot_at").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "snapshot_at", F.lit(stage).alias("stage"), ts_literal(started).alias("started_at"),
        ts_literal(finished).alias("finished_at"), F.lit(secs).alias("seconds"), "rows",
        F.col("snapshot_at").alias("extract_at"))


def publish_live(live_root: str, log_root: str, snapshots: DataFrame, log_rows: DataFrame | None = None,
                 keep: int = 2) -> DataFrame:
    """Publish snapshot rows into the live store, keeping the ``keep`` newest snapshots.

    ``snapshots`` may hold one snapshot or several (a replay). Each lies in a folder of its
    own, and a small commit file names the folders that count. So a publish writes its own
    snapshots only, replaces one by naming another folder, and readers never see half of it.
    The load log keeps the same snapshots. Replaced and outdated folders are deleted if this
    process has written them; others stay until the storage's own rules expire them.
    Publishing the same rows again gives the same store. Returns the new live rows.
    """
    spark = snapshots.sparkSession
    number, stored = _live_commit(spark, live_root)
    # Snapshot times are few: a couple per cycle.
    fresh = {r[0] for r in snapshots.select(snap_id()).distinct().collect()}
    kept = sorted(fresh | set(stored), reverse=True)[:keep]
    new = [t for t in kept if t in fresh]
    live = {t: stored[t] for t in kept if t not in fresh}
    if new:
        path = f"{live_root}/write={number + 1:06d}-{uuid.uuid4().hex[:8]}"
        snapshots.drop("snap_id").withColumn("snap_id", snap_id()).where(F.col("snap_id").isin(new)).write.mode(
            "errorifexists").partitionBy("snap_id").parquet(path)
        live |= {t: f"{path}/snap_id={t}" for t in new}
        _written.update(live[t] for t in new)
    write_text(spark, f"{live_root}/_commits/{number + 1:06d}.json", json.dumps(live, sort_keys=True))
    if log_rows is not None:
        old_log = read_current(spark, log_root, log_rows.schema)
        replaced = log_rows.select("snapshot_at", "stage").distinct()
        log = old_log.join(replaced, ["snapshot_at", "stage"], "left_anti").unionByName(log_rows)
        commit_version(materialize(log.where(snap_id().isin(kept))), log_root)
    for path in set(stored.values()) - set(live.values()):
        if path in _written:
            delete_path(spark, path)
            _written.discard(path)
    return read_live_store(spark, live_root, snapshots.drop("snap_id").schema)


def read_live_store(spark: SparkSession, live_root: str, schema) -> DataFrame:
    """All snapshots that count in a live store."""
    _, live = _live_commit(spark, live_root)
    return spark.read.schema(schema).parquet(*live.values()) if live else spark.createDataFrame([], schema)


def read_live(spark: SparkSession, live_root: str, schema, at: datetime | None = None) -> DataFrame:
    """The latest live snapshot, or the one at ``at``, without bookkeeping columns."""
    rows = read_live_store(spark, live_root, schema)
    if at is not None:
        return rows.where(F.col("snapshot_at") == ts_literal(at))
    return latest_snapshot(rows)


# --- shift history --------------------------------------------------------------------------

META_SCHEMA = "biz_date date, shift string, snapshot_at timestamp_ntz, dist_sec bigint, row_count bigint"


def offered_snapshots(rows: DataFrame) -> DataFrame:
    """Each offered snapshot with its own shift (left-closed), distance and row count."""
    per = rows.groupBy("snapshot_at").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    tagged = add_shift_columns(per, "snapshot_at", "left")
    dist = F.abs(F.timestamp_diff("SECOND", F.col("shift_start"), F.col("snapshot_at")))
    return tagged.select("biz_date", "shift", "snapshot_at", dist.cast("long").alias("dist_sec"), "row_count")


def promote_history(history_root: str, meta_root: str, rows: DataFrame) -> DataFrame:
    """Keep, per business shift, the snapshot closest to the shift start.

    Every snapshot in ``rows`` is offered to its own shift. It replaces the stored
    one only when it is a different snapshot and strictly closer; among equals the
    earlier wins, so offering snapshots together or one by one, in time order,
    gives the same result. Only shifts whose winner changed are rewritten (dynamic
    partition overwrite on ``(biz_date, shift)``); the metadata is committed last.
    Returns the new metadata.
    """
    spark = rows.sparkSession
    stored = read_current(spark, meta_root, META_SCHEMA)
    offered = offered_snapshots(rows)
    # Best offer per shift: smallest distance, then earliest.
    best = offered.groupBy("biz_date", "shift").agg(
        F.min(F.struct("dist_sec", "snapshot_at", "row_count")).alias("b")).select(
        "biz_date", "shift", "b.snapshot_at", "b.dist_sec", "b.row_count")
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns])
    j = best.join(s, (F.col("biz_date") == F.col("s_biz_date")) & (F.col("shift") == F.col("s_shift")), "full")
    better = F.col("s_snapshot_at").isNull() | (
        F.col("biz_date").isNotNull() & (F.col("snapshot_at") != F.col("s_snapshot_at"))
        & ((F.col("dist_sec") < F.col("s_dist_sec"))
           | ((F.col("dist_sec") == F.col("s_dist_sec")) & (F.col("snapshot_at") < F.col("s_snapshot_at")))))
    decided = materialize(j.select(
        F.coalesce("biz_date", "s_biz_date").alias("biz_date"), F.coalesce("shift", "s_shift").alias("shift"),
        F.when(better, F.col("snapshot_at")).otherwise(F.col("s_snapshot_at")).alias("snapshot_at"),
        F.when(better, F.col("dist_sec")).otherwise(F.col("s_dist_sec")).alias("dist_sec"),
        F.when(better, F.col("row_count")).otherwise(F.col("s_row_count")).alias("row_count"),
        better.alias("changed")))
    winners = decided.where("changed").select("snapshot_at")
    promoted = rows.join(F.broadcast(winners), "snapshot_at", "left_semi")
    promoted = add_shift_columns(promoted.drop("biz_date", "shift"), "snapshot_at", "left").drop(
        "shift_start", "shift_end")
    (promoted.hint("rebalance", F.col("biz_date"), F.col("shift")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("biz_date", "shift").parquet(history_root))
    meta = decided.drop("changed")
    commit_version(meta, meta_root)
    return read_current(spark, meta_root, META_SCHEMA)


# --- stored moves ---------------------------------------------------------------------------


def refresh_moves(store_root: str, lot_rows: DataFrame, start: datetime, end: datetime,
                  refreshed_at: datetime) -> dict[str, str]:
    """Replace the stored move tables for the shifts of ``(start, end]``.

    ``lot_rows`` are per-lot totals (biz_date, shift, sys_line_id, lot_id, move_qty,
    tkout_cnt) of the refreshed range. Every shift of the range is rewritten, also
    those that are now empty: each refreshed ``(biz_date, shift)`` partition carries
    one marker row (NULL line) stamped with the refresh time, so dynamic overwrite
    replaces it even without moves. Days touched by the range are then rebuilt
    from all their stored shifts. Rerunning with the same range changes nothing
    but the stamp. Returns the three table paths. The range must start with a shift,
    or the part before it would be lost.
    """
    if holding_shift_start(start) != start:
        raise ValueError(f"{start} is not the start of a shift")
    return replace_shifts(store_root, lot_rows, shift_partitions(lot_rows.sparkSession, start, end), refreshed_at)


FINGERPRINTS = "biz_date date, shift string, events bigint, hashes decimal(38,0)"


def shift_fingerprints(events: DataFrame) -> DataFrame:
    """Number of events of each shift and the sum of their hashes, alike for the same events in any order.

    Both are sums, so every task sends one row per shift.
    """
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("sys_line_id", "lot_id", "move_qty", "tkout_date")])
    return with_move_shift(events).groupBy("biz_date", "shift").agg(
        F.count(F.lit(1)).alias("events"), F.sum(hashed.cast("decimal(20,0)")).cast("decimal(38,0)").alias("hashes"))


def refresh_changed_moves(store_root: str, events: DataFrame, refreshed_at: datetime) -> DataFrame:
    """Replace the stored moves of just those shifts whose events have changed, however old they are.

    ``events`` are all counted moves of the source. The store keeps a fingerprint of each
    shift it has seen; a shift is replaced if its fingerprint is new, differs or is gone.
    Fingerprints are committed last, so a refresh cut short is done again. Returns the
    replaced shifts with their events (0: none are left).
    """
    spark = events.sparkSession
    shift = ["biz_date", "shift"]
    stored = read_current(spark, f"{store_root}/fingerprints", FINGERPRINTS)
    current = materialize(shift_fingerprints(events), "fingerprints")
    changed = materialize(current.join(stored, [*shift, "events", "hashes"], "left_anti").select(*shift, "events").unionByName(
        stored.join(current, shift, "left_anti").select(*shift, F.lit(0).cast("long").alias("events"))), "changed-shifts")
    if not changed.isEmpty():
        # A shift is a row here, three a day.
        rows = with_move_shift(events).join(F.broadcast(changed), shift, "left_semi").select(*events.columns)
        replace_shifts(store_root, lot_moves(rows), changed.select(*shift), refreshed_at)
        commit_version(current, f"{store_root}/fingerprints")
    return changed


def replace_shifts(store_root: str, lot_rows: DataFrame, grid: DataFrame, refreshed_at: datetime) -> dict[str, str]:
    """Replace the stored moves of every shift in ``grid`` (biz_date, shift) by ``lot_rows``, and rebuild their days."""
    spark = lot_rows.sparkSession
    paths = {k: f"{store_root}/{k}" for k in ("move_lot", "move_shift", "move_daily")}
    stamp = ts_literal(refreshed_at).alias("refreshed_at")
    marker_cols = {"sys_line_id": F.lit(None).cast("string"), "move_qty": F.lit(0).cast("long")}
    lots = lot_rows.select("biz_date", "shift", "sys_line_id", "lot_id", "move_qty", "tkout_cnt", stamp)
    lot_markers = grid.select("biz_date", "shift", *[v.alias(k) for k, v in marker_cols.items()],
                              F.lit(None).cast("string").alias("lot_id"), F.lit(0).cast("long").alias("tkout_cnt"),
                              stamp)
    shift_markers = grid.select("biz_date", "shift", *[v.alias(k) for k, v in marker_cols.items()],
                                F.lit(0).cast("long").alias("lot_cnt"))
    _overwrite_partitions(lots.unionByName(lot_markers), paths["move_lot"], ("biz_date", "shift"))
    stored_lots = read_moves(spark, paths["move_lot"]).join(F.broadcast(grid), ["biz_date", "shift"], "left_semi")
    shifts = stored_lots.groupBy("biz_date", "shift", "sys_line_id").agg(
        F.sum("move_qty").cast("long").alias("move_qty"), F.count(F.lit(1)).cast("long").alias("lot_cnt"))
    _overwrite_partitions(shifts.withColumn("refreshed_at", stamp).unionByName(
        shift_markers.withColumn("refreshed_at", stamp)), paths["move_shift"], ("biz_date", "shift"))
    touched = grid.select("biz_date").distinct()
    stored_shifts = read_moves(spark, paths["move_shift"])
    days = stored_shifts.join(F.broadcast(touched), "biz_date", "left_semi").groupBy("biz_date", "sys_line_id").agg(
        F.sum("move_qty").cast("long").alias("move_qty"), F.sum("lot_cnt").cast("long").alias("lot_cnt"))
    day_markers = touched.select("biz_date", F.lit(None).cast("string").alias("sys_line_id"),
                                 F.lit(0).cast("long").alias("move_qty"), F.lit(0).cast("long").alias("lot_cnt"))
    _overwrite_partitions(days.unionByName(day_markers).withColumn("refreshed_at", stamp), paths["move_daily"],
                          ("biz_date",))
    return paths


def shift_partitions(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Every (biz_date, shift) that a right-closed range ``(start, end]`` touches."""
    r = spark.range(1).select(
        F.explode(F.sequence(ts_literal(start), ts_literal(end), F.expr("INTERVAL 8 HOURS"))).alias("t"))
    # Shift ends of the range: the first shift end after ``start`` up to the one at or after ``end``.
    ends = r.select(F.timestamp_add("HOUR", F.lit(8), F.col("t")).alias("t")).unionByName(
        spark.range(1).select(ts_literal(end).alias("t")))
    tagged = add_shift_columns(ends.where(F.col("t") > ts_literal(start)), "t", "right")
    clipped = tagged.where(F.col("shift_start") < ts_literal(end))
    return clipped.select("biz_date", "shift").distinct()


def _overwrite_partitions(df: DataFrame, path: str, parts: tuple[str, ...]) -> None:
    (df.hint("rebalance", *map(F.col, parts)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_moves(spark: SparkSession, path: str) -> DataFrame:
    """A stored move table without its marker rows."""
    return spark.read.parquet(path).where(F.col("sys_line_id").isNotNull())


# --- extract batches ------------------------------------------------------------------------


def manifest_rows(tables: dict[str, DataFrame], with_duplicates: bool = False) -> DataFrame:
    """One row per table: rows, columns and the first five lower-cased column names.

    With ``with_duplicates``, ``dup_of`` names the first earlier table of the batch
    with the same row count, width and leading columns: two inputs that look the
    same usually mean one extract was mapped to the wrong query.
    """
    frames = []
    for i, (name, df) in enumerate(tables.items()):
        cols = [c.lower() for c in df.columns]
        frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(cols)).cast("int").alias("col_count"),
            F.lit(",".join(cols[:5])).alias("first_cols"), F.lit(i).alias("__i")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if with_duplicates:
        # One row per table of the batch: the window spans a handful of rows.
        w = Window.partitionBy("row_count", "col_count", "first_cols").orderBy("__i")
        out = out.withColumn("dup_of", F.when(F.row_number().over(w) > 1, F.first("table_name").over(w)))
    return out.drop("__i")


def manifest_path(manifests: str, batch_root: str, run_at: datetime) -> str:
    """Where the manifest of a batch lies among those of its day."""
    return f"{manifests}/{run_at:%Y%m%d-%H%M%S}-{zlib.crc32(batch_root.encode()):08x}.json"


def write_extract_batch(batch_root: str, tables: dict[str, tuple[DataFrame, tuple[str, ...]]],
                        run_at: datetime, manifests: str) -> DataFrame:
    """Write each table as Parquet sorted by its keys, then the manifest as JSON last.

    The manifest names each table with its row count, width and leading columns
    (and the earlier table it duplicates, if any), and carries the run and finish
    times; its presence marks the batch complete. Every batch has a manifest of its own in
    the folder ``manifests``, which never changes, so a stream over them sees each batch;
    ``day_manifest`` merges those of a day. Returns the manifest rows of this batch.
    """
    first = next(iter(tables.values()))[0]
    spark = first.sparkSession
    for name, (df, keys) in tables.items():
        df.orderBy(*keys).write.mode("errorifexists").parquet(f"{batch_root}/{name}.parquet")
    written = {n: spark.read.parquet(f"{batch_root}/{n}.parquet") for n in tables}
    rows = manifest_rows(written, with_duplicates=True)
    entries = {r["table_name"]: {"rows": r["row_count"], "cols": r["col_count"], "first_cols": r["first_cols"],
                                 "dup_of": r["dup_of"]}
               for r in rows.collect()}  # one row per table
    doc = {"run_at": run_at.isoformat(sep=" "), "finished_at": datetime.now().isoformat(sep=" "),
           "batch": batch_root, "tables": entries}
    write_text(spark, manifest_path(manifests, batch_root, run_at), json.dumps(doc, sort_keys=True))
    return rows


BATCH_MANIFEST = ("run_at string, finished_at string, batch string, "
                  "tables map<string, struct<rows: bigint, cols: int, first_cols: string, dup_of: string>>")


def day_manifest(spark: SparkSession, manifests: str, day: date) -> DataFrame:
    """The merged manifest of a day: for each table what the batch that finished last says, and which batch that is."""
    m = spark.read.schema(BATCH_MANIFEST).option("multiLine", True).json(f"{manifests}/{day:%Y%m%d}-*.json")
    return m.select("finished_at", "batch", F.explode("tables").alias("table_name", "t")).groupBy("table_name").agg(
        F.max(F.struct("finished_at", "batch", "t")).alias("last")).select(
        "table_name", F.col("last.t.rows").alias("row_count"), F.col("last.t.cols").alias("col_count"),
        F.col("last.t.first_cols").alias("first_cols"), "last.batch", "last.finished_at")


def _marker(processed_root: str, finished_at: str) -> str:
    return f"{processed_root}/{''.join(ch for ch in finished_at if ch.isdigit())}"


def batch_readiness(spark: SparkSession, manifest: str, required: tuple[str, ...],
                    processed_root: str, force: bool = False) -> DataFrame:
    """Whether a finished batch is complete and unprocessed, with the missing tables.

    ``manifest`` is the batch's own. ``processed_root`` holds one marker per processed
    finish time, of which only this batch's is looked up; ``force`` skips both tests.
    """
    m = spark.read.schema(BATCH_MANIFEST).option("multiLine", True).json(manifest).first()
    gate = batch_readiness_of(spark, m["tables"], m["finished_at"], required, processed_root, force)
    return spark.createDataFrame([(m["finished_at"], gate["missing"], gate["is_new"], gate["ready"], gate["forced"])],
                                 "finished_at string, missing array<string>, is_new boolean, ready boolean, forced boolean")


def batch_readiness_of(spark: SparkSession, tables: dict, finished_at: str, required: tuple[str, ...],
                       processed_root: str, force: bool = False) -> dict:
    """The readiness test for one manifest already in hand: missing tables, new, ready."""
    missing = sorted(set(required) - set(tables))
    is_new = not path_exists(spark, _marker(processed_root, finished_at))
    return {"missing": missing, "is_new": is_new, "ready": force or (not missing and is_new), "forced": force}


def mark_processed(spark: SparkSession, processed_root: str, finished_at: str) -> None:
    """Record a batch as processed, after it was built successfully."""
    write_text(spark, _marker(processed_root, finished_at), finished_at)


# --- corrections of stored history ----------------------------------------------------------


def overwrite_snapshots(rows: DataFrame, root: str) -> None:
    """Write whole snapshots into a store that has a partition for each; others stay untouched."""
    _overwrite_partitions(rows.withColumn("snap_id", snap_id()), root, ("snap_id",))


def virtual_current(rows: DataFrame) -> F.Column:
    """A current row whose recipe, step or any candidate tool names a ``WAIT`` placeholder."""
    tools = F.coalesce(F.col("eqpline"), F.array())
    return (F.col("is_current") & (
        F.coalesce(F.upper("recipe_id").contains("WAIT"), F.lit(False))
        | F.coalesce(F.upper("step_seq").contains("WAIT"), F.lit(False))
        | F.exists(tools, lambda t: F.coalesce(F.upper(t).contains("WAIT"), F.lit(False)))))


def backfill_virtual(rows: DataFrame) -> DataFrame:
    """Waiting lots on a virtual current step become BLOCKED, on the lot and that step.

    Adds ``changed`` so callers can preview or rewrite only affected snapshots.
    Applying it twice equals applying it once.
    """
    flag = virtual_current(rows) & (F.col("lot_status") == "WAIT")
    hit = rows.where(flag).select("snapshot_at", "lot_id").distinct().withColumn("__hit", F.lit(True))
    j = rows.join(hit, ["snapshot_at", "lot_id"], "left")
    hit_lot = F.coalesce(F.col("__hit"), F.lit(False))
    new_lot = F.when(hit_lot, F.lit("BLOCKED")).otherwise(F.col("lot_status"))
    new_step = F.when(hit_lot & F.col("is_current"), F.lit("BLOCKED")).otherwise(F.col("step_status"))
    changed = ~new_lot.eqNullSafe(F.col("lot_status")) | ~new_step.eqNullSafe(F.col("step_status"))
    return j.withColumns({"changed": changed, "lot_status": new_lot, "step_status": new_step}).drop("__hit")
