"""Build each newly completed extract batch once, as a stream of batch manifests.

An extract batch is complete when its manifest is written (the manifest is written
last). The stream watches the manifest folder; each micro-batch holds the manifests
that appeared since the last one. For each, in finish order, the gate checks that
every required table is listed and that the batch was not processed before; the
snapshot is built at the batch's own clock, published as live, offered to its shift,
and only then is the batch marked processed. The state that survives restarts is
the stream checkpoint (which manifests were seen), the processed markers and the
shift metadata (the best distance per shift so far).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.plans import snapshot as P
from wipflow.plans.status import StatusInputs
from wipflow.session import work_dir
from wipflow.sources import stores as ST
from wipflow.sources.tables import Tables

MANIFEST_SCHEMA = "run_at string, finished_at string, batch string, tables map<string, string>"
REQUIRED = ("lots", "route_steps", "tip_rules", "equipment", "tool_groups", "lot_issues", "product_rules",
            "hold_type_rules", "module_rules")


def build_batch(spark: SparkSession, batch: str, run_at: datetime, root: str, cfg: FabConfig) -> None:
    """Build, publish and promote the snapshot of one batch at its own clock."""
    started = datetime.now()
    t = Tables(spark, batch)
    at = replace(cfg, now=run_at)
    snap = P.wip_snapshot(StatusInputs.from_tables(t), t.product_rules, t.hold_type_rules, t.module_rules, at)
    snap = ST.materialize_to(snap, work_dir(spark, "snapshot"))
    ST.publish_live(f"{root}/live", f"{root}/load_log", snap, ST.log_rows(snap, "build", started, datetime.now()), cfg.live_keep)
    ST.promote_history(f"{root}/history", f"{root}/meta", snap)


def _handle(root: str, cfg: FabConfig, required: tuple[str, ...]):
    def handle(manifests: DataFrame, batch_id: int) -> None:
        spark = manifests.sparkSession
        # A micro-batch holds a few manifest rows (one per finished extract batch).
        for m in manifests.orderBy("finished_at").collect():
            gate = ST.batch_readiness_of(spark, m["tables"] or {}, m["finished_at"], required, f"{root}/processed")
            if not gate["ready"]:
                continue
            build_batch(spark, m["batch"], datetime.fromisoformat(m["run_at"]), root, cfg)
            ST.mark_processed(spark, f"{root}/processed", m["finished_at"])
    return handle


def run_snapshot_stream(spark: SparkSession, manifests: str, root: str, cfg: FabConfig = DEFAULT_CONFIG,
                        required: tuple[str, ...] = REQUIRED) -> None:
    """Handle every manifest now in ``manifests`` and stop; a later call continues."""
    stream = spark.readStream.schema(MANIFEST_SCHEMA).option("multiLine", True).json(manifests)
    q = (stream.writeStream.foreachBatch(_handle(root, cfg, required))
         .option("checkpointLocation", f"{root}/_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()


def kept_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot kept per business shift, with distance and row count."""
    return ST.read_current(spark, f"{root}/meta", ST.META_SCHEMA)
