"""The lot-step snapshot: status build narrowed to the current block, then labelled.

One row per in-scope lot and step (the current step and the later steps of its
block) in the stored snapshot shape: statuses, candidate tools, restriction and
down lists, issue ages and reasons, lot ages, product labels, the reporting line,
the process module and a hold-type ``cause_detail`` per lot.

The route is narrowed to the current block **before** tools fan out, so only the
few in-scope steps per lot pay for the tool and rule joins. Labels are attached
after the reporting line is known, because module and hold-type rules are per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.functions.calendar import add_shift_columns
from wipflow.functions.timestamps import ts_literal
from wipflow.functions.values import area_of
from wipflow.operators import rule_joins as RJ
from wipflow.operators.lots import prefix_join, relabel_lines
from wipflow.plans import status as S
from wipflow.session import materialize

ROW_KEY = ("snapshot_at", "lot_id", "order_seq")

# Column order of a stored snapshot.
SNAPSHOT_COLUMNS = (
    "snapshot_at", "biz_date", "shift", "line", "lot_id", "lot_type", "qty", "lot_status", "step_status",
    "is_current", "order_seq", "block_no", "step_seq", "layer_id", "recipe_id", "area", "proc_id", "prod1",
    "prod2", "eqpgroup", "eqpline", "tip", "down", "hold", "exception", "ftp", "hold_reason",
    "exception_reason", "ftp_reason", "event_age_days", "trackout_age_days", "module1", "cause_detail",
    "cur_line_id", "sys_line_id", "origin_line_id", "sendfab", "carr_id", "grade", "lot_level", "bay_name",
    "start_age_days", "arrival_age_days", "lot_inform", "fa_object4", "dest_line_id", "dept", "in_block", "step_desc",
    "eqp_type", "batch_kind", "eqpgroup_cham", "module2",
)

# Columns of a lot, its product labels and ages included, that each of its steps carries.
LOT_COLUMNS = (
    "report_line", "prod1", "prod2", "dept", "event_age_days", "trackout_age_days", "start_age_days", "arrival_age_days",
    "cur_line_id", "sys_line_id", "origin_line_id", "sendfab", "carr_id", "grade", "lot_level", "bay_name", "lot_inform",
    "fa_object4", "dest_line_id",
)


def lot_labels(lots: DataFrame, product_rules: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (line, lot): the ``LOT_COLUMNS``; copies collapse to one row."""
    labelled = relabel_lines(prefix_join(lots, product_rules), cfg.dest_lines).withColumn("grade", F.col("grade_label"))
    return labelled.groupBy(F.col("line").alias("__l_line"), F.col("lot_id").alias("__l_lot")).agg(
        *[F.min(c).alias(c) for c in LOT_COLUMNS])


def wip_snapshot(inp: S.StatusInputs, product_rules: DataFrame, hold_rules: DataFrame, module_rules: DataFrame,
                 cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored-shape snapshot at ``cfg.now``."""
    frames = S.status_frames(inp, cfg, scope="block")
    steps = frames.summary(cfg).withColumn("down", F.transform("down", lambda d: F.struct(d["name"], d["state"])))
    # The written WIP lots of the status build serve the labels too.
    labels = lot_labels(frames.lots, product_rules, cfg)
    rows = steps.join(labels, (F.col("line_id") == F.col("__l_line")) & (F.col("lot_id") == F.col("__l_lot")),
                      "left")
    snap = add_shift_columns(rows.withColumn("snapshot_at", ts_literal(cfg.now)), "snapshot_at", "left")
    snap = snap.select(
        "snapshot_at", "biz_date", "shift", F.coalesce("report_line", "line_id").alias("line"), "lot_id",
        "lot_type", F.col("lot_qty").alias("qty"), F.col("wip_status").alias("lot_status"), "step_status",
        "is_current", "order_seq", "block_no", "step_seq", "layer_id", "recipe_id",
        area_of("eqp_group_id", cfg.area_letters).alias("area"), "proc_id",
        F.col("eqp_group_id").alias("eqpgroup"), "eqpline", "tip", "down", "hold", "exception", "ftp",
        "hold_reason", "exception_reason", "ftp_reason", F.col("block_no").isNotNull().alias("in_block"), "step_desc",
        "eqp_type", "batch_kind", "eqpgroup_cham", *LOT_COLUMNS[1:],
    )
    # Written once: the module and hold-type labels each read the rows again.
    snap = materialize(snap, "snapshot-rows")
    modules = RJ.module_join(snap.select(*ROW_KEY, "line", "proc_id", "layer_id", "step_seq"), module_rules)
    # Modules join last, as the hold-type labels would work them out a second time.
    return with_cause_detail(snap, hold_rules).join(
        modules.select(*ROW_KEY, "module1", "module2"), list(ROW_KEY), "left").select(*SNAPSHOT_COLUMNS)


def with_cause_detail(rows: DataFrame, hold_rules: DataFrame) -> DataFrame:
    """``cause_detail`` per lot: the hold-type label of its earliest labelled step."""
    labels = RJ.hold_type_join(rows, hold_rules).where(F.col("type_name").isNotNull())
    per_lot = labels.groupBy("snapshot_at", "lot_id").agg(F.min_by("type_name", "order_seq").alias("cause_detail"))
    return rows.drop("cause_detail").join(per_lot, ["snapshot_at", "lot_id"], "left")
