"""Stored snapshot operators: shift tags, turn, collapsing to lots, chosen snapshots.

A stored snapshot has one row per lot and in-scope step at one ``snapshot_at``;
``is_current`` marks the lot's current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wipflow.config import SHIFTS
from wipflow.functions.calendar import (
    add_shift_columns, shift_index_of, shift_name_of, shift_start, week_label, week_start,
)
from wipflow.functions.timestamps import days_between

STEP_COLS = ("step_status", "step_seq", "layer_id", "area", "eqpgroup", "prod1", "prod2")
LOT_COLS = ("line", "lot_type", "qty", "lot_status", "event_age_days", "trackout_age_days",
            "hold", "exception", "ftp")


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the greatest ``snapshot_at``.

    The time is found first, from that column alone, and then filters the scan, which
    skips the files and row groups of earlier snapshots.
    """
    return history.where(F.col("snapshot_at") == history.agg(F.max("snapshot_at")).scalar())


def snapshot_shifts(history: DataFrame) -> DataFrame:
    """Left-closed business date, shift and shift bounds of every distinct snapshot time."""
    return add_shift_columns(history.select("snapshot_at").distinct(), "snapshot_at", "left")


def snapshot_weeks(history: DataFrame) -> DataFrame:
    """Sunday-start week label of every stored business date."""
    d = history.select("biz_date").distinct()
    return d.select("biz_date", week_label(F.col("biz_date")).alias("week"),
                    week_start(F.col("biz_date")).alias("week_start"))


def collapse_lots(history: DataFrame, prefer_current: bool = True) -> DataFrame:
    """One row per (snapshot, lot) with its step count.

    Step columns take the current row's value when it is not NULL, else the minimum
    over the lot's rows; lot columns take the minimum. With ``prefer_current`` off,
    step columns take the plain minimum too.
    """
    def step_val(c: str):
        if prefer_current:
            return F.coalesce(F.min(F.when(F.col("is_current"), F.col(c))), F.min(c)).alias(c)
        return F.min(c).alias(c)

    return history.groupBy("snapshot_at", "lot_id").agg(
        F.count(F.lit(1)).cast("long").alias("step_cnt"),
        *[F.min(c).alias(c) for c in LOT_COLS],
        *[step_val(c) for c in STEP_COLS],
    ).select("snapshot_at", "lot_id", "step_cnt", "line", "lot_type", "qty", "lot_status", "step_status",
             "step_seq", "layer_id", "area", "eqpgroup", "prod1", "prod2", "event_age_days",
             "trackout_age_days", "hold", "exception", "ftp")


def current_rows(history: DataFrame) -> DataFrame:
    """One current row per (snapshot, lot); copies collapse."""
    cur = history.where(F.col("is_current"))
    return cur.groupBy("snapshot_at", "lot_id").agg(
        F.min("biz_date").alias("biz_date"), F.min("shift").alias("shift"), F.min("line").alias("line"),
        F.min("lot_type").alias("lot_type"), F.min("qty").alias("qty"), F.min("lot_status").alias("lot_status"),
        F.min("trackout_age_days").alias("trackout_age_days"), F.min("step_seq").alias("step_seq"),
    )


def daily_lot_moves(lot_move_rows: DataFrame) -> DataFrame:
    """Wafers moved per lot id and business day, over all lines and shifts."""
    return lot_move_rows.groupBy("lot_id", "biz_date").agg(F.sum("move_qty").cast("long").alias("moves"))


def turn_of(qty: str = "qty", moves: str = "moves", status: str = "lot_status") -> F.Column:
    """Moves over wafers; 0 without wafers; without moves 1 for a running lot, else 0."""
    return (F.when(F.col(qty) == 0, F.lit(0.0))
            .when(F.col(moves).isNull(), F.when(F.col(status) == "RUN", 1.0).otherwise(0.0))
            .otherwise(F.col(moves) / F.col(qty)))


def lot_turn(history: DataFrame, lot_move_rows: DataFrame) -> DataFrame:
    """Turn of every lot in every snapshot against its snapshot's business day."""
    cur = current_rows(history)
    mv = daily_lot_moves(lot_move_rows).withColumnRenamed("lot_id", "__mv_lot").withColumnRenamed(
        "biz_date", "__mv_day")
    j = cur.join(mv, (F.col("lot_id") == F.col("__mv_lot")) & (F.col("biz_date") == F.col("__mv_day")), "left")
    return j.withColumn("turn", turn_of()).drop("__mv_lot", "__mv_day")


def representative_shift(history: DataFrame, by=()) -> DataFrame:
    """The snapshot standing for each business day (optionally per ``by``): GY, else DAY, else SW."""
    keys = ["biz_date", *by]
    stored = history.select(*keys, "shift", "snapshot_at").distinct().withColumn(
        "__rank", shift_index_of(F.col("shift")))
    best = stored.where(F.col("__rank").isNotNull()).groupBy(*keys).agg(
        F.min(F.struct("__rank", "snapshot_at")).alias("__b"))
    return best.select(*keys, shift_name_of(F.col("__b.__rank")).alias("shift"),
                       F.col("__b.snapshot_at").alias("snapshot_at"))


def shift_grid(history: DataFrame) -> DataFrame:
    """Every shift start of every business date from the first to the last stored one."""
    span = history.agg(F.min("biz_date").alias("lo"), F.max("biz_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("biz_date"))
    shifts = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(s).alias("shift")) for i, s in enumerate(SHIFTS)])
    g = days.select("biz_date", F.explode(shifts).alias("__s"))
    return g.select("biz_date", F.col("__s.shift").alias("shift"),
                    shift_start(F.col("biz_date"), F.col("__s.idx")).alias("shift_start"))


def nearest_snapshot(history: DataFrame) -> DataFrame:
    """For each shift start, the nearest stored snapshot either way; ties go earlier.

    Shift starts and distinct snapshot times are merged into one time line; the
    latest snapshot at or before and the earliest after each start come from two
    running windows. Both inputs are calendar-sized (three starts per day and the
    snapshot times), so the single ordered window never sees data volume.
    """
    grid = shift_grid(history)
    snaps = history.select("snapshot_at").distinct()
    tagged = grid.select(F.col("shift_start").alias("t"), F.lit(0).alias("__is_snap"),
                         "biz_date", "shift").unionByName(
        snaps.select(F.col("snapshot_at").alias("t"), F.lit(1).alias("__is_snap"),
                     F.lit(None).cast("date").alias("biz_date"), F.lit(None).cast("string").alias("shift")))
    snap_t = F.when(F.col("__is_snap") == 1, F.col("t"))
    # A snapshot at the very instant of a start sorts before it, so it is found as "before".
    order = [F.col("t"), F.col("__is_snap").desc()]
    before_w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after_w = Window.orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    near = tagged.withColumns({
        "__before": F.last(snap_t, ignorenulls=True).over(before_w),
        "__after": F.first(snap_t, ignorenulls=True).over(after_w),
    }).where(F.col("__is_snap") == 0)
    d_before = F.timestamp_diff("MICROSECOND", F.col("__before"), F.col("t"))
    d_after = F.timestamp_diff("MICROSECOND", F.col("t"), F.col("__after"))
    pick_before = F.col("__after").isNull() | (F.col("__before").isNotNull() & (d_before <= d_after))
    out = near.withColumn("snapshot_at", F.when(pick_before, F.col("__before")).otherwise(F.col("__after")))
    dist = F.floor(F.abs(F.timestamp_diff("MICROSECOND", F.col("t"), F.col("snapshot_at"))) / 1_000_000)
    return out.where(F.col("snapshot_at").isNotNull()).select(
        "biz_date", "shift", F.col("t").alias("shift_start"), "snapshot_at", dist.cast("long").alias("dist_sec"))


def snapshot_catalog(history: DataFrame, keep: int = 60) -> DataFrame:
    """The newest ``keep`` stored snapshots with row and lot counts (a top-k report)."""
    per = history.groupBy("snapshot_at").agg(
        F.min("biz_date").alias("biz_date"), F.min("shift").alias("shift"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("lot_id").cast("long").alias("lot_count"),
    )
    return per.orderBy(F.col("snapshot_at").desc()).limit(keep)
