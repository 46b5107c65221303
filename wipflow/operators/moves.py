"""Track-out moves: events that count, and totals per lot, shift, day and line.

MOVE is measured in wafers. Track-outs are right-closed in time: one at exactly
22:00:00 closes the day's SW shift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, SHIFTS, FabConfig
from wipflow.functions.calendar import biz_date, shift_index, shift_name_of
from wipflow.functions.timestamps import ts_literal


def counted_moves(track_outs: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Track-outs of any time that count as moves.

    Keeps `TrackOut` rows of the move lot types on the configured system lines.
    NULL times drop; a NULL quantity counts 0, negatives stay. The filters are plain
    column predicates, so they reach the Parquet scan.
    """
    return track_outs.where(
        (F.col("lot_transn_type") == "TrackOut")
        & F.col("lot_type").isin(*cfg.move_types)
        & F.col("sys_line_id").isin(*cfg.lines)
        & F.col("tkout_date").isNotNull()
    ).select(
        "sys_line_id", "lot_id", "lot_type",
        F.coalesce(F.col("move"), F.lit(0)).cast("long").alias("move_qty"),
        "tkout_date",
    )


def move_events(track_outs: DataFrame, cfg: FabConfig = DEFAULT_CONFIG,
                start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Counted moves within ``(start, end]``, by default within the configured range."""
    lo, hi = (start, end) if start or end else cfg.move_range
    moves = counted_moves(track_outs, cfg)
    if lo is not None:
        moves = moves.where(F.col("tkout_date") > ts_literal(lo))
    if hi is not None:
        moves = moves.where(F.col("tkout_date") <= ts_literal(hi))
    return moves


def with_move_shift(events: DataFrame) -> DataFrame:
    """Right-closed business date and shift of each track-out."""
    t = F.col("tkout_date")
    return events.withColumns({
        "biz_date": biz_date(t, "right"),
        "shift": shift_name_of(shift_index(t, "right")),
    })


def lot_moves(events: DataFrame) -> DataFrame:
    """Wafers and track-out count per business day, shift, system line and lot."""
    return (
        with_move_shift(events)
        .groupBy("biz_date", "shift", "sys_line_id", "lot_id")
        .agg(F.sum("move_qty").cast("long").alias("move_qty"),
             F.count(F.lit(1)).cast("long").alias("tkout_cnt"))
    )


def shift_totals(lot_rows: DataFrame) -> DataFrame:
    """Wafers and distinct lots per business day, shift and system line, from per-lot rows.

    Aggregating the per-lot rows again gives an exact distinct count without a
    global distinct: each lot is already one row per shift.
    """
    return lot_rows.groupBy("biz_date", "shift", "sys_line_id").agg(
        F.sum("move_qty").cast("long").alias("move_qty"),
        F.count(F.lit(1)).cast("long").alias("lot_cnt"),
    )


def daily_totals(shift_rows: DataFrame) -> DataFrame:
    """Per day and line, the sums of the shift rows (a lot counts once per shift)."""
    return shift_rows.groupBy("biz_date", "sys_line_id").agg(
        F.sum("move_qty").cast("long").alias("move_qty"),
        F.sum("lot_cnt").cast("long").alias("lot_cnt"),
    )


def move_rollups(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-lot, per-shift and per-day totals as three chained aggregates."""
    lots = lot_moves(events)
    shifts = shift_totals(lots)
    return lots, shifts, daily_totals(shifts)


def shift_moves(shift_rows: DataFrame) -> DataFrame:
    """The latest business day's wafers per system line by shift, with the day total."""
    day = shift_rows.agg(F.max("biz_date").alias("__day"))
    latest = shift_rows.join(F.broadcast(day), F.col("biz_date") == F.col("__day"))
    out = latest.groupBy("biz_date", "sys_line_id").pivot("shift", list(SHIFTS)).agg(F.sum("move_qty"))
    gy, dy, sw = (F.coalesce(F.col(s), F.lit(0)).cast("long") for s in SHIFTS)
    return out.select(
        "biz_date", "sys_line_id", gy.alias("gy"), dy.alias("day_qty"), sw.alias("sw"),
        (gy + dy + sw).alias("total"),
    )


def approx_shift_lots(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Shift totals with an approximate distinct lot count, in one pass.

    Skips the per-lot grain entirely, which suits wide scans of the whole history.
    Each group keeps a DataSketches HLL sketch: below a few thousand lots the sketch
    stores the hashed ids themselves (so small counts come out exact), above that
    it switches to 2^``lg_k`` registers, whose relative standard error of about
    0.8% keeps the estimate well inside 5%. The sketch grows with the lots it has
    seen, not with a fixed register array, so many groups per task stay cheap.
    """
    return (
        with_move_shift(events)
        .groupBy("biz_date", "shift", "sys_line_id")
        .agg(F.sum("move_qty").cast("long").alias("move_qty"),
             F.hll_sketch_agg("lot_id", lg_k).alias("__sketch"))
        .select("biz_date", "shift", "sys_line_id", "move_qty",
                F.hll_sketch_estimate("__sketch").cast("long").alias("lot_cnt_approx"))
    )
