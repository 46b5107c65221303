"""Daily flow metrics: starting WIP, moves, WIP turn, hold and blocked shares, panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, FabConfig
from wipflow.functions.calendar import week_label, week_start
from wipflow.functions.values import round_half_up
from wipflow.operators.history import collapse_lots, representative_shift

METRICS = ("move_qty", "wip_qty", "wip_turn", "hold_pct", "blocked_pct")
WHOLE_METRICS = ("move_qty", "wip_qty")


def daily_wip(history: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total, held and blocked wafers and lots per day and line from each day's chosen snapshot."""
    rep = representative_shift(history).select("biz_date", "snapshot_at")
    rows = history.join(rep.select("snapshot_at"), "snapshot_at", "left_semi")
    lots = collapse_lots(rows).where(F.col("lot_type").isin(*cfg.move_types)).join(rep, "snapshot_at")
    qty = F.coalesce(F.col("qty"), F.lit(0))
    hold = F.col("lot_status") == "HOLD"
    blocked = F.col("lot_status") == "BLOCKED"
    return lots.groupBy("biz_date", "line").agg(
        F.sum(qty).cast("long").alias("wip_qty"), F.count(F.lit(1)).cast("long").alias("wip_lots"),
        F.sum(F.when(hold, qty).otherwise(0)).cast("long").alias("hold_qty"),
        F.count_if(hold).cast("long").alias("hold_lots"),
        F.sum(F.when(blocked, qty).otherwise(0)).cast("long").alias("blocked_qty"),
        F.count_if(blocked).cast("long").alias("blocked_lots"),
    )


def _ratio(num: F.Column, den: F.Column, scale: float = 1.0) -> F.Column:
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num * F.lit(scale) / den)


def flow_metrics(wip: DataFrame, moves_daily: DataFrame) -> DataFrame:
    """Moves, starting WIP, turn and hold/blocked shares per day and line.

    A full outer join: a day with only moves or only WIP keeps its row, and a ratio
    with a missing side or a zero denominator is NULL, never 0.
    """
    m = moves_daily.select("biz_date", F.col("sys_line_id").alias("line"), "move_qty")
    j = wip.join(m, ["biz_date", "line"], "full")
    return j.select(
        "biz_date", "line", F.col("move_qty").cast("long"), F.col("wip_qty").cast("long"),
        _ratio(F.col("move_qty"), F.col("wip_qty")).alias("wip_turn"),
        _ratio(F.col("hold_qty"), F.col("wip_qty"), 100.0).alias("hold_pct"),
        _ratio(F.col("blocked_qty"), F.col("wip_qty"), 100.0).alias("blocked_pct"),
    )


def _long_metrics(flow: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    return flow.select("biz_date", "line", F.explode(items).alias("__m")).select(
        "biz_date", "line", "__m.metric", "__m.value").where(F.col("value").isNotNull())


def period_buckets(anchors: DataFrame, months: int = 3, weeks: int = 4, days: int = 7) -> DataFrame:
    """Month, week and day buckets ending at each metric's anchor date."""
    a = F.col("anchor")
    items = []
    for k in range(months):
        start = F.add_months(F.trunc(a, "MM"), -k)
        items.append(F.struct(F.lit("month").alias("bucket_kind"), F.date_format(start, "yyyy-MM").alias("label"),
                              start.alias("b_start"), F.least(F.last_day(start), a).alias("b_end")))
    for k in range(weeks):
        start = F.date_sub(week_start(a), 7 * k)
        items.append(F.struct(F.lit("week").alias("bucket_kind"), week_label(start).alias("label"),
                              start.alias("b_start"), F.least(F.date_add(start, 6), a).alias("b_end")))
    for k in range(days):
        d = F.date_sub(a, k)
        items.append(F.struct(F.lit("day").alias("bucket_kind"), F.date_format(d, "yyyy-MM-dd").alias("label"),
                              d.alias("b_start"), d.alias("b_end")))
    return anchors.select("metric", F.explode(F.array(*items)).alias("__b")).select("metric", "__b.*")


def period_panel(flow: DataFrame, months: int = 3, weeks: int = 4, days: int = 7) -> DataFrame:
    """Mean of the days present per bucket, metric and line; empty buckets are NULL.

    Buckets are a few rows per metric, so they are broadcast and matched by a range
    condition within each metric.
    """
    long = _long_metrics(flow)
    anchors = long.groupBy("metric").agg(F.max("biz_date").alias("anchor"))
    buckets = period_buckets(anchors, months, weeks, days)
    lines = long.select("metric", "line").distinct()
    grid = lines.join(F.broadcast(buckets), "metric")
    b = F.broadcast(buckets.withColumnRenamed("metric", "__bm"))
    vals = long.join(b, (F.col("metric") == F.col("__bm")) & F.col("biz_date").between(F.col("b_start"), F.col("b_end")))
    means = vals.groupBy("metric", "line", "bucket_kind", "label").agg(F.avg("value").alias("__mean"))
    out = grid.join(means, ["metric", "line", "bucket_kind", "label"], "left")
    value = F.when(F.col("metric").isin(*WHOLE_METRICS), round_half_up(F.col("__mean"), 0)).otherwise(
        round_half_up(F.col("__mean"), 1))
    return out.select("metric", "line", "bucket_kind", "label", value.alias("value"))
