"""Jobs on how long lots wait and run: times per tool, waits in linked steps, and work to come.

Track-outs are the only source of times. A lot's visits to one step are few; a tool's are
not, so tools are only ever aggregated, in parts, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, UNCLASSIFIED, FabConfig
from wipflow.functions.calendar import biz_date
from wipflow.functions.timestamps import ts_literal
from wipflow.functions.values import area_of
from wipflow.jobs.lots import ACTIVE_LOTS_CTES
from wipflow.jobs.route import ADD_AREA_SQL, USABLE_STEPS_SQL
from wipflow.jobs.sql_parts import NOW_SQL
from wipflow.operators.common import attach_scalars
from wipflow.operators.lots import active_lots
from wipflow.operators.route import usable_steps
from wipflow.session import materialize
from wipflow.sources.tables import read_table

HOUR_MICROS, MINUTE_MICROS, SECOND_MICROS = 3_600_000_000, 60_000_000, 1_000_000


def visits(track_outs: DataFrame) -> DataFrame:
    """Completed visits of lots to tools; repeated rows count once."""
    return track_outs.where(F.col("lot_transn_type") == "TrackOut").distinct()


def span(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end``; NULL when a time is missing or they stand the wrong way round."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.when(micros >= 0, micros)


def times_of_tools(track_outs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Visits, hours run, and the middle and ninetieth percentile of waits and runs of every tool.

    A lot waits from leaving its last tool until it enters this one, and runs until it
    leaves. Percentiles are values that occur; their rank is off by at most one in ``accuracy``.
    """
    spans = visits(track_outs).select("line_id", "process_eqp_id", span("recent_tkout_date", "tkin_date").alias("wait"),
                                      span("tkin_date", "tkout_date").alias("run"))
    ranks = {c: F.percentile_approx(c, [0.5, 0.9], accuracy) for c in ("wait", "run")}
    tools = spans.groupBy("line_id", "process_eqp_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("run").alias("total"), *[r.alias(c) for c, r in ranks.items()])
    return tools.select("line_id", "process_eqp_id", "visits", (F.col("total") / HOUR_MICROS).alias("run_hours"), *[
        (F.get(c, F.lit(i)) / HOUR_MICROS).alias(f"{c}_p{p}") for c in ranks for i, p in enumerate((50, 90))])


def tool_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and long waiting and running times of every tool."""
    return times_of_tools(read_table(spark, root, "track_outs"))


def waits_between(steps: DataFrame, track_outs: DataFrame) -> DataFrame:
    """Waits of lots between a linked step and the one before it: the step, ``wait`` and ``allowed`` microseconds.

    ``steps`` are usable steps. Visits to both steps are put on one time line, on which each
    arrival at the linked step looks back for the last departure from the step before.
    """
    before = F.lag("step_seq").over(Window.partitionBy("line_id", "lot_id").orderBy("order_seq"))
    linked = steps.select("line_id", "lot_id", "order_seq", "proc_id", "step_seq", "delay_mins", before.alias("before")).where(
        "delay_mins IS NOT NULL AND before IS NOT NULL")
    seen = visits(track_outs).select("line_id", "lot_id", F.col("step_seq").alias("at_step"), "tkin_date", "tkout_date")
    ends = F.array(F.struct("step_seq", F.lit(True).alias("arrives")), F.struct(
        F.col("before").alias("step_seq"), F.lit(False).alias("arrives")))
    both = linked.withColumn("__e", F.explode(ends)).select("*", F.col("__e.step_seq").alias("at_step"), "__e.arrives").drop("__e")
    events = both.join(seen, ["line_id", "lot_id", "at_step"]).withColumn(
        "at", F.when(F.col("arrives"), F.col("tkin_date")).otherwise(F.col("tkout_date"))).where("at IS NOT NULL")
    # A departure at the very time of an arrival comes first and ends a wait of no length.
    line = Window.partitionBy("line_id", "lot_id", "order_seq").orderBy("at", "arrives").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    left = F.last(F.when(~F.col("arrives"), F.col("at")), ignorenulls=True).over(line)
    return events.withColumn("left", left).where("arrives AND left IS NOT NULL").select(
        "line_id", "proc_id", "step_seq", "lot_id", F.timestamp_diff("MICROSECOND", F.col("left"), F.col("at")).alias("wait"),
        (F.col("delay_mins") * MINUTE_MICROS).alias("allowed"))


def linked_waits(spark: SparkSession, root: str) -> DataFrame:
    """Waits between linked steps against the delay that the route allows, per line, process and step."""
    waits = waits_between(usable_steps(read_table(spark, root, "route_steps")), read_table(spark, root, "track_outs"))
    excess = F.when(F.col("wait") > F.col("allowed"), F.col("wait") - F.col("allowed"))
    return waits.groupBy("line_id", "proc_id", "step_seq").agg(
        F.count(F.lit(1)).alias("waits"), F.count(excess).alias("over"),
        (F.max("wait") / MINUTE_MICROS).alias("max_wait_mins"), (F.max(excess) / MINUTE_MICROS).alias("max_over_mins"))


LINKED_WAITS_SQL = f"""
WITH u AS ({USABLE_STEPS_SQL}),
p AS (SELECT DISTINCT line_id, lot_id, order_seq, proc_id FROM route_steps),
v AS (SELECT DISTINCT * FROM track_outs WHERE lot_transn_type = 'TrackOut'),
s AS (SELECT u.*, p.proc_id, (SELECT arg_max(b.step_seq, b.order_seq) FROM u b
                              WHERE b.line_id = u.line_id AND b.lot_id = u.lot_id AND b.order_seq < u.order_seq) AS before
      FROM u JOIN p USING (line_id, lot_id, order_seq) WHERE u.delay_mins IS NOT NULL),
w AS (SELECT s.line_id, s.proc_id, s.step_seq, s.delay_mins, date_diff('microsecond', (
               SELECT max(b.tkout_date) FROM v b WHERE b.line_id = s.line_id AND b.lot_id = s.lot_id
                 AND b.step_seq = s.before AND b.tkout_date <= v.tkin_date), v.tkin_date) / 60000000 AS mins
      FROM s JOIN v ON v.line_id = s.line_id AND v.lot_id = s.lot_id AND v.step_seq = s.step_seq)
SELECT line_id, proc_id, step_seq, count(*) AS waits, count(*) FILTER (WHERE mins > delay_mins) AS over,
       max(mins) AS max_wait_mins, max(mins - delay_mins) FILTER (WHERE mins > delay_mins) AS max_over_mins
FROM w WHERE mins IS NOT NULL GROUP BY ALL
"""


def step_seconds(track_outs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Median seconds from one track-out to the next, per process and step, and over all steps.

    Of two middle values the lower counts. Seconds are counted by value first, so a median
    over all history holds as many entries as there are different lengths. Both medians read
    the written spans, so repeated track-outs are removed once.
    """
    seconds = F.floor(F.timestamp_diff("MICROSECOND", F.col("recent_tkout_date"), F.col("tkout_date")) / SECOND_MICROS)
    spans = materialize(visits(track_outs).select("process_id", "step_seq", seconds.cast("long").alias("sec")).where("sec >= 0"), "spans")
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sec)").cast("long")
    return (spans.groupBy(F.col("process_id").alias("proc_id"), "step_seq").agg(median.alias("sec")),
            spans.agg(median.alias("usual")))


def arrivals(lots: DataFrame, route: DataFrame, track_outs: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every coming step of every lot, with ``area`` and the time ``at`` which the lot gets there.

    A lot starts its current step at the clock's time and passes each step in its median time.
    Steps never seen take the median of all; without any track-out nothing can be told.
    """
    own = lots.select("object_id", F.col("line").alias("line_id"), "lot_id", F.col("order_seq").alias("from_seq"), "proc_id", "step_seq", "qty")
    coming = usable_steps(route).select("line_id", "lot_id", "order_seq", F.col("proc_id").alias("p"), F.col("step_seq").alias("s"), "eqp_group_id")
    ahead = own.drop("proc_id", "step_seq").join(coming, ["line_id", "lot_id"]).where("order_seq > from_seq").withColumnsRenamed(
        {"p": "proc_id", "s": "step_seq"}).drop("from_seq")
    now = own.withColumnRenamed("from_seq", "order_seq").withColumn("eqp_group_id", F.lit(None).cast("string"))
    per_step, overall = step_seconds(track_outs)
    timed = attach_scalars(
        now.withColumn("coming", F.lit(False)).unionByName(ahead.withColumn("coming", F.lit(True))).join(
            per_step, ["proc_id", "step_seq"], "left"), overall)
    earlier = Window.partitionBy("object_id").orderBy("order_seq").rowsBetween(Window.unboundedPreceding, -1)
    after = F.sum(F.coalesce("sec", "usual")).over(earlier)
    return timed.withColumn("at", F.timestamp_add("SECOND", after, ts_literal(cfg.now))).where("coming AND at IS NOT NULL").select(
        "line_id", "lot_id", "order_seq", "qty", F.coalesce(area_of("eqp_group_id", cfg.area_letters), F.lit(UNCLASSIFIED)).alias("area"), "at")


def arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Work that will reach each area on each coming business day."""
    steps = arrivals(active_lots(read_table(spark, root, "lots")), read_table(spark, root, "route_steps"),
                     read_table(spark, root, "track_outs"))
    return steps.groupBy("line_id", "area", biz_date(F.col("at")).alias("biz_date")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("lot_id").alias("lots"),
        F.sum(F.coalesce("qty", F.lit(0))).alias("wafers"))


ARRIVAL_FORECAST_SQL = f"""WITH {ACTIVE_LOTS_CTES},
u AS ({USABLE_STEPS_SQL}),
g AS (SELECT DISTINCT line_id, lot_id, order_seq, proc_id, eqp_group_id FROM route_steps),
ar AS ({ADD_AREA_SQL}),
d AS (SELECT process_id, step_seq, CAST(floor(date_diff('microsecond', recent_tkout_date, tkout_date) / 1000000) AS BIGINT) AS sec
      FROM (SELECT DISTINCT * FROM track_outs WHERE lot_transn_type = 'TrackOut')),
m AS (SELECT process_id, step_seq, list_sort(list(sec))[(count(*) + 1) // 2] AS sec FROM d WHERE sec >= 0 GROUP BY ALL),
o AS (SELECT list_sort(list(sec))[(count(*) + 1) // 2] AS sec FROM d WHERE sec >= 0),
st AS (
  SELECT a.object_id, a.order_seq AS seq, a.proc_id, a.step_seq, NULL AS eqp_group_id, false AS coming FROM act a
  UNION ALL
  SELECT a.object_id, u.order_seq, g.proc_id, u.step_seq, g.eqp_group_id, true
  FROM act a JOIN u ON u.line_id = a.line AND u.lot_id = a.lot_id AND u.order_seq > a.order_seq
  JOIN g ON g.line_id = u.line_id AND g.lot_id = u.lot_id AND g.order_seq = u.order_seq),
tm AS (SELECT st.*, coalesce(m.sec, (SELECT sec FROM o)) AS sec
       FROM st LEFT JOIN m ON m.process_id = st.proc_id AND m.step_seq = st.step_seq),
t AS (SELECT x.object_id, x.eqp_group_id, {NOW_SQL} + to_seconds(CAST(sum(y.sec) AS BIGINT)) AS at
      FROM tm x JOIN tm y ON y.object_id = x.object_id AND y.seq < x.seq WHERE x.coming GROUP BY x.object_id, x.seq, x.eqp_group_id)
SELECT a.line AS line_id, coalesce(ar.area, 'UNCLASSIFIED') AS area, CAST(t.at + INTERVAL 2 HOUR AS DATE) AS biz_date,
       count(*) AS arrivals, count(DISTINCT a.lot_id) AS lots, CAST(sum(coalesce(a.qty, 0)) AS BIGINT) AS wafers
FROM t JOIN act a USING (object_id) LEFT JOIN ar ON ar.eqp_group_id IS NOT DISTINCT FROM t.eqp_group_id
WHERE t.at IS NOT NULL GROUP BY ALL
"""
