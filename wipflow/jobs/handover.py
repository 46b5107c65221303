"""Jobs for the shift handover: what changed between snapshots, and what standing restrictions cost.

Snapshot times are calendar-sized, so they may be ordered in one window and broadcast;
lots are only grouped by their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipflow.config import DEFAULT_CONFIG, UNCLASSIFIED, FabConfig
from wipflow.functions.values import area_of
from wipflow.jobs.history import BLOCKED_TOOLS_SQL, COLLAPSE_CTES, blocked_tools_of, history
from wipflow.operators import history as H

#: Statuses that stand for a lot that the earlier or the later snapshot lacks.
NEW, GONE = "NEW", "GONE"


def changes(rows: DataFrame) -> DataFrame:
    """One row per lot and pair of neighbouring snapshots, with both statuses.

    Every stored lot is written down twice, as the later state of its own snapshot and as
    the earlier state of the next one, so a single grouping brings both states together.
    """
    order = Window.orderBy("snapshot_at")
    times = rows.select("snapshot_at").distinct().select(
        "snapshot_at", F.lag("snapshot_at").over(order).isNull().alias("first"), F.lead("snapshot_at").over(order).alias("next"))
    lots = H.collapse_lots(rows).select("snapshot_at", "lot_id", F.struct("line", "lot_status", "qty", "step_seq").alias("state"))
    nothing = F.lit(None).cast(lots.schema["state"].dataType)
    sides = F.array(
        F.struct(F.when(~F.col("first"), F.col("snapshot_at")).alias("at"), nothing.alias("was"), F.col("state").alias("is")),
        F.struct(F.col("next").alias("at"), F.col("state").alias("was"), nothing.alias("is")))
    both = lots.join(F.broadcast(times), "snapshot_at").select("lot_id", F.explode(sides).alias("__s")).select("lot_id", "__s.*")
    return both.where("at IS NOT NULL").groupBy("at", "lot_id").agg(
        F.first("was", ignorenulls=True).alias("was"), F.first("is", ignorenulls=True).alias("is"))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lots by their status in one stored snapshot and in the next, on each line."""
    was, now = F.col("was"), F.col("is")
    last = F.coalesce(now, was)
    moved = was.isNotNull() & now.isNotNull() & ~was["step_seq"].eqNullSafe(now["step_seq"])
    return changes(history(spark, root)).groupBy(
        F.col("at").alias("snapshot_at"), last["line"].alias("line"),
        F.when(was.isNull(), NEW).otherwise(was["lot_status"]).alias("from_status"),
        F.when(now.isNull(), GONE).otherwise(now["lot_status"]).alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("lots"), F.sum(last["qty"]).alias("wafers"), F.count_if(moved).alias("moved_on"))


STATUS_CHANGES_SQL = f"""WITH {COLLAPSE_CTES},
tm AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS before FROM (SELECT DISTINCT snapshot_at FROM wip_history)),
n AS (SELECT tm.snapshot_at AS at, cl.* FROM tm JOIN cl USING (snapshot_at) WHERE tm.before IS NOT NULL),
b AS (SELECT tm.snapshot_at AS at, cl.* FROM tm JOIN cl ON cl.snapshot_at = tm.before)
SELECT coalesce(n.at, b.at) AS snapshot_at, CASE WHEN n.at IS NULL THEN b.line ELSE n.line END AS line,
       CASE WHEN b.at IS NULL THEN 'NEW' ELSE b.lot_status END AS from_status,
       CASE WHEN n.at IS NULL THEN 'GONE' ELSE n.lot_status END AS to_status,
       count(*) AS lots, CAST(sum(CASE WHEN n.at IS NULL THEN b.qty ELSE n.qty END) AS BIGINT) AS wafers,
       count(*) FILTER (WHERE n.at IS NOT NULL AND b.at IS NOT NULL AND n.step_seq IS DISTINCT FROM b.step_seq) AS moved_on
FROM n FULL JOIN b ON n.at = b.at AND n.lot_id = b.lot_id GROUP BY ALL
"""


def waiting(rows: DataFrame) -> DataFrame:
    """Current steps of lots that wait or are blocked."""
    return rows.where(F.col("is_current") & F.col("lot_status").isin("WAIT", "BLOCKED"))


def impact(rows: DataFrame, cfg: FabConfig = DEFAULT_CONFIG) -> DataFrame:
    """Restrictions of the latest snapshot, with the waiting work they touch and since when they stand.

    ``freed_lots`` would have a tool again if this restriction alone were lifted: the lots are
    blocked, nothing else holds them, and the tool is one of theirs and not down.
    """
    latest = waiting(H.latest_snapshot(rows))
    key = ["snapshot_at", "lot_id", "order_seq"]
    blocked = latest.join(blocked_tools_of(latest).select(*key, "all_blocked").distinct(), key)
    name = F.col("__t.name")
    free_else = ((F.col("lot_status") == "BLOCKED") & F.col("all_blocked")
                 & F.coalesce("hold", "exception", "ftp").isNull())
    has = lambda names, n: F.coalesce(F.exists(names, lambda x: x.eqNullSafe(n)), F.lit(False))
    freed = free_else & has(F.col("eqpline"), name) & ~has(F.transform("down", lambda d: d["name"]), name)
    lots = blocked.withColumn("__t", F.explode("tip")).where(name.isNotNull()).groupBy(
        "line", name.alias("name"), "lot_id").agg(
        F.max("qty").alias("qty"), F.max("__t.age").alias("age"), F.bool_or(freed).alias("freed"))
    now = lots.groupBy("line", "name").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("qty").alias("wafers"), F.max("age").alias("max_age"),
        F.count_if("freed").alias("freed_lots"))
    area = F.coalesce(area_of("name", cfg.area_letters), F.lit(UNCLASSIFIED))
    return now.join(standing_since(rows), ["line", "name"]).select(
        "line", "name", area.alias("area"), "lots", "wafers", "max_age", "since", "freed_lots")


def standing_since(rows: DataFrame) -> DataFrame:
    """For each restriction of the latest snapshot, the first of the unbroken run of snapshots that have it.

    Counted back from the latest, the n-th snapshot that has a name is the n-th of all as
    long as none is missing.
    """
    times = rows.select("snapshot_at").distinct().withColumn("back", F.row_number().over(Window.orderBy(F.desc("snapshot_at"))))
    seen = waiting(rows).select("snapshot_at", "line", F.explode("tip.name").alias("name")).where("name IS NOT NULL").distinct()
    nth = F.row_number().over(Window.partitionBy("line", "name").orderBy("back"))
    return seen.join(F.broadcast(times), "snapshot_at").withColumn("nth", nth).where("nth = back").groupBy("line", "name").agg(
        F.min("snapshot_at").alias("since"))


def restriction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Standing restrictions by tool: their age, the work they touch and the lots that lifting each would free."""
    return impact(history(spark, root))


RESTRICTION_IMPACT_SQL = f"""
WITH bt AS (SELECT DISTINCT snapshot_at, lot_id, order_seq, all_blocked FROM ({BLOCKED_TOOLS_SQL})),
w AS (SELECT DISTINCT h.*, bt.all_blocked FROM wip_history h JOIN bt USING (snapshot_at, lot_id, order_seq)
      WHERE is_current AND lot_status IN ('WAIT', 'BLOCKED')),
x AS (SELECT w.*, unnest(tip) AS t FROM w),
n AS (SELECT DISTINCT snapshot_at, line, t.name AS name FROM x WHERE t.name IS NOT NULL),
l AS (SELECT line, t.name AS name, lot_id, max(qty) AS qty, max(t.age) AS age,
             bool_or(lot_status = 'BLOCKED' AND hold IS NULL AND exception IS NULL AND ftp IS NULL AND all_blocked
                     AND coalesce(list_contains(eqpline, t.name), false)
                     AND NOT coalesce(list_contains(list_transform(down, lambda d: d.name), t.name), false)) AS freed
      FROM x WHERE t.name IS NOT NULL AND snapshot_at = (SELECT max(snapshot_at) FROM wip_history) GROUP BY ALL),
-- The last snapshot without the name; the restriction stands since the one after it.
g AS (SELECT line, name, (SELECT max(s.snapshot_at) FROM (SELECT DISTINCT snapshot_at FROM wip_history) s
                          WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.snapshot_at = s.snapshot_at AND n.line = k.line AND n.name = k.name)) AS gap
      FROM (SELECT DISTINCT line, name FROM l) k)
SELECT l.line, l.name, coalesce(CASE left(upper(trim(l.name)), 1)
         WHEN 'E' THEN 'ETCH' WHEN 'P' THEN 'PHOTO' WHEN 'M' THEN 'METRO' WHEN 'I' THEN 'IMP' WHEN 'F' THEN 'IMP'
         WHEN 'D' THEN 'DIFF' WHEN 'W' THEN 'CLN' WHEN 'T' THEN 'CVD' WHEN 'S' THEN 'METAL' WHEN 'C' THEN 'CMP' END, 'UNCLASSIFIED') AS area,
       count(*) AS lots, CAST(sum(qty) AS BIGINT) AS wafers, max(age) AS max_age,
       (SELECT min(snapshot_at) FROM wip_history WHERE g.gap IS NULL OR snapshot_at > g.gap) AS since,
       count(*) FILTER (WHERE freed) AS freed_lots
FROM l JOIN g ON g.line = l.line AND g.name = l.name GROUP BY l.line, l.name, g.gap
"""
