"""Totals reconcile across reports of the same snapshot."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wipflow.jobs import causes, history, reports, stores
from wipflow.operators import history as H
from wipflow.sources.schemas import TABLES, WIP_HISTORY


def test_cause_tree_levels_add_up(spark, small):
    tree = causes.cause_tree(spark, small)
    lots = H.collapse_lots(history.latest(spark, small)).where(F.col("lot_status").isin("HOLD", "BLOCKED", "WAIT"))
    n = lots.count()
    for level in (1, 2, 3):
        got = tree.where(F.col("level") == level).agg(F.sum("lots")).first()[0] or 0.0
        assert abs(got - n) < 1e-6, level


def test_causes_of_hand_made_lots(spark, small):
    """Made-up lots: reasons of the current step, blocked chambers by name, level 4 over the lot's tools."""
    def step(lot, status, current=True, **values):
        row = dict.fromkeys(WIP_HISTORY.names) | {
            "snapshot_at": datetime(2026, 4, 6, 21), "lot_id": lot, "order_seq": 1 if current else 2, "line": "A", "qty": 25,
            "area": "ETCH", "lot_status": status, "is_current": current} | values
        return tuple(row[c] for c in WIP_HISTORY.names)

    rows = spark.createDataFrame([
        step("held", "HOLD", hold=1.0, hold_reason="zz now"), step("held", "HOLD", False, hold=2.0, hold_reason="aa later"),
        step("partly", "WAIT", eqpline=["T1", "T2"], down=[("T1-A", "PM")]),
        step("free", "WAIT", eqpline=["T1", "T2"]),
        step("stuck", "BLOCKED", eqpline=["T1"], tip=[("T1", 2.0)]),
        step("unknown", "WAIT"),
    ], WIP_HISTORY)
    none = [spark.createDataFrame([], TABLES[name]) for name in ("hold_type_rules", "cause_rules")]
    assert {r.lot_id: r.cause3 for r in causes.cause_lots(rows, *none).collect()} == {
        "held": ["zz now"], "partly": ["T1-A"], "free": ["T1", "T2"], "stuck": ["T1"], "unknown": ["UNKNOWN_TOOL"]}
    level4 = causes.cause_tree(spark, small, rows).where("level = 4").groupBy("cause1").agg(F.sum("lots")).collect()
    assert dict(level4) == {"BOTTLENECK": 2.0, "BLOCKED": 1.0}


def test_status_mix_covers_every_lot_once(spark, small):
    mix = reports.status_mix(spark, small).where(
        (F.col("lot_type") == "ALL") & F.col("status").isin("RUN", "WAIT", "HOLD", "BLOCKED"))
    lots = H.collapse_lots(history.latest(spark, small)).where(F.col("lot_status").isin("RUN", "WAIT", "HOLD", "BLOCKED"))
    assert mix.agg(F.sum("lots")).first()[0] == lots.count()


def test_tool_queue_shares_add_up_to_queued_lots(spark, small):
    queue = reports.tool_queue(spark, small)
    rows = history.latest(spark, small).where(
        F.col("is_current") & F.col("lot_status").isin("WAIT", "BLOCKED") & (F.size("eqpline") > 0))
    n = rows.select("lot_id").distinct().count()
    assert abs((queue.agg(F.sum("lots")).first()[0] or 0.0) - n) < 1e-6


def test_drill_selection_semantics(spark):
    from wipflow.operators.selection import Selection, drill_filter

    # Made-up lots for the test.
    lots = spark.createDataFrame([
        ("L1", "PP", "HOLD", None, ["r1"]), ("L2", "PP", "BLOCKED", "EQUIPMENT", ["T1", "T2"]),
        ("L3", "PG", "BLOCKED", "RESTRICTION", ["T3"]), ("L4", "PP", "BOTTLENECK", "ETCH", ["T1"]),
        ("L5", None, "BLOCKED", "OTHER", ["UNCLASSIFIED"]),
    ], "lot_id string, lot_type string, cause1 string, cause2 string, cause3 array<string>")

    def ids(sel):
        return sorted(r[0] for r in drill_filter(lots, sel).select("lot_id").collect())

    assert ids(Selection()) == ["L1", "L2", "L3", "L4", "L5"]
    assert ids(Selection(values={"lot_type": ["PP"]})) == ["L1", "L2", "L4"]
    assert ids(Selection(cause="BLOCKED")) == ["L2", "L3", "L5"]
    # Triples override the single cause; blanks match anything; cause3 matches any element.
    assert ids(Selection(cause="HOLD", causes=[("BLOCKED", "", "T1"), ("", "ETCH", "")])) == ["L2", "L4"]
    assert ids(Selection(values={"lot_type": ["PP", "PG"]}, causes=[("BLOCKED", "", "")])) == ["L2", "L3"]
    # No value is one to pick too.
    assert ids(Selection(values={"lot_type": ["UNCLASSIFIED"]})) == ["L5"]

    # Made-up turns and days since the last track-out; only lots that moved nothing are idle.
    lots = spark.createDataFrame([("L1", 0.0, 1.0), ("L2", 0.0, None), ("L3", 0.0, 6.5), ("L4", 1.0, 6.5), ("L5", 1.5, 0.2), ("L6", 9.0, 0.2)],
                                 "lot_id string, turn double, trackout_age_days double")
    assert ids(Selection(turns=["0-1", ">5"])) == ["L4", "L6"]
    assert ids(Selection(idle=["<=1"])) == ["L1", "L2"]
    assert ids(Selection(idle=["5-7", ">15"])) == ["L3"]


def test_drill_down_by_field_turn_and_idle_time(spark, small):
    from wipflow.operators.selection import IDLE_BINS, Selection

    lots = H.lot_turn(history.latest(spark, small), history.lot_move_rows(spark, small)).select("lot_id", "turn", "trackout_age_days").join(
        H.collapse_lots(history.latest(spark, small)).select("lot_id", "area", "prod1", "layer_id"), "lot_id")
    known = {r.lot_id: r for r in lots.collect()}
    pick = lambda **selection: {r.lot_id for r in reports.drill_filter(spark, small, Selection(**selection)).collect()}
    everything = pick()
    assert everything and everything <= set(known)
    for field in ("area", "prod1", "layer_id"):
        value = min(getattr(known[lot], field) for lot in everything if getattr(known[lot], field))
        assert pick(values={field: [value]}) == {lot for lot in everything if getattr(known[lot], field) == value}
    idle = pick(turns=["0"])
    assert idle == {lot for lot in everything if known[lot].turn == 0} == pick(idle=IDLE_BINS)


def test_lot_list_reports_its_totals(spark, data_dir, caplog):
    caplog.set_level("INFO", "wipflow")
    rows = reports.lot_list(spark, f"{data_dir}/sf0.01").collect()
    report = next(r.args[1] for r in caplog.records if r.args[0] == "lot-list-totals")
    assert rows and spark.read.json(report).first().asDict() == {"lots": len(rows), "wafers": sum(r.qty or 0 for r in rows)}


def test_positions_cover_every_wide_row(spark):
    from pyspark.sql import functions as F

    from wipflow.operators.common import global_positions

    rows = spark.range(20000).select(
        F.xxhash64("id").alias("key"), *[F.sha2(F.concat("id", F.lit(str(i))), 512).alias(f"c{i}") for i in range(12)])
    out = global_positions(rows, [F.col("key")])
    got = out.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (20000, 20000, 1, 20000)


def test_taxonomy_counts_every_lot_at_full_weight(spark, small):
    lots, wafers, children = defaultdict(set), defaultdict(int), defaultdict(set)
    for r in causes._latest_causes(spark, small).collect():
        names = set(r.cause3 or [None])
        for node in {(1, r.cause1, None, None), (2, r.cause1, r.cause2, None)} | {(3, r.cause1, r.cause2, n) for n in names}:
            lots[node].add(r.lot_id)
            wafers[node] += r.qty or 0
        children[1, r.cause1, None, None].add(r.cause2)
        children[2, r.cause1, r.cause2, None] |= names
    got = {tuple(r)[:4]: tuple(r)[4:] for r in causes.cause_taxonomy(spark, small).collect()}
    assert got == {n: (len(lots[n]), wafers[n], len(children[n]), n[0] == 3) for n in lots}


def test_trend_of_a_day_and_of_a_week(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    snapshots = defaultdict(lambda: defaultdict(int))
    for r in H.collapse_lots(history.history(spark, root)).collect():
        snapshots[r.snapshot_at][r.lot_status] += r.qty or 0
    for mode in ("day", "week"):
        points = causes.cause_trend(spark, root, mode).collect()
        assert {p.series for p in points} <= {"HOLD", "BLOCKED"} and any(p.wafers for p in points)
        for p in points:
            held = snapshots[p.snapshot_at] if p.snapshot_at else {}
            assert (p.wafers, p.total_wafers) == (held.get(p.series, 0), sum(held.values()))
        assert len(points) == len({(p.biz_date, p.shift, p.series) for p in points})
    assert len({p.biz_date for p in points}) == 7 and {p.shift for p in points} == {"GY"}


def test_export_holds_every_row_in_bounded_files(spark, small):
    rows = history.latest(spark, small)
    out = stores.export_table(spark, small)
    files = {r.files for r in out.select("files").distinct().collect()}
    assert spark_rows(out.drop("files")) == spark_rows(rows.select(out.drop("files").columns))
    assert len(files) == 1 and files.pop() >= rows.count() / 500


def test_the_dashboard_holds_each_report_in_full(spark, small):
    from collections import Counter

    from wipflow.jobs import causes, reports
    page = reports.summary_dashboard(spark, small).collect()
    rows = lambda name: Counter((r.line, r.dim1, r.dim2, r.lots, r.wafers) for r in page if r.report == name)
    assert rows("status_mix") == Counter(
        (r.line, r.lot_type, r.status, r.lots, r.wafers) for r in reports.status_mix(spark, small).collect())
    assert rows("tool_queue") == Counter(
        (r.line, r.tool, None, r.lots, r.wafers) for r in reports.tool_queue(spark, small).collect())
    assert rows("turn_histogram") == Counter(
        (r.line, r.bin, None, r.lots, r.wafers) for r in reports.turn_histogram(spark, small).collect())
    tree = causes.cause_tree(spark, small).collect()
    assert rows("cause_tree").total() == len(tree) > 0
    assert sum(r.lots for r in page if r.report == "cause_tree") == sum(r.lots for r in tree)
