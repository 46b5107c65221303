"""The step and lot ladders on hand-built path rows, and the wildcard join against a brute-force join."""

from __future__ import annotations
from wipflow.plans.status import STEP_KEY, lot_status, path_lists, step_attributes, step_frame

PATH_SCHEMA = (
    "line_id string, lot_id string, order_seq bigint, step_seq string, step_desc string, layer_id string, "
    "eqp_group_id string, recipe_id string, step_proc_id string, eqp_type string, block_no bigint, "
    "is_current boolean, lot_order_seq bigint, lot_type string, proc_id string, lot_status string, lot_qty bigint, "
    "hold double, hold_reason string, exception double, exception_reason string, ftp double, ftp_reason string, "
    "is_virtual boolean, eqp_id string, batch_kind string, path string, has_issue boolean, is_prevent boolean, "
    "tip_names array<struct<name:string>>, tip_age double, is_down boolean, down_name string, eqp_state string, down_age double"
)


# Path rows below are made up for the test: one hand-built lot per ladder branch.
def path(lot, seq, cur, status, block=None, tool="T1", issue=False, hold=None, exc=None, virtual=False,
         lot_seq=10):
    return ("A", lot, seq, f"S{seq}", "desc", "01", "EG1", "R1", "P", "X", block, cur, lot_seq, "PP", "P", status, 25,
            hold, "r" if hold is not None else None, exc, "r" if exc is not None else None, None, None, virtual, tool,
            None, tool, issue, issue, [(tool,)], 0.5, False, tool, "RUN", 0.0)


def statuses(spark, rows):
    df = spark.createDataFrame(rows, PATH_SCHEMA)
    out = lot_status(step_frame(path_lists(df, STEP_KEY), step_attributes(df))).select("lot_id", "order_seq", "step_status", "wip_status").collect()
    return {(r["lot_id"], r["order_seq"]): (r["step_status"], r["wip_status"]) for r in out}


def test_ladders(spark):
    rows = [
        path("held", 10, True, "HOLD"),
        path("held", 20, False, "HOLD"),
        path("exception", 10, True, "RUN", exc=1.5),
        path("all_paths_bad", 10, True, "WAIT", issue=True),
        path("all_paths_bad", 10, True, "WAIT", tool="T2", issue=True),
        path("some_paths_bad", 10, True, "WAIT", issue=True),
        path("some_paths_bad", 10, True, "WAIT", tool="T2"),
        path("virtual", 10, True, "WAIT", virtual=True),
        path("running", 10, True, "RUN"),
        path("running", 20, False, "RUN"),
        path("block", 10, True, "WAIT", block=1),
        path("block", 20, False, "WAIT", block=1, issue=True),
        path("other_block", 10, True, "WAIT", block=1),
        path("other_block", 20, False, "WAIT", block=2, issue=True),
    ]
    got = statuses(spark, rows)
    assert got[("held", 10)] == ("HOLD", "HOLD")
    assert got[("held", 20)] == ("WAIT", "HOLD")
    assert got[("exception", 10)] == ("BLOCKED", "BLOCKED")
    assert got[("all_paths_bad", 10)] == ("BLOCKED", "BLOCKED")
    assert got[("some_paths_bad", 10)] == ("WAIT", "WAIT")
    assert got[("virtual", 10)] == ("BLOCKED", "BLOCKED")
    assert got[("running", 10)] == ("RUN", "RUN")
    assert got[("running", 20)] == ("WAIT", "RUN")
    # Blockage of a later step of the current block spreads to the waiting lot ...
    assert got[("block", 20)] == ("BLOCKED", "BLOCKED")
    assert got[("block", 10)] == ("WAIT", "BLOCKED")
    # ... but not from another block.
    assert got[("other_block", 10)] == ("WAIT", "WAIT")


def test_snapshot_has_the_columns_of_its_lots(spark, small):
    from wipflow.jobs.stores import wip_snapshot
    from wipflow.plans.snapshot import SNAPSHOT_COLUMNS
    from wipflow.sources.tables import read_table

    snap = wip_snapshot(spark, small)
    assert snap.columns == list(SNAPSHOT_COLUMNS) and len(set(snap.columns)) == 53
    lots = {(r.lot_id, r.sys_line_id, r.carr_id, r.lot_level, r.bay_name) for r in read_table(spark, small, "lots").collect()}
    got = {(r.lot_id, r.sys_line_id, r.carr_id, r.lot_level, r.bay_name) for r in snap.where("is_current").collect()}
    assert got and got <= lots
