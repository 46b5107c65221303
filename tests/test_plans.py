"""Plan checks: no Python evaluation, no nested-loop wildcard join, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from wipflow.jobs import causes, moves, reports, restrictions, waits
from wipflow.operators import route as R
from wipflow.operators.lots import active_lots
from wipflow.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    restrictions.wildcard_restriction_match, causes.hold_type_join, causes.reason_label, causes.module_join,
], ids=lambda f: f.__name__)
def test_rules_meet_by_equi_joins(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_matches_of_lots_are_not_shuffled(spark, small):
    """Lots join their matches last: nothing above that join deals out the many rows it makes."""
    above = plan_of(restrictions.wildcard_restriction_match(spark, small)).split("Join")[0]
    assert "Exchange" not in above and "Aggregate" not in above


def test_the_route_is_read_once(spark, small):
    """Block numbers, current steps and their blocks come from one pass over the route."""
    for job in (R.current_block, R.remaining_steps):
        lots = active_lots(read_table(spark, small, "lots"))
        assert len(re.findall(r"Location: .*/route_steps", plan_of(job(read_table(spark, small, "route_steps"), lots)))) == 1


def test_rules_are_resolved_once(spark, small):
    """Rules of tools and of chambers are two sides of a join, and both read the written rules."""
    plan = plan_of(restrictions.restriction_paths(spark, small))
    assert "tip_rules" not in plan and "Window" not in plan


def test_repeated_track_outs_are_removed_once(spark, small):
    """The medians of each step and of all steps read the same written spans."""
    plan = plan_of(waits.arrival_forecast(spark, small))
    assert "/track_outs" not in plan and "wipflow-spans-" in plan


def test_move_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_of(moves.lot_moves(spark, small))
    # The detail section of the scan node: "(n) Scan parquet" up to the next blank line.
    scan = re.search(r"^\(\d+\) Scan parquet.*?(?:\n\n|\Z)", plan, re.M | re.S).group(0)
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    assert "tkout_date" in pushed and "lot_transn_type" in pushed and "sys_line_id" in pushed
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    # Only the columns the totals need are read, not the whole track-out row.
    for unused in ("ppid", "process_eqp_id", "step_desc", "tkin_date"):
        assert unused not in read_schema


def test_the_latest_snapshot_is_found_by_a_filter_of_the_scan(spark, small):
    assert "EqualTo(snapshot_at,ScalarSubquery" in plan_of(reports.status_mix(spark, small))
