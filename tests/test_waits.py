"""Waits, tool times and counts taken while rows are written, on small made-up rows and on the extracts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.conftest import duck_views
from wipflow.jobs import waits
from wipflow.operators import rule_joins as RJ
from wipflow.operators.common import distinct_counted


def at(minutes: float) -> datetime:
    return datetime(2026, 4, 1) + timedelta(minutes=minutes)


def outs(spark, rows):
    """Made-up track-outs: line, lot, tool, process, step, last track-out, track-in and track-out in minutes."""
    time = lambda m: None if m is None else at(m)
    return spark.createDataFrame(
        [(*r[:5], *map(time, r[5:]), "TrackOut") for r in rows],
        "line_id string, lot_id string, process_eqp_id string, process_id string, step_seq string, "
        "recent_tkout_date timestamp_ntz, tkin_date timestamp_ntz, tkout_date timestamp_ntz, lot_transn_type string")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_tool_times_are_exact_sums_and_close_ranks(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = {(r[0], r[1]): r[2:] for r in duck_views(root).sql("""
        WITH v AS (SELECT line_id, process_eqp_id, date_diff('microsecond', recent_tkout_date, tkin_date) / 3600000000 AS w,
                          date_diff('microsecond', tkin_date, tkout_date) / 3600000000 AS r
                   FROM (SELECT DISTINCT * FROM track_outs WHERE lot_transn_type = 'TrackOut'))
        SELECT line_id, process_eqp_id, count(*), sum(r) FILTER (WHERE r >= 0),
               coalesce(list_sort(list(w) FILTER (WHERE w >= 0)), []), coalesce(list_sort(list(r) FILTER (WHERE r >= 0)), [])
        FROM v GROUP BY ALL""").fetchall()}
    got = waits.tool_times(spark, root).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n, hours, *spans = want[r.line_id, r.process_eqp_id]
        assert r.visits == n and r.run_hours == (None if hours is None else pytest.approx(hours))
        for values, found in zip(spans, ((r.wait_p50, r.wait_p90), (r.run_p50, r.run_p90))):
            for q, v in zip((0.5, 0.9), found):
                if not values:
                    assert v is None
                    continue
                places = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
                assert min(abs(p - q * len(values)) for p in places) <= 0.01 * len(values) + 1


def test_a_wait_begins_at_the_last_departure_before_the_arrival(spark):
    steps = spark.createDataFrame(
        [("A", "L1", 1, "P", "S1", None), ("A", "L1", 2, "P", "S2", 30), ("A", "L2", 1, "P", "S2", 30)],
        "line_id string, lot_id string, order_seq long, proc_id string, step_seq string, delay_mins long")
    rows = [("A", "L1", "T", "P", "S1", None, None, 10), ("A", "L1", "T", "P", "S1", None, None, 50),
            ("A", "L1", "T", "P", "S2", None, 5, 6),  # no departure yet
            ("A", "L1", "T", "P", "S2", None, 41, 42), ("A", "L1", "T", "P", "S2", None, 50, 60),
            ("A", "L1", "T", "P", "S2", None, 50, 60),  # a repeated row
            ("A", "L2", "T", "P", "S2", None, 50, 60)]  # no step before
    got = waits.waits_between(steps, outs(spark, rows)).collect()
    assert sorted((r.lot_id, r.wait // waits.MINUTE_MICROS, r.wait > r.allowed) for r in got) == [("L1", 0, False), ("L1", 31, True)]


def test_median_is_the_lower_middle_value_and_whole_seconds_round_down(spark):
    rows = [("A", "L", "T", "P", "S", 0, None, m) for m in (1, 2, 4, 9)] + [("A", "L", "T", "P", "S", 1, None, 1 - 1 / 120)]
    per_step, overall = waits.step_seconds(outs(spark, rows))
    assert [tuple(r) for r in per_step.collect()] == [("P", "S", 120)]
    assert overall.first().usual == 120


def test_repeated_and_incomplete_track_outs_in_medians(spark):
    """Repeats count once, missing and negative spans never, and visits without a step still count among all."""
    rows = [("A", "L", "T", "P", "S", 0, None, 1)] * 5 + [("A", "L", "T", "P", "S", 0, None, m) for m in (2, 3)] + [
        ("A", "L", "T", "P", "S", None, None, 9), ("A", "L", "T", "P", "S", 9, None, 1), ("A", "L", "T", "P", "S", 0, None, None),
        ("A", "L", "T", None, None, 0, None, 7), ("A", "L", "T", None, None, 0, None, 8)]
    per_step, overall = waits.step_seconds(outs(spark, rows))
    assert {tuple(r) for r in per_step.collect()} == {("P", "S", 120), (None, None, 420)}
    assert overall.first().usual == 180


def test_without_track_outs_nothing_is_forecast(spark, small):
    from wipflow.operators.lots import active_lots
    from wipflow.sources.tables import read_table
    none = read_table(spark, small, "track_outs").where("false")
    assert waits.arrivals(active_lots(read_table(spark, small, "lots")), read_table(spark, small, "route_steps"), none).isEmpty()


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (2, "b")], "x long, y string")
    for name, df, want in (("some", rows, {"before": 5, "after": 3}), ("none", rows.where("x > 5"), {"before": None, "after": 0})):
        distinct, seen = distinct_counted(df)
        distinct.write.parquet(str(tmp_path / name))
        assert seen.get == want
        assert spark.read.parquet(str(tmp_path / name)).count() == want["after"]


MODULE_RULES = ("id long, line string, proc_id string, start_layer string, end_layer string, "
                "start_stepseq string, end_stepseq string, module1 string, module2 string")


def test_module_rules_are_trimmed_and_cleaning_again_changes_nothing(spark, tmp_path):
    rules = spark.createDataFrame([
        (7, " A ", None, "1", "", None, None, "M1", None), (3, "A", " ", "1", None, None, None, " M1", "M1 "),
        (4, "A", None, None, None, None, None, " ", "M2"), (5, "B", None, None, None, None, None, "M1", "M2")], MODULE_RULES)
    once, seen = RJ.clean_module_rules(rules)
    once.write.parquet(str(tmp_path / "rules"))
    assert seen.get == {"kept": 2, "all": 4}
    stored = spark.read.parquet(str(tmp_path / "rules"))
    want = [(3, "A", None, "1", None, None, None, "M1", "M1"), (5, "B", None, None, None, None, None, "M1", "M2")]
    assert sorted(map(tuple, stored.collect())) == want
    assert sorted(map(tuple, RJ.clean_module_rules(stored)[0].collect())) == want
