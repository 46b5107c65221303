"""Stores: replays change nothing, partial offers equal whole offers, streams equal batches."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wipflow.config import DEFAULT_CONFIG
from wipflow.operators import moves as M
from wipflow.session import work_dir
from wipflow.sources import stores as ST
from wipflow.sources.tables import read_table, table_path
from wipflow.streaming import moves as SM


def test_publish_keeps_two_newest_and_replays(spark, small):
    rows = read_table(spark, small, "wip_history")
    root = work_dir(spark, "t-live")
    times = sorted(r[0] for r in rows.select("snapshot_at").distinct().collect())
    for t in times[-4:]:  # one publish per snapshot, in time order
        shot = rows.where(F.col("snapshot_at") == t)
        ST.publish_live(f"{root}/live", f"{root}/log", shot, ST.log_rows(shot, "publish", t, t))
    once = spark_rows(ST.read_live_store(spark, f"{root}/live", rows.schema).select("snapshot_at", "lot_id", "order_seq"))
    ST.publish_live(f"{root}/live", f"{root}/log", rows.where(F.col("snapshot_at") == times[-1]))
    again = spark_rows(ST.read_live_store(spark, f"{root}/live", rows.schema).select("snapshot_at", "lot_id", "order_seq"))
    assert once == again
    assert {r[0] for r in once[1]} == {t.isoformat(sep=" ") for t in times[-2:]}
    # The log follows, and what was outdated or replaced is gone.
    log = ST.read_current(spark, f"{root}/log", "snapshot_at timestamp_ntz, stage string")
    assert {r.snapshot_at for r in log.collect()} == set(times[-2:])
    held = [n for w in ST.child_names(spark, f"{root}/live") for n in ST.child_names(spark, f"{root}/live/{w}") if n.startswith("snap_id=")]
    assert len(held) == 2


def test_batches_of_a_day_share_a_manifest(spark, small):
    root, at = work_dir(spark, "t-day"), DEFAULT_CONFIG.now
    tables = {n: (read_table(spark, small, n), ("line_id",)) for n in ("equipment", "tool_groups", "tip_rules")}
    first = {n: tables[n] for n in ("equipment", "tool_groups")}
    second = {"tool_groups": (tables["tool_groups"][0].limit(3), ("line_id",)), "tip_rules": tables["tip_rules"]}
    ST.write_extract_batch(f"{root}/b1", first, at, f"{root}/manifests")
    ST.write_extract_batch(f"{root}/b2", second, at, f"{root}/manifests")  # at the same clock
    ST.write_extract_batch(f"{root}/b3", first, at.replace(day=at.day - 1), f"{root}/manifests")
    got = {r.table_name: (r.row_count, r.batch[-2:]) for r in ST.day_manifest(spark, f"{root}/manifests", at).collect()}
    assert got == {"equipment": (first["equipment"][0].count(), "b1"), "tool_groups": (3, "b2"),
                   "tip_rules": (tables["tip_rules"][0].count(), "b2")}


def test_promote_one_by_one_equals_all_at_once(spark, small):
    rows = read_table(spark, small, "wip_history")
    times = sorted(r[0] for r in rows.select("snapshot_at").distinct().collect())[-6:]
    rows = rows.where(F.col("snapshot_at") >= times[0])
    a, b = work_dir(spark, "t-hist-a"), work_dir(spark, "t-hist-b")
    for t in times:
        ST.promote_history(f"{a}/h", f"{a}/m", rows.where(F.col("snapshot_at") == t))
    ST.promote_history(f"{b}/h", f"{b}/m", rows)
    ST.promote_history(f"{b}/h", f"{b}/m", rows)
    ma = spark_rows(ST.read_current(spark, f"{a}/m", ST.META_SCHEMA))
    mb = spark_rows(ST.read_current(spark, f"{b}/m", ST.META_SCHEMA))
    assert ma == mb
    kept = {r[0] for r in spark.read.parquet(f"{b}/h").select("snapshot_at").distinct().collect()}
    assert kept == {r["snapshot_at"] for r in ST.read_current(spark, f"{b}/m", ST.META_SCHEMA).collect()}


def test_move_refresh_clears_emptied_shifts(spark, small):
    store = work_dir(spark, "t-moves")
    start, end = DEFAULT_CONFIG.move_range
    evs = M.move_events(read_table(spark, small, "track_outs"), DEFAULT_CONFIG, start, end)
    ST.refresh_moves(store, M.lot_moves(evs), start, end, datetime(2026, 4, 7))
    stored = lambda: [spark_rows(ST.read_moves(spark, f"{store}/{t}").drop("refreshed_at"))
                      for t in ("move_lot", "move_shift", "move_daily")]
    before = stored()
    ST.refresh_moves(store, M.lot_moves(evs), start, end, datetime(2026, 4, 7, 1))
    assert stored() == before  # the same range again changes nothing
    with pytest.raises(ValueError):
        ST.refresh_moves(store, M.lot_moves(evs), datetime(2026, 4, 1, 23), end, datetime(2026, 4, 7))
    first = spark_rows(ST.read_moves(spark, f"{store}/move_shift").select("biz_date", "shift", "sys_line_id"))
    # Refresh a range in which every move is gone: its shifts must read as empty.
    lo, hi = datetime(2026, 4, 1, 22), datetime(2026, 4, 2, 22)
    ST.refresh_moves(store, M.lot_moves(evs.where(F.lit(False))), lo, hi, datetime(2026, 4, 8))
    after = ST.read_moves(spark, f"{store}/move_shift")
    assert after.where(F.col("biz_date") == "2026-04-02").count() == 0
    assert after.where(F.col("biz_date") != "2026-04-02").count() == sum(1 for r in first[1] if r[0] != "2026-04-02")
    day = ST.read_moves(spark, f"{store}/move_daily")
    assert day.where(F.col("biz_date") == "2026-04-02").count() == 0


def test_backfill_is_idempotent(spark, small):
    rows = read_table(spark, small, "wip_history")
    once = ST.backfill_virtual(rows).drop("changed")
    twice = ST.backfill_virtual(once).drop("changed")
    assert spark_rows(once) == spark_rows(twice)


def test_stream_equals_batch_whatever_comes_late(spark, odd):
    """Rows out of order, and a made-up one far in the future that closes every window."""
    scratch = work_dir(spark, "t-stream")
    raw = read_table(spark, odd, "track_outs")
    future = raw.where("tkout_date IS NOT NULL AND lot_transn_type = 'TrackOut'").limit(1).withColumn(
        "tkout_date", F.lit("2099-01-01 12:00:00").cast("timestamp_ntz"))
    halves = [F.pmod(F.xxhash64("lot_id"), F.lit(2)) == i for i in (0, 1)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        for rows in (raw.where(halves[0]).unionByName(future), raw.where(~F.coalesce(halves[0], F.lit(False)))):
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
            SM.run_shift_streams(spark, f"{scratch}/src", f"{scratch}/state")
        columns = ["biz_date", "shift", "sys_line_id", "move_qty", "lot_cnt"]
        got = SM.shift_totals(spark, f"{scratch}/state")
        want = M.shift_totals(M.lot_moves(M.counted_moves(spark.read.parquet(f"{scratch}/src"))))
        assert spark_rows(got.select(columns)) == spark_rows(want.select(columns))
        closed = spark.read.parquet(f"{scratch}/state/shift_windows")
        assert closed.count() > 0
        # What was written when the windows closed, with the corrections, is the whole truth again.
        fixed = SM.corrected_windows(spark, f"{scratch}/state")
        assert fixed.count() > 0
        merged = closed.join(fixed, ["window_start", "sys_line_id"], "left_anti").unionByName(fixed)
        past = want.where("biz_date < '2099-01-01'")
        assert spark_rows(merged.select(columns)) == spark_rows(past.select(columns))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_reads_only_what_totals_need(spark, small, monkeypatch):
    """Batches come without unused columns; repeated rows and those without a lot or quantity still count."""
    scratch, plans, add = work_dir(spark, "t-stream-columns"), [], SM.LotMoves.add
    counted = read_table(spark, small, "track_outs").where(
        "lot_transn_type = 'TrackOut' AND lot_type = 'PP' AND sys_line_id = 'A' AND tkout_date IS NOT NULL").limit(1).withColumn(
        "move", F.lit(5))
    # Made up for the test: one track-out, three times as it is and once each without a lot, quantity, time or line.
    rows = [counted] * 3 + [counted.withColumn(c, F.lit(None).cast(counted.schema[c].dataType))
                            for c in ("lot_id", "move", "tkout_date", "sys_line_id")]
    reduce(DataFrame.unionByName, rows).coalesce(1).write.parquet(f"{scratch}/src")

    def watched(self, batch, batch_id):
        plans.append(batch._jdf.queryExecution().analyzed().toString())
        add(self, batch, batch_id)

    monkeypatch.setattr(SM.LotMoves, "add", watched)
    SM.run_shift_streams(spark, f"{scratch}/src", f"{scratch}/state")
    assert plans and not any(c in p for p in plans for c in ("process_eqp_id", "step_desc", "tkin_date"))
    assert [(r.move_qty, r.lot_cnt) for r in SM.shift_totals(spark, f"{scratch}/state").collect()] == [(20, 2)]


def test_manifest_flags_lookalike_inputs(spark, small):
    lots = read_table(spark, small, "lots")
    rows = ST.manifest_rows({"lots": lots, "copy_of_lots": lots, "tool_groups": read_table(spark, small, "tool_groups")},
                            with_duplicates=True)
    got = {r["table_name"]: r["dup_of"] for r in rows.collect()}
    assert got == {"lots": None, "copy_of_lots": "lots", "tool_groups": None}


def test_snapshot_stream_builds_each_batch_once(spark, small):
    from datetime import timedelta

    from wipflow.sources.schemas import TABLE_KEYS
    from wipflow.streaming import snapshots as SS

    scratch = work_dir(spark, "t-snap-stream")
    names = (*SS.REQUIRED, "cause_rules")
    clocks = (DEFAULT_CONFIG.now, DEFAULT_CONFIG.now + timedelta(minutes=45))
    for i, at in enumerate(clocks):
        tables = {n: (spark.read.parquet(table_path(small, n)), TABLE_KEYS[n]) for n in names}
        ST.write_extract_batch(f"{scratch}/batch-{i}", tables, at, f"{scratch}/manifests")
        SS.run_snapshot_stream(spark, f"{scratch}/manifests", f"{scratch}/state")
    before = ST.current_version(spark, f"{scratch}/state/meta")
    SS.run_snapshot_stream(spark, f"{scratch}/manifests", f"{scratch}/state")  # nothing new arrives
    assert ST.current_version(spark, f"{scratch}/state/meta") == before == 2
    kept = {(r["biz_date"], r["shift"]): r["snapshot_at"] for r in SS.kept_snapshots(spark, f"{scratch}/state").collect()}
    # 21:30 belongs to the SW shift that began at 14:00; 22:15 to the GY shift of the next day.
    assert kept == {(date(2026, 4, 6), "SW"): clocks[0], (date(2026, 4, 7), "GY"): clocks[1]}
    live = ST.read_live_store(spark, f"{scratch}/state/live", "snapshot_at timestamp_ntz")
    assert {r[0] for r in live.select("snapshot_at").distinct().collect()} == set(clocks)


def test_late_row_rewrites_only_its_shift(spark, small):
    """A made-up move that arrives a month late, and then goes again."""
    store = work_dir(spark, "t-changed")
    evs = M.counted_moves(read_table(spark, small, "track_outs"))
    every = ST.refresh_changed_moves(store, evs, datetime(2026, 4, 7))
    assert every.count() == M.with_move_shift(evs).select("biz_date", "shift").distinct().count()
    assert ST.refresh_changed_moves(store, evs.repartition(3), datetime(2026, 4, 8)).isEmpty()
    late = evs.unionByName(evs.limit(1).withColumns({
        "lot_id": F.lit("LATE"), "move_qty": F.lit(7).cast("long"), "tkout_date": F.lit("2026-01-05 14:00:00").cast("timestamp_ntz")}))
    for rows, events in ((late, 1), (evs, 0)):
        changed = ST.refresh_changed_moves(store, rows, datetime(2026, 4, 9))
        assert [tuple(r) for r in changed.collect()] == [(date(2026, 1, 5), "DAY", events)]
        stored = ST.read_moves(spark, f"{store}/move_shift")
        assert spark_rows(stored.drop("refreshed_at")) == spark_rows(M.shift_totals(M.lot_moves(rows)).select(stored.drop("refreshed_at").columns))
        stamped = stored.where("refreshed_at = '2026-04-09'").count()
        assert stamped == events


def test_many_micro_batches_stay_few_folders(spark):
    """Made-up totals of eleven micro-batches, merged three at a time, with a restart and a replay."""
    root = work_dir(spark, "t-lot-moves")
    rows = lambda i: spark.createDataFrame([(date(2026, 4, 1), "GY", "A", f"L{i % 2}", 2 ** i, 1)], SM.LOT_SCHEMA)
    kept = SM.LotMoves(spark, root, width=3)
    for i in range(7):
        kept.add(rows(i), i)
    kept = SM.LotMoves(spark, root, width=3)
    for i in (6, 7, 8, 9, 9, 10):
        kept.add(rows(i), i)
    got = kept.read().groupBy("lot_id").agg(F.sum("move_qty"), F.sum("tkout_cnt")).collect()
    assert sorted(map(tuple, got)) == [("L0", sum(2 ** i for i in range(0, 11, 2)), 6), ("L1", sum(2 ** i for i in range(1, 11, 2)), 5)]
    assert [f[-19:] for f in kept.folders()] == ["000000000-000000008", "000000009-000000009", "000000010-000000010"]


def test_a_cycle_publishes_the_snapshot_of_its_batch(spark, small):
    from wipflow.jobs import stores
    columns = ("snapshot_at", "lot_id", "order_seq", "lot_status", "step_status", "qty")
    rows = lambda df: sorted(map(tuple, df.select(*columns).collect()), key=str)
    published = rows(stores.snapshot_cycle(spark, small))
    assert published and published == rows(stores.wip_snapshot(spark, small))
