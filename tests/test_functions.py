"""Column functions: timestamp spellings, the business calendar, ages, areas, bins."""

from __future__ import annotations

import time
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from wipflow.functions import calendar as C
from wipflow.functions.calendar import biz_date, shift_name, week_label
from wipflow.functions.timestamps import age_days, parse_timestamp, ts_literal
from wipflow.functions.values import in_range


def test_timestamp_spellings(spark):
    cases = [
        ("2026-04-05 13:02:11", datetime(2026, 4, 5, 13, 2, 11)),
        ("20260405 130211", datetime(2026, 4, 5, 13, 2, 11)),
        ("2026-04-05T13:02:11", datetime(2026, 4, 5, 13, 2, 11)),
        ("202604051302110", datetime(2026, 4, 5, 13, 2, 11)),
        ("2026-04-05 오후 1:02:11", datetime(2026, 4, 5, 13, 2, 11)),
        ("2026-04-05 오전 12:02:11", datetime(2026, 4, 5, 0, 2, 11)),
        ("2026-04-05 오후 12:02:11", datetime(2026, 4, 5, 12, 2, 11)),
        ("2026-08-12 1:14:22", datetime(2026, 8, 12, 1, 14, 22)),
        ("20260405", datetime(2026, 4, 5, 0, 0, 0)),
        ("", None), ("   ", None), (None, None), ("junk", None), ("2026-13-45 99:99:99", None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_timestamp("s").alias("t")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_business_calendar_boundaries(spark):
    rows = [datetime(2026, 4, 5, 22, 0, 0), datetime(2026, 4, 5, 21, 59, 59), datetime(2026, 4, 6, 6, 0, 0),
            datetime(2026, 4, 6, 14, 0, 0, 1)]
    df = spark.createDataFrame([(t,) for t in rows], "t timestamp_ntz")
    out = df.select(
        biz_date(F.col("t"), "left").alias("ld"), shift_name(F.col("t"), "left").alias("ls"),
        biz_date(F.col("t"), "right").alias("rd"), shift_name(F.col("t"), "right").alias("rs")).collect()
    # A snapshot at 22:00 opens the next day's GY; a track-out at 22:00 closes the day's SW.
    assert (out[0]["ld"], out[0]["ls"], out[0]["rd"], out[0]["rs"]) == (date(2026, 4, 6), "GY", date(2026, 4, 5), "SW")
    assert (out[1]["ld"], out[1]["ls"]) == (date(2026, 4, 5), "SW")
    assert (out[2]["ld"], out[2]["ls"], out[2]["rd"], out[2]["rs"]) == (date(2026, 4, 6), "DAY", date(2026, 4, 6), "GY")
    assert (out[3]["rd"], out[3]["rs"]) == (date(2026, 4, 6), "SW")


def test_week_labels_start_on_sunday(spark):
    days = [date(2026, 1, 1), date(2026, 1, 3), date(2026, 1, 4), date(2025, 12, 28), date(2026, 4, 5)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_label(F.col("d"))).collect()]
    assert got == ["W01", "W01", "W02", "W01", "W15"]


def test_ages_round_half_up_and_floor_at_zero(spark):
    now = datetime(2026, 4, 6, 21, 30, 0)
    ts = [datetime(2026, 4, 6, 20, 18, 0), datetime(2026, 4, 7, 0, 0, 0), None, datetime(2026, 4, 5, 21, 30, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(age_days(F.col("t"), now)).collect()]
    assert got == [0.1, 0.0, 0.0, 1.0]


def test_refresh_ranges_start_with_a_shift():
    now = datetime(2026, 4, 6, 21, 30)
    for t, start in ((datetime(2026, 4, 6, 5, 59), datetime(2026, 4, 5, 22)), (datetime(2026, 4, 6, 6), datetime(2026, 4, 6, 6)),
                     (datetime(2026, 4, 6, 23, 10), datetime(2026, 4, 6, 22))):
        assert C.holding_shift_start(t) == start
    for policy, start, end in (
        (C.recent(), datetime(2026, 4, 6, 14), now),
        (C.recent(timedelta(hours=10)), datetime(2026, 4, 6, 6), now),
        (C.recent(timedelta(days=2)), datetime(2026, 4, 4, 14), now),
        (C.business_days(date(2026, 4, 1), date(2026, 4, 2)), datetime(2026, 3, 31, 22), datetime(2026, 4, 2, 22)),
        (C.since_month_start(), datetime(2025, 12, 31, 22), now),
    ):
        assert C.refresh_range(policy, now) == (start, end)


def test_clock_literals_ignore_zones(spark, monkeypatch):
    now = datetime(2026, 4, 6, 21, 30)
    for zone in ("UTC", "Asia/Seoul"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert spark.range(1).select(ts_literal(now).cast("string")).first()[0] == "2026-04-06 21:30:00"
    monkeypatch.undo()
    time.tzset()


def test_text_is_no_number(spark):
    df = spark.createDataFrame([("5D", "10", "60"), ("5", "10", "60"), ("20", "3", "100")], "v string, lo string, hi string")
    assert [r[0] for r in df.select(in_range("v", "lo", "hi")).collect()] == [True, False, True]
