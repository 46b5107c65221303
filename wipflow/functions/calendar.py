"""The business calendar: days run 22:00 to 22:00 and are named by the date they end on.

Shifts are GY 22-06, DAY 06-14 and SW 14-22. Snapshots are left-closed (a snapshot at
22:00 opens the next day's GY); track-outs are right-closed (a track-out at 22:00 closes
the day's SW).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wipflow.config import DAY_START_HOUR, SHIFT_HOURS, SHIFTS


def _shifted(ts: Column, closed: str) -> Column:
    if closed == "left":
        u = ts
    elif closed == "right":
        u = F.timestamp_add("MICROSECOND", F.lit(-1), ts)
    else:
        raise ValueError("closed must be 'left' or 'right'")
    return F.timestamp_add("HOUR", F.lit(2), u)


def biz_date(ts: Column, closed: str = "left") -> Column:
    return F.to_date(_shifted(ts, closed))


def shift_index(ts: Column, closed: str = "left") -> Column:
    return F.floor(F.hour(_shifted(ts, closed)) / 8).cast("int")


def shift_name_of(idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SHIFTS]), idx + 1)


def shift_index_of(name: Column) -> Column:
    return (F.array_position(F.array(*[F.lit(s) for s in SHIFTS]), name) - 1).cast("int")


def shift_name(ts: Column, closed: str = "left") -> Column:
    return shift_name_of(shift_index(ts, closed))


def shift_start(day: Column, idx: Column) -> Column:
    """Start of shift ``idx`` (0 GY, 1 DAY, 2 SW) of business date ``day``."""
    return F.timestamp_add("HOUR", idx * 8 - 2, day.cast("timestamp_ntz"))


def add_shift_columns(df, ts_col: str, closed: str = "left", prefix: str = ""):
    """Add ``biz_date``, ``shift``, ``shift_start`` and ``shift_end`` for ``ts_col``."""
    ts = F.col(ts_col)
    idx = shift_index(ts, closed)
    day = biz_date(ts, closed)
    start = shift_start(day, idx)
    return df.withColumns({
        f"{prefix}biz_date": day,
        f"{prefix}shift": shift_name_of(idx),
        f"{prefix}shift_start": start,
        f"{prefix}shift_end": F.timestamp_add("HOUR", F.lit(8), start),
    })


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_label(d: Column) -> Column:
    """Sunday-start week; the week holding 1 January is W01 (not ISO)."""
    e = F.date_add(week_start(d), 6)
    num = F.floor((F.dayofyear(e) - 1) / 7) + 1
    return F.concat(F.lit("W"), F.lpad(num.cast("string"), 2, "0"))


# --- refresh ranges: plain clock arithmetic, no data --------------------------------------------

#: From the clock, the earliest and the latest instant a refresh must cover.
RefreshPolicy = Callable[[datetime], tuple[datetime, datetime]]


def holding_shift_start(t: datetime) -> datetime:
    """When the shift that holds ``t`` began."""
    anchor = datetime.combine(t.date(), time(DAY_START_HOUR)) - timedelta(days=1)
    shift = timedelta(hours=SHIFT_HOURS)
    return anchor + (t - anchor) // shift * shift


def refresh_range(policy: RefreshPolicy, now: datetime) -> tuple[datetime, datetime]:
    """The ``(start, end]`` range of a refresh: whole shifts from the policy's earliest instant on."""
    earliest, latest = policy(now)
    return holding_shift_start(earliest), latest


def recent(span: timedelta = timedelta(hours=1)) -> RefreshPolicy:
    """What happened within ``span``; the open shift is covered and replaced by the next refresh."""
    return lambda now: (now - span, now)


def since_month_start(span: timedelta = timedelta(days=90)) -> RefreshPolicy:
    """Everything since the first business day of the month that was current ``span`` ago, to fill a new store."""
    return lambda now: (datetime.combine((now - span).date().replace(day=1), time()), now)


def between(start: datetime, end: datetime) -> RefreshPolicy:
    """A fixed range, whatever the clock says."""
    return lambda now: (start, end)


def business_days(first: date, last: date) -> RefreshPolicy:
    """Whole business days, both included. Midnight lies in the first shift of its date."""
    opening = lambda day: holding_shift_start(datetime.combine(day, time()))
    return between(opening(first), opening(last + timedelta(days=1)))
