"""Parsing of the extract's raw text times, and ages against a pinned clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# 12-hour Korean form: date, then 오전 (AM) or 오후 (PM), then h:mm:ss.
_KOREAN = r"^(\d{4})-(\d{2})-(\d{2}) (오전|오후) (\d{1,2}):(\d{2}):(\d{2})$"
# ISO-like form with a one- or two-digit hour and a space or `T` separator.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2}):(\d{2})$"
_PM = "오후"
_AM = "오전"


def _make(y, mo, d, h, mi, sec) -> Column:
    # try_make_timestamp_ntz rolls a 60th second into the next minute; reject it.
    return F.when(sec < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def _pieces(s: Column) -> tuple[Column, Column]:
    """The text split on date and time separators, and its digits cut or padded to 14."""
    digits = F.regexp_replace(s, r"[^0-9]", "")
    d14 = F.when(F.length(digits) >= 8, F.rpad(F.substring(digits, 1, 14), 14, "0"))
    return F.split(s, r"[- :T]"), d14


def _parse_from(s: Column, parts: Column, d14: Column) -> Column:
    def part(i: int) -> Column:
        return F.element_at(parts, i).try_cast("int")

    h12 = F.when(part(5) == 0, F.lit(12)).otherwise(part(5))
    pm = F.element_at(parts, 4) == _PM
    hour = (F.when(h12 > 12, F.lit(None))
            .when(pm, F.when(h12 == 12, 12).otherwise(h12 + 12))
            .otherwise(F.when(h12 == 12, 0).otherwise(h12)))
    korean = F.when(s.rlike(_KOREAN), _make(part(1), part(2), part(3), hour, part(6), part(7)))
    iso = F.when(s.rlike(_ISO), _make(part(1), part(2), part(3), part(4), part(5), part(6)))

    def sub(pos: int, n: int) -> Column:
        return F.substring(d14, pos, n).try_cast("int")

    packed = _make(sub(1, 4), sub(5, 2), sub(7, 2), sub(9, 2), sub(11, 2), sub(13, 2))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(korean, iso, packed))


def parse_timestamp(c: Column | str) -> Column:
    """Raw text time to ``timestamp_ntz``; the first rule giving a valid time wins.

    1. ``YYYY-MM-DD 오전|오후 h:mm:ss``: 오후 adds 12 to hours 1-11, 오후 12 is noon,
       오전 12 is midnight (hour 0 is read like 12).
    2. ``YYYY-MM-DD H:MM:SS`` with one or two hour digits, or ``T`` for the space.
    3. All non-digits dropped; with at least 8 digits left, cut or right-padded with
       zeros to 14 and read as yyyyMMddHHmmss.
    4. NULL. Blank or NULL input is NULL.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    parts, d14 = _pieces(s)
    return _parse_from(s, parts, d14)


def parse_timestamps(df, columns: dict[str, str]):
    """Add parsed columns ``{out: raw}`` to ``df``, as ``parse_timestamp`` does.

    The trimmed text, its pieces and its digits are computed in projections of their
    own; Catalyst keeps a projection apart when collapsing it would repeat a costly
    expression, so each is evaluated once and the generated code stays small.
    """
    items = list(columns.items())
    staged = df.withColumns({f"__ts{i}_s": F.trim(F.col(raw)) for i, (_, raw) in enumerate(items)})
    pieces = {}
    for i in range(len(items)):
        parts, d14 = _pieces(F.col(f"__ts{i}_s"))
        pieces[f"__ts{i}_p"], pieces[f"__ts{i}_d"] = parts, d14
    staged = staged.withColumns(pieces)
    out = staged.withColumns({
        name: _parse_from(F.col(f"__ts{i}_s"), F.col(f"__ts{i}_p"), F.col(f"__ts{i}_d"))
        for i, (name, _) in enumerate(items)})
    return out.drop(*[f"__ts{i}_{k}" for i in range(len(items)) for k in "spd"])


def ts_literal(value: datetime) -> Column:
    """The clock time as it stands, whatever zones the process and the session are in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(earlier: Column, later: Column) -> Column:
    """Exact days from ``earlier`` to ``later`` as a decimal (microsecond precision)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("decimal(38,0)") / F.lit(86_400_000_000).cast("decimal(38,0)")


def age_days(ts: Column, now: datetime, null_age: float | None = 0.0) -> Column:
    """Days since ``ts`` at ``now``, floored at 0 and rounded half-up to one place.

    The rounding is done on whole microseconds in integer arithmetic, so a value
    exactly halfway (for example 0.05 days) always rounds up. A NULL time gives
    ``null_age`` (0.0 by default).
    """
    micros = F.greatest(F.timestamp_diff("MICROSECOND", ts, ts_literal(now)), F.lit(0))
    tenths = F.floor((micros * 10 + F.lit(_HALF_TENTH)) / F.lit(_DAY_MICROS))
    rounded = (tenths / 10.0).cast("double")
    if null_age is None:
        return rounded
    return F.coalesce(rounded, F.lit(float(null_age)))


_DAY_MICROS = 86_400_000_000
_HALF_TENTH = _DAY_MICROS // 2
