"""Fragments shared by the DuckDB statements that state what jobs return."""

from __future__ import annotations

# The extract clock every age is measured against, as a DuckDB literal.
NOW_SQL = "TIMESTAMP '2026-04-06 21:30:00'"


def parsed_time_sql(col: str) -> str:
    """DuckDB expression parsing one raw extract time, first valid rule wins.

    Korean 12-hour form, then ``YYYY-MM-DD H:MM:SS`` (space or ``T``), then the
    digits cut or right-padded to 14 and read as ``yyyyMMddHHmmss``.
    """
    s = f"trim({col})"
    kor = r"'^(\d{4})-(\d{2})-(\d{2}) (오전|오후) (\d{1,2}):(\d{2}):(\d{2})$'"
    iso = r"'^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2}):(\d{2})$'"
    h = f"try_cast(regexp_extract({s}, {kor}, 5) AS INTEGER)"
    h24 = (f"CASE WHEN {h} > 12 THEN NULL "
           f"WHEN regexp_extract({s}, {kor}, 4) = '오후' THEN (CASE WHEN {h} IN (0, 12) THEN 12 ELSE {h} + 12 END) "
           f"ELSE (CASE WHEN {h} IN (0, 12) THEN 0 ELSE {h} END) END")

    def build(pattern: str, hour: str) -> str:
        parts = [f"regexp_extract({s}, {pattern}, {i})" for i in range(1, 8)]
        if pattern == kor:
            y, mo, d, _, _, mi, sec = parts
        else:
            y, mo, d, _, mi, sec, _ = parts
        return (f"CASE WHEN regexp_matches({s}, {pattern}) THEN try_strptime("
                f"{y} || '-' || {mo} || '-' || {d} || ' ' || lpad(CAST({hour} AS VARCHAR), 2, '0') || ':' || "
                f"{mi} || ':' || {sec}, '%Y-%m-%d %H:%M:%S') END")

    iso_hour = f"regexp_extract({s}, {iso}, 4)"
    digits = f"regexp_replace({s}, '[^0-9]', '', 'g')"
    packed = (f"CASE WHEN length({digits}) >= 8 THEN try_strptime("
              f"rpad(left({digits}, 14), 14, '0'), '%Y%m%d%H%M%S') END")
    return (f"(CASE WHEN {s} IS NULL OR {s} = '' THEN NULL ELSE coalesce("
            f"{build(kor, h24)}, {build(iso, iso_hour)}, {packed}) END)")


def age_sql(ts: str) -> str:
    """Days from ``ts`` to the extract clock, at least 0, half-up to one place; NULL is 0."""
    micros = f"greatest(date_diff('microsecond', {ts}, {NOW_SQL}), 0)"
    return f"coalesce(floor(({micros} * 10 + 43200000000) / 86400000000) / 10.0, 0.0)"
