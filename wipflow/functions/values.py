"""Value helpers: wildcards, blanks, rounding, numeric-or-text ranges, bins and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when it is empty after trimming."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    return col(c).isNull() | (F.trim(col(c)) == "")


def is_wildcard(c: Column | str) -> Column:
    """Rule wildcard: NULL, empty after trimming, or `-`."""
    v = col(c)
    return v.isNull() | (F.trim(v) == "") | (v == "-")


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero on the decimal value, as reports print it."""
    return F.round(c.cast("decimal(38,10)"), places).cast("double")


def to_long_lenient(c: Column | str) -> Column:
    """``'20.0'`` or ``' 20 '`` to 20; blank or junk to NULL."""
    return blank_to_null(c).try_cast("double").try_cast("long")


def number_of(c: Column) -> Column:
    """The number a text spells out; NULL for anything else, such as ``5D``."""
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def in_range(v: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Inclusive range test with open blank bounds.

    Numbers are compared when the value and every given bound parse as numbers,
    otherwise the trimmed texts are. A NULL value fits only a fully open range.
    """
    value, low, high = F.trim(col(v)), blank_to_null(lo), blank_to_null(hi)
    vn, ln, hn = number_of(value), number_of(low), number_of(high)
    numeric = vn.isNotNull() & (low.isNull() | ln.isNotNull()) & (high.isNull() | hn.isNotNull())
    fits_num = (low.isNull() | (vn >= ln)) & (high.isNull() | (vn <= hn))
    fits_txt = (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))
    open_range = low.isNull() & high.isNull()
    return F.when(value.isNull(), open_range).when(numeric, fits_num).otherwise(fits_txt)


def bin_label(v: Column, edges: Sequence[float], zero_label: str = "0",
              top_label: str | None = None, labels: Sequence[str] | None = None) -> Column:
    """Right-closed bins with zero kept apart: 0, (0, e1], (e1, e2], ..., > last.

    Values at or below zero fall in the zero bin.
    """
    out = F.when(v <= 0, F.lit(zero_label))
    lo = 0.0
    for i, e in enumerate(edges):
        label = labels[i] if labels else f"{_fmt(lo)}-{_fmt(e)}"
        out = out.when(v <= e, F.lit(label))
        lo = e
    return out.otherwise(F.lit(top_label or f">{_fmt(lo)}"))


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def area_of(group: Column | str, letters: Sequence[tuple[str, str]]) -> Column:
    """Fab area from the first letter of the trimmed, upper-cased tool group."""
    first = F.substring(F.upper(F.trim(col(group))), 1, 1)
    mapping = F.create_map(*[F.lit(x) for pair in letters for x in pair])
    return F.try_element_at(mapping, first)


def contains_wait(*cols: Column | str) -> Column:
    """True when any non-NULL field contains WAIT in any letter case."""
    hits = [F.coalesce(F.upper(col(c)).contains("WAIT"), F.lit(False)) for c in cols]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def sorted_distinct(arr: Column) -> Column:
    """Sorted distinct non-NULL elements of an array column (empty when NULL)."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(arr, F.array()), lambda x: x.isNotNull())))


def rank_in(c: Column | str, order: Sequence[str]) -> Column:
    """1-based position of ``c`` in ``order``, NULL when absent."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), col(c))
    return F.when(pos > 0, pos.cast("int"))
