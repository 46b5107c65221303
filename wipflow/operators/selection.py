"""Drill-down selections: filters users pick on the dashboard, as one composed Column.

Values of one field are OR-ed and fields are AND-ed; a field without a value counts as
``UNCLASSIFIED``. Turns and idle times are picked by the bins of their histograms, and an
idle time picks only lots that moved nothing. Several cause triples
``(cause1, cause2, cause3)`` are OR-ed, a blank member matches anything, and any
triple overrides a single chosen cause. An empty selection keeps every lot. The
filter applies to collapsed lots (one row per lot), so every report sees the same
lots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipflow.config import UNCLASSIFIED
from wipflow.functions.values import bin_label

TURN_BINS = ("0", "0-1", "1-2", "2-3", "3-4", "4-5", ">5")
IDLE_BINS = ("<=1", "1-2", "2-3", "3-4", "4-5", "5-7", "7-15", ">15")


def turn_bin(turn: Column) -> Column:
    """The bin of ``TURN_BINS`` that holds a turn."""
    return bin_label(turn, (1, 2, 3, 4, 5))


def idle_bin(days: Column) -> Column:
    """The bin of ``IDLE_BINS`` for days since the last track-out; without one it is the first."""
    return bin_label(F.coalesce(days, F.lit(0.0)), (1, 2, 3, 4, 5, 7, 15), IDLE_BINS[0], labels=IDLE_BINS)


@dataclass(frozen=True)
class Selection:
    values: dict[str, Sequence[str]] = field(default_factory=dict)   # column -> accepted values
    turns: Sequence[str] = ()                                       # bins of TURN_BINS
    idle: Sequence[str] = ()                                        # bins of IDLE_BINS
    cause: str | None = None                                        # one cause1 value
    causes: Sequence[tuple[str, str, str]] = ()                      # (cause1, cause2, cause3) triples


def _triple(c1: str, c2: str, c3: str) -> Column:
    out = F.lit(True)
    if c1:
        out = out & (F.col("cause1") == c1)
    if c2:
        out = out & (F.col("cause2") == c2)
    if c3:
        out = out & F.coalesce(F.array_contains("cause3", c3), F.lit(False))
    return out


def selection_filter(sel: Selection) -> Column:
    cond = F.lit(True)
    for col_name, vals in sel.values.items():
        if vals:
            value = F.when(F.trim(col_name) != "", F.col(col_name)).otherwise(F.lit(UNCLASSIFIED))
            cond = cond & value.isin(*vals)
    if sel.turns:
        cond = cond & turn_bin(F.col("turn")).isin(*sel.turns)
    if sel.idle:
        cond = cond & (F.col("turn") <= 0) & idle_bin(F.col("trackout_age_days")).isin(*sel.idle)
    if sel.causes:
        any_triple = F.lit(False)
        for t in sel.causes:
            any_triple = any_triple | _triple(*t)
        cond = cond & any_triple
    elif sel.cause:
        cond = cond & (F.col("cause1") == sel.cause)
    return F.coalesce(cond, F.lit(False))


def drill_filter(lots: DataFrame, sel: Selection) -> DataFrame:
    return lots.where(selection_filter(sel))
