"""Site configuration: line names, lot-type lists, the pinned clock and code tables.

Every job takes a ``FabConfig`` so a site can change lines, type lists, owners or
the extract clock without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class FabConfig:
    # Lines whose system-line track-outs count as moves.
    lines: tuple[str, ...] = ("A", "B", "C")
    # Lot types that take part in the lot-status build.
    wip_types: tuple[str, ...] = ("PP", "PG", "EG")
    # Lot types whose track-outs count as moves, and that WIP reports cover.
    move_types: tuple[str, ...] = ("PP", "PB", "PG")
    # Lot statuses of work in process, compared exactly.
    wip_statuses: tuple[str, ...] = ("Active", "Hold")
    # Bays whose lots are out of scope.
    excluded_bays: tuple[str, ...] = ("OFFLINE_BAY",)
    # Restriction rule owners that are honoured.
    rule_owners: tuple[str, ...] = ("ENG", "MFG", "QA", "PIE", "YE")
    # Equipment states in which a tool or chamber cannot take a lot, in display order.
    down_states: tuple[str, ...] = ("LOCAL", "PM", "DOWN")
    # The extract clock every age is measured against.
    now: datetime = datetime(2026, 4, 6, 21, 30, 0)
    # Refresh range for stored moves: (start, end], right-closed.
    move_range: tuple[datetime, datetime] = (
        datetime(2026, 3, 2, 22, 0, 0),
        datetime(2026, 4, 6, 22, 0, 0),
    )
    # Business-type sort order of lot types.
    type_order: tuple[str, ...] = ("PP", "PB", "PG", "EG", "EE", "HH")
    # Destination mapping to reporting lines: (line, destination) -> report line.
    dest_lines: tuple[tuple[str, str, str], ...] = (("A", "FABX2", "AX"), ("B", "FABY1", "BY"))
    # Fab area by the first letter of a tool group.
    area_letters: tuple[tuple[str, str], ...] = (
        ("E", "ETCH"), ("P", "PHOTO"), ("M", "METRO"), ("I", "IMP"), ("F", "IMP"),
        ("D", "DIFF"), ("W", "CLN"), ("T", "CVD"), ("S", "METAL"), ("C", "CMP"),
    )
    # Snapshots kept in the live store.
    live_keep: int = 2
    # Turn at or below which a lot counts as barely moved.
    low_turn_max: float = 0.5


DEFAULT_CONFIG = FabConfig()

# Shift names in business-day order; a business day starts at 22:00.
SHIFTS: tuple[str, ...] = ("GY", "DAY", "SW")
DAY_START_HOUR = 22
SHIFT_HOURS = 8

# Issue item types and the kind each one counts as.
ISSUE_KINDS: tuple[tuple[str, str], ...] = (
    ("HOLD LOT", "hold"), ("FUTUREHOLD", "hold"), ("EXCEPTION", "exception"), ("FTkinPvLot", "ftp"),
)

# Lot status order used when a lot has several current rows: worst first.
STATUS_RANK: tuple[tuple[str, int], ...] = (("HOLD", 4), ("BLOCKED", 3), ("WAIT", 2), ("RUN", 1))
REPORT_STATUSES: tuple[str, ...] = ("RUN", "WAIT", "HOLD", "BLOCKED")

UNCLASSIFIED = "UNCLASSIFIED"
UNKNOWN_TOOL = "UNKNOWN_TOOL"
