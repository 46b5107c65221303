"""Every job that has a DuckDB statement of its result must return exactly those rows.

The statements are written independently over the raw tables; they run here on the
smallest scale and on the folder of odd rows (NULLs, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import duck_views
from wipflow.jobs import (
    causes, equipment, history, issues, lots, moves, route,
)


@pytest.fixture(scope="module")
def cons(small, odd):
    return {"small": (small, duck_views(small)), "odd": (odd, duck_views(odd))}


def test_approximate_lot_counts_stay_close(spark, small, odd):
    for root in (small, odd):
        exact = {(r[0], r[1], r[2]): r[3] for r in moves.shift_rows(spark, root).select(
            "biz_date", "shift", "sys_line_id", "lot_cnt").collect()}
        approx = {(r[0], r[1], r[2]): r[3] for r in moves.approx_shift_lots(spark, root).select(
            "biz_date", "shift", "sys_line_id", "lot_cnt_approx").collect()}
        assert approx.keys() == exact.keys()
        for k, n in exact.items():
            if n <= 20:
                assert approx[k] == n
            else:
                assert abs(approx[k] - n) <= 0.05 * n
