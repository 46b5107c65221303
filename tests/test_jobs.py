"""Jobs that no statement describes: what their rows must say on the small tables."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from wipflow.jobs import causes, stores
from wipflow.plans import status as S


def test_a_batch_is_ready_once(spark, small):
    got = {r.check: (r.ready, r.missing) for r in stores.batch_readiness(spark, small).collect()}
    assert got == {"new batch": (True, []), "already processed": (False, []), "forced": (True, []), "table missing": (False, ["track_outs"])}


def test_top_causes_are_the_largest_children(spark, small):
    top, tree = causes.top_causes(spark, small), causes.cause_tree(spark, small)
    assert 0 < top.count() <= tree.count()
    w = {(r["rank"]) for r in top.select("rank").distinct().collect()}
    assert min(w) == 1


def test_intermediates_go_when_the_process_ends(tmp_path):
    code = ("import sys; from wipflow.session import local_session, materialize\n"
            "s = local_session(2, 2); s.sparkContext.setCheckpointDir(sys.argv[1])\n"
            "d = materialize(s.range(5)); assert d.count() == 5; s.stop()")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code, str(tmp_path)], check=True, cwd=root, env=os.environ | {"PYTHONPATH": root})
    assert not list(tmp_path.rglob("*.parquet"))
