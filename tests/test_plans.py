"""Plan checks over every batch job: JVM-only expressions, no all-pairs
joins, and no single-task window over a table that grows with the data."""

import os
import re

import pytest

from reelrank import cli

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Unpartitioned windows run in one task; allowed only over inputs with a
# proven small bound: per-partition offsets and top-k rows (k <= 10).
BOUNDED_WINDOW_INPUTS = ("_rr_part", "limit", "TakeOrderedAndProject")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_plan_shape(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(cli.JOBS[name](spark, folder))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in plan, f"{name}: {node}"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        m = re.search(r"\bWindow \[.*?\], \[(.*?)\], \[", line)
        if m and not m.group(1).strip():
            below = "\n".join(lines[i:i + 12])
            assert any(b in below for b in BOUNDED_WINDOW_INPUTS), f"{name}: {line.strip()}"
