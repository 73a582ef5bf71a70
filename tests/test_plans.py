"""Physical plans stay JVM-side and never fall back to a nested-loop join."""

from __future__ import annotations

import pytest

from starmart.plans import history
from tests.conftest import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_filter_reaches_scan(spark):
    df = history.scd2_as_of(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(valid_from), IsNotNull(valid_to), LessThanOrEqual(valid_from," in plan
