"""Physical plan checks: JVM-only hot paths, no nested-loop or null-aware anti joins, pushed filters."""

from __future__ import annotations

import tempfile

import pytest

from mentionlens.operators.facts import fact_time_slice
from mentionlens.plans.inputs import SourceTables
from mentionlens.plans.star import FACT, build_star
from mentionlens.sources.tables import TableStore
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark):
    t = SourceTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    return t, store, build_star(t.raw_videos, t.usda_foods, t.calendar_days, t.vocabulary, "2026-08-02 02:00:00", store)


def test_hot_paths_stay_in_the_jvm(spark, star):
    t, _, s = star
    for df in (t.mentions, s.fact, s.mart, t.stage):
        plan = _plan(df)
        assert "EvalPython" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan


def test_fact_build_joins_dimensions_by_broadcast(spark, star):
    from mentionlens.operators.facts import build_fact_mentions
    t, _, s = star
    plan = _plan(build_fact_mentions(s.mentions, s.stage, s.foods, s.channels, t.calendar_days, "2026-08-02 02:00:00"))
    assert plan.count("BroadcastHashJoin") >= 3


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_slice_pushes_the_range_into_the_scan(spark, star):
    _, store, _ = star
    plan = _formatted(fact_time_slice(store.read(FACT), "2024-01-01 00:00:00", "2024-07-01 00:00:00"))
    assert "GreaterThanOrEqual(published_at" in plan and "LessThan(published_at" in plan


def test_scans_read_only_needed_columns(spark, star):
    t, _, _ = star
    plan = _plan(t.mentions)
    assert "description" not in plan.split("ReadSchema:")[1].split("\n")[0]
