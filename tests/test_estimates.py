"""Reach estimated from daily sketches stays close to the exact counts."""

from __future__ import annotations

import pytest

from mentionlens.operators.sketches import ROLLING_REACH_SQL
from mentionlens.plans import jobs
from mentionlens.plans.oracles import with_views
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_reach_is_within_five_percent(spark, folder):
    exact = {(end, food): counts for end, food, *counts in duckdb_rows(data_dir(folder), with_views(ROLLING_REACH_SQL))[1]}
    rows = jobs.rolling_reach(spark, data_dir(folder)).collect()
    assert len(rows) == len(exact) > 0
    for row in rows:
        assert [row.videos_estimate, row.channels_estimate] == pytest.approx(exact[row.period_end, row.food_name], rel=0.05)
