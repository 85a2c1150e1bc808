"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from mentionlens.plans import jobs
from mentionlens.plans.oracles import ORACLE_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, ORACLE_SQL[name])
