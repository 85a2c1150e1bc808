"""Declared schemas match the tables the jobs produce and the given source files."""

from __future__ import annotations

import pytest

from mentionlens.plans import jobs
from mentionlens.schemas import OUTPUT_SCHEMAS, SOURCE_SCHEMAS
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(SOURCE_SCHEMAS))
def test_source_files_have_the_declared_types(spark, name):
    on_disk = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
    assert on_disk.simpleString() == SOURCE_SCHEMAS[name].simpleString()


@pytest.mark.parametrize("table,job", [("stage_videos", jobs.stage_videos), ("food_mentions", jobs.food_mentions),
                                       ("dim_foods", jobs.build_dim_foods), ("dim_channels", jobs.build_dim_channels),
                                       ("fact_mentions", jobs.build_fact_mentions), ("food_mart", jobs.build_food_mart)])
def test_outputs_have_the_declared_types(spark, table, job):
    got = job(spark, data_dir("sf0.001")).schema
    assert got.simpleString() == OUTPUT_SCHEMAS[table].simpleString()
