"""Jobs without reference SQL, checked against exact recomputations and stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionlens.operators.ingest import extract_new_videos
from mentionlens.operators.quality import STAR_RULES
from mentionlens.plans import jobs
from mentionlens.plans.inputs import SourceTables
from mentionlens.streaming.ingest import ARRIVAL_ORDER
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_food_reach_estimates_within_five_percent(spark, folder):
    t = SourceTables(spark, data_dir(folder))
    exact = {r.food_name: r.n for r in t.mentions.groupBy("food_name").agg(F.count_distinct("video_id").alias("n")).collect()}
    est = {r.food_name: r.videos_estimate for r in jobs.approx_food_reach(spark, data_dir(folder)).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_channels(spark, folder):
    t = SourceTables(spark, data_dir(folder))
    named = t.stage.where(F.col("channel_title_clean").isNotNull()).select(
        F.lower(F.trim("channel_title_clean")).alias("c"))
    total = named.count()
    share = {r.c: r.n / total for r in named.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.channel_title_normalized: r.share_estimate for r in jobs.approx_top_channels(spark, data_dir(folder)).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[c] >= 0.005 and abs(got[c] - share[c]) <= 0.1 * share[c] for c in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_lag_quantiles_within_bounds(spark, folder):
    raw = SourceTables(spark, data_dir(folder)).raw_videos
    rows = (raw.where(F.col("published_at").isNotNull() & F.col("loaded_at").isNotNull())
            .select(F.year("published_at").alias("year"),
                    ((F.unix_micros(F.col("loaded_at").cast("timestamp")) -
                      F.unix_micros(F.col("published_at").cast("timestamp"))) / 3.6e9).alias("lag")).collect())
    by_year: dict[int, list[float]] = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r.lag)

    def exact(values, q):
        values = sorted(values)
        import math
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in jobs.approx_load_lag_quantiles(spark, data_dir(folder)).collect():
        values = by_year[r.year]
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = exact(values, q)
            lo, hi = exact(values, max(q - 0.01, 0.0)), exact(values, min(q + 0.01, 1.0))
            assert abs(est - want) <= 0.05 * abs(want) or lo <= est <= hi


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_channels_per_year_within_five_percent(spark, folder):
    t = SourceTables(spark, data_dir(folder))
    exact = {r.year: r.n for r in t.stage.where(F.col("channel_title_clean").isNotNull())
             .groupBy(F.year("published_at").alias("year"))
             .agg(F.count_distinct(F.lower(F.trim("channel_title_clean"))).alias("n")).collect()}
    got = {r.year: r.channels_estimate for r in jobs.approx_distinct_channels_by_year(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact) and all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_quality_report_runs_all_rules(spark):
    report = jobs.quality_report(spark, data_dir("sf0.01")).collect()
    assert len(report) == len(STAR_RULES) == 58
    status = {(r.table_name, r.column_name, r.rule): r.status for r in report}
    assert status[("raw_videos", "published_at", "not_null")] == "fail"
    assert all(s == "pass" for (table, _, _), s in status.items()
               if table in ("dim_foods", "dim_channels", "fact_mentions", "food_mart", "calendar_days"))


def test_daily_refresh_job_summary(spark):
    folder = data_dir("sf0.01")
    summary = jobs.daily_refresh(spark, folder).collect()[0]
    assert summary.videos_loaded == jobs.load_bronze(spark, folder).count()
    assert summary.videos_extracted == jobs.extract_new_videos(spark, folder).count()
    raw_rows = SourceTables(spark, folder).raw_videos.count()
    assert summary.total_videos == raw_rows + summary.videos_loaded
    assert len(summary.top_foods.split(", ")) == 5


@pytest.mark.parametrize("folder", FOLDERS)
def test_streamed_ingest_equals_history_load_in_arrival_order(spark, folder):
    t = SourceTables(spark, data_dir(folder))
    added = jobs.stream_ingest_responses(spark, data_dir(folder))
    want = (extract_new_videos(t.search_responses, t.vocabulary, None, order=ARRIVAL_ORDER)
            .join(t.raw_videos.select("video_id"), "video_id", "left_anti")
            .join(t.processed_videos.select("video_id"), "video_id", "left_anti"))
    cols = [c for c in want.columns]
    assert sorted(added.select(*cols).collect()) == sorted(want.collect())
    assert added.where(F.col("loaded_at").isNull()).count() == 0
