"""Approximate aggregates for dashboards over very large bronze tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), so only fixed
size sketches are shuffled instead of every (group, id) pair an exact
distinct count needs.  Quantiles use Greenwald-Khanna (``percentile_approx``)
instead of a sort.  Heavy hitters need no sketch in Spark: a grouped count
with map-side partial aggregation already shuffles one row per channel and
partition, so shares are computed exactly at the cost of a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.dates import hours_between
from mentionlens.functions.text import normalize_name
from mentionlens.operators.staging import explode_terms
from mentionlens.vocabulary import Vocabulary

DISTINCT_RSD = 0.01           # HLL++ relative standard deviation; 5x below the 5% error budget
QUANTILE_ACCURACY = 10_000    # rank error 1/10000, far inside a 0.01 quantile band


def approx_food_reach(stage: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Videos per food, from keyword lists as staged: the sketch ignores repeats, so none are removed first."""
    named = explode_terms(stage).select("video_id", vocab.canonical(F.col("term")).alias("food_name"))
    return named.groupBy("food_name").agg(
        F.approx_count_distinct("video_id", DISTINCT_RSD).cast("double").alias("videos_estimate"))


def approx_top_channels(stage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least ``min_share`` of staged rows with a channel."""
    named = (stage.where(F.col("channel_title_clean").isNotNull())
             .select(normalize_name(F.col("channel_title_clean")).alias("channel_title_normalized")))
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("channel_title_normalized").agg(F.count(F.lit(1)).alias("_rows"))
    share = (F.col("_rows") / total).cast("double")
    return counts.where(share >= min_share).select("channel_title_normalized", share.alias("share_estimate"))


def approx_load_lag_quantiles(raw_videos: DataFrame) -> DataFrame:
    timed = (raw_videos.where(F.col("published_at").isNotNull() & F.col("loaded_at").isNotNull())
             .select(F.year("published_at").alias("year"),
                     hours_between(F.col("published_at"), F.col("loaded_at")).alias("lag_hours")))
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return timed.groupBy("year").agg(q.alias("_q")).select(
        "year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_channels_by_year(stage: DataFrame) -> DataFrame:
    named = (stage.select(F.year("published_at").alias("year"),
                          normalize_name(F.col("channel_title_clean")).alias("channel"))
             .where(F.col("channel").isNotNull()))
    return named.groupBy("year").agg(
        F.approx_count_distinct("channel", DISTINCT_RSD).cast("double").alias("channels_estimate"))
