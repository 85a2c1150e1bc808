"""The mention fact: one keyed row per video and food.

Join plan: mentions and current video rows are both video-sized and meet in
a shuffle join on video_id.  Foods and channels carry no hint: adaptive
execution broadcasts them when their measured bytes are small, and else splits
the partitions of a food or channel that holds a large share of all mentions.
The calendar is a fixed-size table and is always broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import normalize_name
from mentionlens.operators.staging import current_video_rows
from mentionlens.sources.tables import insert_if_absent

FACT_COLUMNS = ("mention_key", "video_id", "date_key", "food_key", "channel_key", "video_title",
                "published_at", "mention_count", "created_at")


def new_video_mentions(mentions: DataFrame, existing_fact: DataFrame | None) -> DataFrame:
    """Mentions of videos with no fact row yet (by video, not by mention)."""
    if existing_fact is None:
        return mentions
    return insert_if_absent(existing_fact, mentions, "video_id")


def build_fact_mentions(mentions: DataFrame, stage: DataFrame, foods: DataFrame, channels: DataFrame,
                        calendar: DataFrame, run_ts: str | datetime,
                        existing: DataFrame | None = None) -> DataFrame:
    """Resolve mentions against foods, the video's current row, channels and the calendar.

    A mention without a match in any of them is dropped.  With ``existing``
    only videos absent from the stored fact are loaded.
    """
    todo = new_video_mentions(mentions, existing).select("video_id", "food_name", "published_date")
    current = current_video_rows(stage).select(
        "video_id", F.col("title_clean").alias("video_title"), "published_at",
        normalize_name(F.col("channel_title_clean")).alias("channel_title_normalized"))
    food_keys = foods.where(F.col("food_key").isNotNull()).select(
        F.col("food_name_normalized").alias("food_name"), "food_key")
    channel_keys = channels.select("channel_title_normalized", "channel_key")
    days = F.broadcast(calendar.select(F.col("full_date").alias("published_date"), "date_key"))
    resolved = (todo.join(current, "video_id")
                .join(channel_keys, "channel_title_normalized")
                .join(food_keys, "food_name")
                .join(days, "published_date"))
    return resolved.select(
        F.concat(F.col("video_id"), F.lit("_"), F.col("food_key").cast("string")).alias("mention_key"),
        "video_id", "date_key", "food_key", "channel_key", "video_title", "published_at",
        F.lit(1).cast("int").alias("mention_count"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_at"),
    )


def dated_mentions(mentions: DataFrame, stage: DataFrame, calendar: DataFrame) -> DataFrame:
    """What the fact holds, by name instead of by key: one row per video and food.

    Columns: video_id, food_name, channel_title_normalized (of the video's current row), full_date and year.
    Reports that store nothing read this; they need no surrogate keys and no dimensions.
    """
    channels = current_video_rows(stage).where(F.col("channel_title_clean").isNotNull()).select(
        "video_id", normalize_name(F.col("channel_title_clean")).alias("channel_title_normalized"))
    days = F.broadcast(calendar.select("full_date", F.year("full_date").alias("year")))
    named = mentions.where(F.col("food_name") == normalize_name(F.col("food_name"))).select(
        "video_id", "food_name", F.col("published_date").alias("full_date"))
    return named.join(channels, "video_id").join(days, "full_date").select(
        "video_id", "food_name", "channel_title_normalized", "full_date", "year")


def fact_time_slice(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Fact rows with start <= published_at < end (a literal range, pushed to the Parquet scan)."""
    ts = F.col("published_at")
    return fact.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


# Reference SQL (DuckDB).  Relations: food_mentions, current_videos, dim_foods,
# dim_channels, calendar_days; the run time is 2026-08-02 02:00:00.

FACT_MENTIONS_SQL = """
SELECT m.video_id || '_' || CAST(f.food_key AS VARCHAR) AS mention_key, m.video_id, c.date_key, f.food_key,
  ch.channel_key, v.title_clean AS video_title, v.published_at, CAST(1 AS INTEGER) AS mention_count,
  TIMESTAMP '2026-08-02 02:00:00' AS created_at
FROM food_mentions m
JOIN dim_foods f ON f.food_name_normalized = m.food_name AND f.food_key IS NOT NULL
JOIN current_videos v ON v.video_id = m.video_id
JOIN dim_channels ch ON ch.channel_title_normalized = lower(trim(v.channel_title_clean, ' '))
JOIN calendar_days c ON c.full_date = m.published_date
"""

FACT_TIME_SLICE_SQL = """
SELECT * FROM fact_mentions
WHERE published_at >= TIMESTAMP '2024-01-01 00:00:00' AND published_at < TIMESTAMP '2024-07-01 00:00:00'
"""
