"""Distinct videos and channels at every level of a dashboard.

Distinct counts of parts can't be added, but most of the work can be done once. A mention is marked if it is its
video's first of all, and first of its year. Adding up all mentions, or only the marked ones, then counts each
video once: a video has one row per food and one channel. So one small table per year, food and channel gives all
levels, and no mention is copied for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dashboard_cube(dated: DataFrame) -> DataFrame:
    """Distinct videos and channels per year, food_name and channel_title_normalized, NULL where summed over."""
    def first_of(*keys: str):
        return (F.row_number().over(Window.partitionBy(*keys).orderBy("year", "food_name")) == 1).cast("long")

    marked = dated.select("year", "food_name", "channel_title_normalized", first_of("video_id").alias("of_all"),
                          first_of("video_id", "year").alias("of_year"))
    parts = marked.groupBy("year", "food_name", "channel_title_normalized").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("of_year").alias("of_year"), F.sum("of_all").alias("of_all"))
    year, food, channel = (F.col(name) for name in ("year", "food_name", "channel_title_normalized"))
    videos = (F.when(F.grouping("food_name") == 0, F.sum("mentions")).when(F.grouping("year") == 0, F.sum("of_year"))
              .otherwise(F.sum("of_all")))
    by_channel = parts.groupingSets([[year, food, channel], [food, channel], [year, channel], [channel]], year, food, channel).agg(
        videos.alias("videos"))
    # At most one row per channel is left of each year and food, so channels are counted by counting rows.
    both = by_channel.groupBy("year", "food_name").agg(F.sum("videos").alias("videos"), F.count(F.lit(1)).alias("channels"))
    columns = ("year", "food_name", "channel_title_normalized", "videos", "channels")
    return by_channel.withColumn("channels", F.lit(1).cast("long")).select(*columns).unionByName(
        both.withColumn("channel_title_normalized", F.lit(None).cast("string")).select(*columns))


# Reference SQL (DuckDB).  Relations: fact_mentions, calendar_days, dim_foods, dim_channels.

DASHBOARD_CUBE_SQL = """
SELECT c.year, d.food_name, h.channel_title_normalized, count(DISTINCT f.video_id) AS videos,
  count(DISTINCT h.channel_title_normalized) AS channels
FROM fact_mentions f JOIN calendar_days c USING (date_key) JOIN dim_foods d USING (food_key)
JOIN dim_channels h USING (channel_key)
GROUP BY CUBE (c.year, d.food_name, h.channel_title_normalized)
HAVING count(*) > 0
"""
