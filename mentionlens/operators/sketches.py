"""Reach of foods over any range of days, from small stored sketches of each day.

A sketch estimates how many distinct videos or channels it has seen, and sketches of several days can be merged, which
exact counts can't. Per food and day two sketches are kept, and two more for all foods together, so a range of days
reads some kilobytes a day and never the bronze table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
"""Log2 of a sketch's size; at 14 two estimates in three are within 0.8 % of the exact count."""


def daily_sketches(dated: DataFrame) -> DataFrame:
    """Per full_date and food_name (NULL for all foods together): sketches of its videos and channels."""
    day, food = F.col("full_date"), F.col("food_name")
    sketches = dated.groupingSets([[day, food], [day]], day, food).agg(
        F.hll_sketch_agg("video_id", F.lit(SKETCH_BITS)).alias("videos"),
        F.hll_sketch_agg("channel_title_normalized", F.lit(SKETCH_BITS)).alias("channels"))
    return sketches


def reach_between(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated videos and channels per food in each period, a row of ``period_start`` and ``period_end`` (inclusive).

    Periods may overlap. A food without a mention in a period has no row there.
    """
    inside = F.col("full_date").between(F.col("period_start"), F.col("period_end"))
    merged = sketches.join(F.broadcast(periods), inside).groupBy("period_end", "food_name").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).cast("double").alias(f"{name}_estimate") for name in ("videos", "channels")])
    return merged


def trailing_years(calendar: DataFrame) -> DataFrame:
    """The 365 days up to the last day of each month of a calendar."""
    ends = calendar.groupBy(F.trunc("full_date", "month").alias("month")).agg(F.max("full_date").alias("period_end"))
    return ends.select(F.date_sub("period_end", 364).alias("period_start"), "period_end")


# Reference SQL (DuckDB) for the exact counts.  Relations: fact_mentions, calendar_days, dim_foods.

ROLLING_REACH_SQL = """
WITH m AS (
  SELECT c.full_date, d.food_name, f.video_id, f.channel_key
  FROM fact_mentions f JOIN calendar_days c USING (date_key) JOIN dim_foods d USING (food_key)),
p AS (SELECT max(full_date) AS period_end FROM calendar_days GROUP BY year, month)
SELECT period_end, food_name, count(DISTINCT video_id) AS videos, count(DISTINCT channel_key) AS channels
FROM p JOIN m ON full_date BETWEEN period_end - 364 AND period_end
GROUP BY GROUPING SETS ((period_end, food_name), (period_end))
"""
