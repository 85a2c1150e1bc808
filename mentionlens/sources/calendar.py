"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.functions.dates import date_key, day_of_week_from_sunday


def date_dimension(spark: SparkSession, start: str = "2020-01-01", end: str = "2026-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed YYYYMMDD.

    The row count is the number of days in the range, so it is safe to
    broadcast; 2020-2026 gives 2,557 rows.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day_of_month"),
        day_of_week_from_sunday(F.col("full_date")).alias("day_of_week"),
        day_of_week_from_sunday(F.col("full_date")).isin(0, 6).alias("is_weekend"),
    )


def calendar_years(calendar: DataFrame) -> DataFrame:
    """Distinct years of a calendar table (at most a few hundred rows)."""
    return calendar.select(F.year("full_date").alias("year")).distinct()
