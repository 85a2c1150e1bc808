"""Versioned history of the channel dimension: what each channel looked like after every load day.

A video counts on the first day it was loaded, so the number of distinct videos is a running sum over days. What is
carried along the days is one row per channel and load day, however many videos a channel has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.operators.dimensions import channel_rows

STATE = ("channel_title", "first_video_date", "total_videos")


def channel_history(stage: DataFrame) -> DataFrame:
    """One row per channel and version of its title, first date and number of videos.

    Rows without ``loaded_at`` come before every day, and their version has no ``valid_from``. A load day that changes
    nothing starts no version; the last version is current.
    """
    key = "channel_title_normalized"
    rows = channel_rows(stage).select(key, "channel_title_clean", "published_date", "video_id",
                                      F.struct(F.to_date("loaded_at").alias("day")).alias("load"))  # NULL days sort first
    seen = rows.groupBy(key, "load").agg(F.min("channel_title_clean").alias("title"), F.min("published_date").alias("first"))
    new = (rows.where(F.col("video_id").isNotNull()).groupBy(key, "video_id").agg(F.min("load").alias("load"))
           .groupBy(key, "load").agg(F.count(F.lit(1)).alias("new")))
    days = seen.unionByName(new, allowMissingColumns=True).groupBy(key, "load").agg(
        F.min("title").alias("title"), F.min("first").alias("first"), F.coalesce(F.max("new"), F.lit(0)).alias("new"))
    in_order = Window.partitionBy(key).orderBy("load")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = days.select(key, "load", F.min("title").over(so_far).alias("channel_title"),
                         F.min("first").over(so_far).alias("first_video_date"), F.sum("new").over(so_far).alias("total_videos"))
    before = F.lag(F.struct(*STATE)).over(in_order)
    changed = states.withColumn("same", F.coalesce(before == F.struct(*STATE), F.lit(False))).where("not same")
    following = F.lead("load").over(in_order)
    return changed.select(key, F.row_number().over(in_order).alias("version"), *STATE, F.col("load.day").alias("valid_from"),
                          following["day"].alias("valid_to"), following.isNull().alias("is_current"))


# Reference SQL (DuckDB) over ``stage_videos``: every state computed anew from all rows up to its day.

CHANNEL_HISTORY_SQL = """
WITH r AS (
  SELECT lower(trim(channel_title_clean, ' ')) AS k, channel_title_clean, published_date, video_id,
    coalesce(CAST(loaded_at AS DATE), DATE '0001-01-01') AS day
  FROM stage_videos WHERE channel_title_clean IS NOT NULL),
s AS (
  SELECT d.k, d.day, min(r.channel_title_clean) AS t, min(r.published_date) AS f, count(DISTINCT r.video_id) AS n
  FROM (SELECT DISTINCT k, day FROM r) d JOIN r ON r.k = d.k AND r.day <= d.day GROUP BY d.k, d.day),
c AS (
  SELECT * FROM s QUALIFY lag((t, f, n)) OVER (PARTITION BY k ORDER BY day) IS DISTINCT FROM (t, f, n))
SELECT k AS channel_title_normalized, CAST(row_number() OVER w AS INTEGER) AS version, t AS channel_title,
  f AS first_video_date, n AS total_videos, nullif(day, DATE '0001-01-01') AS valid_from,
  lead(day) OVER w AS valid_to, lead(day) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY k ORDER BY day)
"""
