"""Web sites that videos link to, and the foods they speak of: where advice on food is advertising too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import normalize_name


def linked_sites(stage: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per site and food with a video that links to the one and mentions the other.

    A site is what follows ``http://`` or ``https://`` up to the first character that no host name has, in lower case
    and without dots at its end. ``videos`` counts those videos, ``channels`` the channels of their linking rows, and
    ``food_share`` is the part of all videos with the food. Repeated links and rows count once.

    A video is counted at the first of its channels, so that counts simply add up: no ids are shuffled to tell them apart,
    and a site that most videos link to costs one row per task.
    """
    hosts = F.regexp_extract_all("description_clean", F.lit(r"(?i)https?://(?=([a-z0-9.-]+))"), F.lit(1))
    sites = F.array_distinct(F.transform(hosts, lambda host: F.rtrim(F.lower(host), F.lit("."))))
    links = stage.where(F.col("video_id").isNotNull()).select(
        "video_id", normalize_name(F.col("channel_title_clean")).alias("channel"), F.explode(sites).alias("site"))
    linked = links.where(F.col("site") != "").groupBy("video_id", "site").agg(F.collect_set("channel").alias("channels"))
    each = linked.select("video_id", "site", F.posexplode_outer("channels").alias("place", "channel"))
    first = F.when(F.coalesce("place", F.lit(0)) == 0, 1)
    by_channel = each.join(mentions.select("video_id", "food_name"), "video_id").groupBy("site", "food_name", "channel").agg(
        F.count(first).alias("videos"))
    counted = by_channel.groupBy("site", "food_name").agg(F.sum("videos").alias("videos"), F.count("channel").alias("channels"))
    reach = mentions.where(F.col("video_id").isNotNull()).groupBy("food_name").agg(F.count("*").alias("all_videos"))
    return counted.join(reach, "food_name").select(
        "site", "food_name", "videos", "channels", (F.col("videos") / F.col("all_videos")).alias("food_share"))


# Reference SQL (DuckDB) over ``stage_videos`` and ``food_mentions``.

LINKED_SITES_SQL = """
WITH l AS (
  SELECT DISTINCT video_id, lower(trim(channel_title_clean, ' ')) AS channel,
    lower(rtrim(regexp_extract(unnest(regexp_split_to_array(description_clean, '[hH][tT][tT][pP][sS]?://')[2:]), '^[A-Za-z0-9.-]*'), '.')) AS site
  FROM stage_videos)
SELECT site, food_name, count(DISTINCT video_id) AS videos, count(DISTINCT channel) AS channels,
  count(DISTINCT video_id) / any_value(n) AS food_share
FROM l JOIN food_mentions USING (video_id) JOIN (SELECT food_name, count(DISTINCT video_id) AS n FROM food_mentions GROUP BY 1) USING (food_name)
WHERE site <> '' GROUP BY site, food_name
"""
