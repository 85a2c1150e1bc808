"""Silver layer: cleaned videos and one row per video and canonical food."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.dates import day_of_week_from_sunday
from mentionlens.functions.keys import first_per_key
from mentionlens.functions.text import normalize_name, trim_spaces
from mentionlens.vocabulary import Vocabulary

STAGE_COLUMNS = ("video_id", "title_clean", "description_clean", "channel_title_clean",
                 "published_at", "published_date", "year", "quarter", "month", "month_name",
                 "day_of_week", "url", "extracted_foods", "year_int", "loaded_at")


def stage_videos(raw_videos: DataFrame) -> DataFrame:
    """Drop rows without title or publish time, trim text, add calendar parts, split keywords.

    One ``select`` so ``year_int`` is the stored year even where it disagrees
    with the publish time.  Repeated rows stay.
    """
    ts = F.col("published_at")
    return (raw_videos.where(F.col("title").isNotNull() & ts.isNotNull())
            .select(
                "video_id",
                trim_spaces(F.col("title")).alias("title_clean"),
                trim_spaces(F.col("description")).alias("description_clean"),
                trim_spaces(F.col("channel_title")).alias("channel_title_clean"),
                ts.alias("published_at"),
                F.to_date(ts).alias("published_date"),
                F.year(ts).alias("year"),
                F.quarter(ts).alias("quarter"),
                F.month(ts).alias("month"),
                F.monthname(ts).alias("month_name"),
                day_of_week_from_sunday(ts).alias("day_of_week"),
                "url",
                F.split(F.col("mentioned_foods"), ",", -1).alias("extracted_foods"),
                F.col("year").alias("year_int"),
                "loaded_at",
            ))


def explode_terms(stage: DataFrame, array_col: str = "extracted_foods") -> DataFrame:
    """One row per non-NULL, non-blank array element, as ``term`` = lower(trim(element))."""
    keep = [c for c in ("video_id", "title_clean", "published_date", "year", "month") if c in stage.columns]
    exploded = stage.select(*keep, F.explode(array_col).alias("_element"))
    return (exploded.where(F.col("_element").isNotNull() & (trim_spaces(F.col("_element")) != ""))
            .withColumn("term", normalize_name(F.col("_element"))).drop("_element"))


def food_mentions(stage: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per (video_id, food_name) after synonym merging.

    Values come from the staged row with the latest published_date, then the
    smallest title_clean.
    """
    terms = explode_terms(stage).withColumn("food_name", vocab.canonical(F.col("term")))
    first = first_per_key(terms, ["video_id", "food_name"],
                          [F.col("published_date").desc(), F.col("title_clean").asc()])
    return first.select("video_id", "food_name", "title_clean", "published_date", "year", "month")


def current_video_rows(stage: DataFrame) -> DataFrame:
    """Each video's current staged row: latest loaded_at (NULL oldest), then latest
    published_at, then smallest title_clean, then smallest channel_title_clean."""
    order = [F.col("loaded_at").desc_nulls_last(), F.col("published_at").desc(),
             F.col("title_clean").asc(), F.col("channel_title_clean").asc_nulls_last()]
    return first_per_key(stage, ["video_id"], order)


# Reference SQL (DuckDB) over ``raw_videos`` and ``food_lexicon``.

STAGE_VIDEOS_SQL = """
SELECT video_id, trim(title, ' ') AS title_clean, trim(description, ' ') AS description_clean,
  trim(channel_title, ' ') AS channel_title_clean, published_at,
  CAST(published_at AS DATE) AS published_date,
  CAST(year(published_at) AS INTEGER) AS year, CAST(quarter(published_at) AS INTEGER) AS quarter,
  CAST(month(published_at) AS INTEGER) AS month, strftime(published_at, '%b') AS month_name,
  CAST(dayofweek(published_at) AS INTEGER) AS day_of_week, url,
  string_split(mentioned_foods, ',') AS extracted_foods, raw_videos.year AS year_int, loaded_at
FROM raw_videos
WHERE title IS NOT NULL AND published_at IS NOT NULL
"""

FOOD_MENTIONS_SQL = """
SELECT video_id, food_name, title_clean, published_date, year, month
FROM (
  SELECT t.*, coalesce(l.canonical_name, t.term) AS food_name
  FROM (
    SELECT video_id, title_clean, published_date, year, month, lower(trim(e, ' ')) AS term
    FROM (SELECT *, unnest(extracted_foods) AS e FROM stage_videos)
    WHERE e IS NOT NULL AND trim(e, ' ') <> ''
  ) t LEFT JOIN food_lexicon l ON l.keyword = t.term
)
QUALIFY row_number() OVER (PARTITION BY video_id, food_name ORDER BY published_date DESC, title_clean ASC) = 1
"""

CURRENT_VIDEOS_SQL = """
SELECT * FROM stage_videos
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY loaded_at DESC NULLS LAST, published_at DESC,
                           title_clean ASC, channel_title_clean ASC NULLS LAST) = 1
"""
