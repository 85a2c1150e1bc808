"""Ingest: keyword tagging, the incremental cursor and bronze candidates.

The flow for one run is: landed pages -> hits -> keyword tags -> published
time at or after the cursor -> first hit per video -> shaped bronze row.
Selecting the first hit per video is a ``row_number`` over a shuffle by
video id; a video that appears in many pages is reduced map-side first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.dates import iso_utc_text, parse_published_text
from mentionlens.functions.keys import first_per_key
from mentionlens.functions.text import search_text, with_keyword_hits
from mentionlens.sources.search_pages import page_hits, parse_search_results
from mentionlens.sources.tables import insert_if_absent
from mentionlens.vocabulary import Vocabulary

BRONZE_COLUMNS = ("video_id", "title", "description", "channel_title", "published_at", "url",
                  "mentioned_foods", "year")
TITLE_LIMIT, DESCRIPTION_LIMIT, CHANNEL_LIMIT = 500, 5000, 200
# Prefix of the watch link stored in every bronze row.
WATCH_URL_PREFIX = "https://youtube.com/watch?v="
HIT_ORDER = ("query_pos", "requested_at", "response_id", "item_pos")


def tag_hits(hits: DataFrame, vocab: Vocabulary, whole_word: bool = False) -> DataFrame:
    """Keep hits whose title or description contains a keyword; add ``keywords`` (array, match order)."""
    text = search_text(F.col("title"), F.col("description"))
    tagged = with_keyword_hits(hits, text, "keywords", vocab.keywords, whole_word)
    return tagged.where(F.size("keywords") > 0)


def match_keywords(pages: DataFrame, vocab: Vocabulary, whole_word: bool = False) -> DataFrame:
    """One row per parsed hit with at least one keyword.

    Columns: response_id, item_pos, video_id, mentioned_foods (keywords joined
    by ',' in match order), n_keywords.
    """
    tagged = tag_hits(parse_search_results(pages), vocab, whole_word)
    return tagged.select("response_id", "item_pos", "video_id",
                         F.array_join("keywords", ",").alias("mentioned_foods"),
                         F.size("keywords").cast("int").alias("n_keywords"))


def high_watermark(raw_videos: DataFrame, run_ts: str | datetime, lookback_days: int = 7) -> DataFrame:
    """One row: the latest published_at in bronze, else run_ts minus the lookback."""
    fallback = F.lit(run_ts).cast("timestamp_ntz") - F.make_dt_interval(F.lit(lookback_days))
    wm = raw_videos.agg(F.coalesce(F.max("published_at"), fallback).alias("watermark"))
    return wm.select("watermark", iso_utc_text(F.col("watermark")).alias("published_after"))


def with_published_time(hits: DataFrame) -> DataFrame:
    """Add ``published_at`` parsed from published_text and drop hits where it is unreadable."""
    return (hits.withColumn("published_at", parse_published_text(F.col("published_text")))
            .where(F.col("published_at").isNotNull()))


def shape_bronze_rows(first_hits: DataFrame, *kept: str) -> DataFrame:
    """Bronze shape of chosen hits: texts cut after matching, watch URL, year from the text; ``kept`` columns follow as they are."""
    return first_hits.select(
        "video_id",
        F.substring("title", 1, TITLE_LIMIT).alias("title"),
        F.substring("description", 1, DESCRIPTION_LIMIT).alias("description"),
        F.substring("channel_title", 1, CHANNEL_LIMIT).alias("channel_title"),
        "published_at",
        F.concat(F.lit(WATCH_URL_PREFIX), F.col("video_id")).alias("url"),
        F.array_join("keywords", ",").alias("mentioned_foods"),
        F.substring("published_text", 1, 4).try_cast("int").alias("year"),
        *kept,
    )


def extract_new_videos(pages: DataFrame, vocab: Vocabulary, watermark: Column | None = None,
                       order: tuple[str, ...] = HIT_ORDER) -> DataFrame:
    """One shaped bronze candidate per tagged video published at or after ``watermark``.

    ``watermark=None`` takes every readable hit (the history load).  Copies of
    a page are harmless here: they tie exactly and yield the same row.
    """
    hits = with_published_time(tag_hits(page_hits(pages), vocab))
    if watermark is not None:
        hits = hits.where(F.col("published_at") >= watermark)
    first = first_per_key(hits, ["video_id"], [F.col(c).asc() for c in order])
    return shape_bronze_rows(first)


def watermark_value(raw_videos: DataFrame, run_ts: str | datetime) -> Column:
    """The cursor as a scalar-subquery Column, evaluated once by Spark."""
    return high_watermark(raw_videos, run_ts).select("watermark").scalar()


def skip_known(batch: DataFrame, *known: DataFrame, key: str = "video_id") -> DataFrame:
    """Drop rows whose key occurs in any of ``known`` (exact comparison, NULL keys never match)."""
    for table in known:
        batch = insert_if_absent(table, batch, key)
    return batch


def missed_by_watermark(pages: DataFrame, raw_videos: DataFrame, ledger: DataFrame,
                        vocab: Vocabulary, run_ts: str | datetime) -> DataFrame:
    """Tagged videos published before the cursor that neither bronze nor the ledger holds.

    One row per video: published_at of its first such hit and the number of such hits.
    """
    hits = with_published_time(tag_hits(parse_search_results(pages), vocab))
    older = hits.where(F.col("published_at") < watermark_value(raw_videos, run_ts))
    unknown = skip_known(older, raw_videos, ledger)
    return unknown.groupBy("video_id").agg(
        F.min_by("published_at", F.struct(*HIT_ORDER)).alias("published_at"),
        F.count(F.lit(1)).alias("n_hits"),
    )


def search_phrase_yield(pages: DataFrame, raw_videos: DataFrame, ledger: DataFrame,
                        vocab: Vocabulary) -> DataFrame:
    """Per search position: pages, usable pages, hits, tagged hits, tagged and new videos."""
    from mentionlens.sources.search_pages import classify_pages

    page_stats = (classify_pages(pages.select("response_id", "query_pos", "search_phrase",
                                              "requested_at", "http_status", "body"))
                  .groupBy("query_pos").agg(
                      F.min("search_phrase").alias("search_phrase"),
                      F.count_distinct("response_id").alias("pages"),
                      F.count_distinct(F.when(F.col("reason").isNull(), F.col("response_id"))).alias("usable_pages")))
    known = (raw_videos.select("video_id").unionByName(ledger.select("video_id"))
             .where(F.col("video_id").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    text = search_text(F.col("title"), F.col("description"))
    hits = (with_keyword_hits(parse_search_results(pages), text, "_keywords", vocab.keywords)
            .withColumn("_tagged", F.size("_keywords") > 0)
            .join(known, "video_id", "left"))
    tagged_video = F.when(F.col("_tagged"), F.col("video_id"))
    hit_stats = hits.groupBy("query_pos").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_tagged")).alias("tagged_hits"),
        F.count_distinct(tagged_video).alias("tagged_videos"),
        F.count_distinct(F.when(F.col("_known").isNull(), tagged_video)).alias("new_videos"),
    )
    joined = page_stats.join(hit_stats, "query_pos", "left")
    return joined.select(
        "query_pos", "search_phrase", "pages", "usable_pages",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("hits", "tagged_hits", "tagged_videos", "new_videos")])


# Reference SQL (DuckDB).  Relations: search_hits (parsed pages), raw_videos,
# processed_videos, food_lexicon; the run time is 2026-08-02 02:00:00.

SEARCH_KEYWORDS_SQL = """
SELECT list(keyword ORDER BY match_order) AS keywords FROM food_lexicon WHERE match_order IS NOT NULL
"""

TAGGED_HITS_SQL = """
SELECT h.*, array_to_string(found, ',') AS mentioned_foods, CAST(len(found) AS INTEGER) AS n_keywords,
  try_strptime(replace(substr(published_text, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS published_at
FROM (
  SELECT h.*, list_filter(k.keywords,
           lambda kw: contains(lower(coalesce(h.title, '')) || ' ' || lower(h.description), kw)) AS found
  FROM search_hits h, search_keywords k
) h
WHERE len(found) > 0
"""

WHOLE_WORD_HITS_SQL = """
SELECT response_id, item_pos, video_id, array_to_string(found, ',') AS mentioned_foods,
  CAST(len(found) AS INTEGER) AS n_keywords
FROM (
  SELECT h.*, list_filter(k.keywords, lambda kw: regexp_matches(
           lower(coalesce(h.title, '')) || ' ' || lower(h.description),
           '(^|[^\\p{L}\\p{Nd}])' || kw || '([^\\p{L}\\p{Nd}]|$)')) AS found
  FROM search_hits h, search_keywords k
) h
WHERE len(found) > 0
"""

MATCH_KEYWORDS_SQL = """
SELECT response_id, item_pos, video_id, mentioned_foods, n_keywords FROM tagged_hits
"""

HIGH_WATERMARK_SQL = """
SELECT watermark, strftime(watermark, '%Y-%m-%dT%H:%M:%SZ') AS published_after
FROM (SELECT coalesce(max(published_at), TIMESTAMP '2026-08-02 02:00:00' - INTERVAL 7 DAY) AS watermark
      FROM raw_videos)
"""

BRONZE_CANDIDATE_SQL = """
SELECT video_id, substr(title, 1, 500) AS title, substr(description, 1, 5000) AS description,
  substr(channel_title, 1, 200) AS channel_title, published_at,
  'https://youtube.com/watch?v=' || video_id AS url, mentioned_foods,
  TRY_CAST(substr(published_text, 1, 4) AS INTEGER) AS year
FROM tagged_hits
WHERE published_at IS NOT NULL {since}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY query_pos, requested_at, response_id, item_pos) = 1
"""

EXTRACT_NEW_VIDEOS_SQL = BRONZE_CANDIDATE_SQL.format(
    since="AND published_at >= (SELECT watermark FROM high_watermark)")
EXTRACT_ALL_VIDEOS_SQL = BRONZE_CANDIDATE_SQL.format(since="")

MISSED_BY_WATERMARK_SQL = """
SELECT video_id, arg_min(published_at, (query_pos, requested_at, response_id, item_pos)) AS published_at,
  count(*) AS n_hits
FROM tagged_hits
WHERE published_at IS NOT NULL AND published_at < (SELECT watermark FROM high_watermark)
  AND video_id NOT IN (SELECT video_id FROM raw_videos WHERE video_id IS NOT NULL)
  AND video_id NOT IN (SELECT video_id FROM processed_videos WHERE video_id IS NOT NULL)
GROUP BY video_id
"""

SEARCH_PHRASE_YIELD_SQL = """
WITH p AS (
  SELECT query_pos, min(search_phrase) AS search_phrase, count(DISTINCT response_id) AS pages
  FROM search_responses GROUP BY query_pos),
u AS (SELECT query_pos, count(DISTINCT response_id) AS usable_pages FROM page_reasons
      WHERE reason IS NULL GROUP BY query_pos),
h AS (SELECT query_pos, count(*) AS hits FROM search_hits GROUP BY query_pos),
t AS (SELECT query_pos, count(*) AS tagged_hits, count(DISTINCT video_id) AS tagged_videos,
        count(DISTINCT video_id) FILTER (WHERE video_id NOT IN (SELECT video_id FROM raw_videos WHERE video_id IS NOT NULL)
                                           AND video_id NOT IN (SELECT video_id FROM processed_videos WHERE video_id IS NOT NULL))
          AS new_videos
      FROM tagged_hits GROUP BY query_pos)
SELECT p.query_pos, p.search_phrase, p.pages, coalesce(u.usable_pages, 0) AS usable_pages,
  coalesce(h.hits, 0) AS hits, coalesce(t.tagged_hits, 0) AS tagged_hits,
  coalesce(t.tagged_videos, 0) AS tagged_videos, coalesce(t.new_videos, 0) AS new_videos
FROM p LEFT JOIN u USING (query_pos) LEFT JOIN h USING (query_pos) LEFT JOIN t USING (query_pos)
"""
