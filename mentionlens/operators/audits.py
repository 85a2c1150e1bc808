"""Audits and repairs of the bronze table and its ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.keys import first_per_key
from mentionlens.functions.text import search_text, trim_spaces


def ledger_reconciliation(raw_videos: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids in exactly one of bronze and the ledger, with side bronze_only / ledger_only.

    One tagged union and one grouped aggregation: repeats collapse map-side.
    """
    tagged = (raw_videos.select("video_id", F.lit(1).alias("_in_raw"), F.lit(0).alias("_in_ledger"))
              .unionByName(ledger.select("video_id", F.lit(0).alias("_in_raw"), F.lit(1).alias("_in_ledger")))
              .where(F.col("video_id").isNotNull()))
    seen = tagged.groupBy("video_id").agg(F.max("_in_raw").alias("r"), F.max("_in_ledger").alias("l"))
    return (seen.where(F.col("r") != F.col("l"))
            .select("video_id", F.when(F.col("r") == 1, F.lit("bronze_only")).otherwise(F.lit("ledger_only"))
                    .alias("side")))


def keyword_provenance_audit(raw_videos: DataFrame) -> DataFrame:
    """(video_id, keyword) pairs listed by some bronze row that no row's text contains.

    Identical (video, text) pairs are collapsed before the join so repeated
    loads of a video do not multiply the substring tests.
    """
    rows = raw_videos.where(F.col("video_id").isNotNull() & F.col("mentioned_foods").isNotNull())
    listed = F.filter(F.transform(F.split(F.col("mentioned_foods"), ",", -1),
                                  lambda x: F.lower(trim_spaces(x))), lambda x: x != "")
    pairs = rows.select("video_id", F.explode(listed).alias("keyword")).distinct()
    texts = rows.select("video_id", search_text(F.col("title"), F.col("description")).alias("text")).distinct()
    checked = (pairs.join(texts, "video_id")
               .groupBy("video_id", "keyword")
               .agg(F.max(F.coalesce(F.col("text").contains(F.col("keyword")), F.lit(False))).alias("found")))
    return checked.where(~F.col("found")).select("video_id", "keyword")


def dedupe_bronze(raw_videos: DataFrame) -> DataFrame:
    """One row per non-NULL video_id: its latest load (NULL loaded_at oldest), ties broken by
    (published_at, title, description, channel_title, url, mentioned_foods, year), NULL first."""
    order = [F.col("loaded_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("published_at", "title", "description", "channel_title", "url", "mentioned_foods", "year")]
    keep = raw_videos.where(F.col("video_id").isNotNull())
    return first_per_key(keep, ["video_id"], order).select(*raw_videos.columns)


# Reference SQL (DuckDB) over ``raw_videos`` and ``processed_videos``.

LEDGER_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT video_id FROM raw_videos WHERE video_id IS NOT NULL),
l AS (SELECT DISTINCT video_id FROM processed_videos WHERE video_id IS NOT NULL)
SELECT video_id, 'bronze_only' AS side FROM r WHERE video_id NOT IN (SELECT video_id FROM l)
UNION ALL
SELECT video_id, 'ledger_only' AS side FROM l WHERE video_id NOT IN (SELECT video_id FROM r)
"""

KEYWORD_PROVENANCE_AUDIT_SQL = """
WITH rows AS (
  SELECT video_id, mentioned_foods, lower(coalesce(title, '')) || ' ' || lower(description) AS text
  FROM raw_videos WHERE video_id IS NOT NULL AND mentioned_foods IS NOT NULL),
listed AS (
  SELECT DISTINCT video_id, k AS keyword FROM (
    SELECT video_id, lower(trim(unnest(string_split(mentioned_foods, ',')), ' ')) AS k FROM rows)
  WHERE k <> '')
SELECT l.video_id, l.keyword FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.video_id = l.video_id AND contains(r.text, l.keyword))
"""

DEDUPE_BRONZE_SQL = """
SELECT video_id, title, description, channel_title, published_at, url, mentioned_foods, year, loaded_at
FROM raw_videos WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY loaded_at DESC NULLS LAST,
  published_at ASC NULLS FIRST, title ASC NULLS FIRST, description ASC NULLS FIRST,
  channel_title ASC NULLS FIRST, url ASC NULLS FIRST, mentioned_foods ASC NULLS FIRST, year ASC NULLS FIRST) = 1
"""
