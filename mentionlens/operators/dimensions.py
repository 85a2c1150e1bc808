"""Food and channel dimensions, full and incremental.

``existing=None`` is a full build.  With a stored dimension the load is
incremental and returns only the rows to add: stored rows and keys never
change, and new keys continue after the largest stored key.  Channel
statistics are aggregated before the anti join against stored keys, so the
join sees one row per channel instead of every video (a channel holding a
large share of all videos is reduced by the partial aggregation first).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.keys import assign_surrogate_keys, max_key
from mentionlens.functions.text import normalize_name
from mentionlens.operators.nutrients import NUTRIENT_COLUMNS, nutrients_by_name
from mentionlens.sources.tables import insert_if_absent, upsert_by_key
from mentionlens.vocabulary import Vocabulary

FOOD_COLUMNS = ("food_key", "food_name", "food_name_normalized", "is_macronutrient",
                "is_sports_nutrition", "is_whole_food", "usda_fdc_id", *NUTRIENT_COLUMNS)
CHANNEL_COLUMNS = ("channel_key", "channel_title", "channel_title_normalized", "first_video_date",
                   "total_videos", "created_at", "updated_at")


def classify_foods(names: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Add food_name_normalized and the three never-NULL category flags."""
    normalized = normalize_name(F.col("food_name"))
    flags = vocab.flags(normalized)
    return names.select("food_name", normalized.alias("food_name_normalized"),
                        *[col.alias(name) for name, col in flags.items()])


def enrich_nutrients(foods: DataFrame, usda_foods: DataFrame) -> DataFrame:
    """Left join nutrients by normalised name; missing values become 0.0, the id stays NULL."""
    nutrients = nutrients_by_name(usda_foods).withColumnRenamed("name_normalized", "food_name_normalized")
    joined = foods.join(nutrients, "food_name_normalized", "left")
    return joined.select(
        *foods.columns,
        F.col("fdc_id").alias("usda_fdc_id"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUTRIENT_COLUMNS],
    )


def new_food_names(mentions: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct mentioned food names not yet stored (NULL stored names are ignored)."""
    names = mentions.select("food_name").where(F.col("food_name").isNotNull()).distinct()
    if existing is None:
        return names
    return insert_if_absent(existing.select(F.col("food_name_normalized").alias("food_name")), names, "food_name")


def build_dim_foods(mentions: DataFrame, usda_foods: DataFrame, vocab: Vocabulary,
                    existing: DataFrame | None = None) -> DataFrame:
    """Classified, nutrient-enriched foods: all of them, or only those to add to ``existing``."""
    names = new_food_names(mentions, existing)
    foods = enrich_nutrients(classify_foods(names, vocab), usda_foods)
    start = max_key(existing, "food_key") if existing is not None else 0
    keyed = assign_surrogate_keys(foods, "food_key", ["food_name"], start_after=start)
    return keyed.select(*FOOD_COLUMNS)


def upsert_dim_foods(stored: DataFrame, mentions: DataFrame, usda_foods: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Type 1 merge of the food dimension: stored foods keep their key and take the
    current flags and nutrients; new foods get keys after the largest stored key."""
    names = mentions.select("food_name").where(F.col("food_name").isNotNull()).distinct()
    fresh = enrich_nutrients(classify_foods(names, vocab), usda_foods)
    keys = stored.select("food_name_normalized", "food_key")
    updated = fresh.join(keys, "food_name_normalized").select(*FOOD_COLUMNS)
    added = build_dim_foods(mentions, usda_foods, vocab, existing=stored)
    return upsert_by_key(stored.select(*FOOD_COLUMNS), updated, "food_name_normalized").unionByName(added)


def channel_rows(stage: DataFrame) -> DataFrame:
    """Staged rows with a channel, keyed by the case-insensitive channel_title_normalized."""
    return (stage.where(F.col("channel_title_clean").isNotNull())
            .withColumn("channel_title_normalized", normalize_name(F.col("channel_title_clean"))))


def aggregate_channels(rows: DataFrame) -> DataFrame:
    """Per channel key: smallest display title, first date, distinct videos."""
    return rows.groupBy("channel_title_normalized").agg(
        F.min("channel_title_clean").alias("channel_title"),
        F.min("published_date").alias("first_video_date"),
        F.count_distinct("video_id").alias("total_videos"),
    )


def channel_stats(stage: DataFrame) -> DataFrame:
    """Per case-insensitive channel: smallest display title, first date, distinct videos."""
    return aggregate_channels(channel_rows(stage))


def build_dim_channels(stage: DataFrame, run_ts: str | datetime,
                       existing: DataFrame | None = None) -> DataFrame:
    """Channels with audit columns: all of them, or only those to add to ``existing``.

    Stored channels are not updated even when they gain videos (see
    ``upsert_dim_channels`` for a refresh that does update them).  An
    incremental load finds the new channel keys from the key column alone and
    aggregates only the rows of those channels.
    """
    start = 0
    if existing is None:
        stats = channel_stats(stage)
    else:
        rows = channel_rows(stage)
        new_keys = insert_if_absent(existing, rows.select("channel_title_normalized").distinct(),
                                    "channel_title_normalized").checkpoint(eager=True)
        new_rows = rows.join(new_keys, "channel_title_normalized", "left_semi")
        stats = aggregate_channels(new_rows)
        start = max_key(existing, "channel_key")
    keyed = assign_surrogate_keys(stats, "channel_key", ["channel_title_normalized"], start_after=start)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return keyed.select("channel_key", "channel_title", "channel_title_normalized", "first_video_date",
                        "total_videos", ts.alias("created_at"), ts.alias("updated_at"))


def upsert_dim_channels(stored: DataFrame, stage: DataFrame, run_ts: str | datetime) -> DataFrame:
    """Type 1 merge: recompute every channel and update stored ones in place.

    A stored channel keeps channel_key and created_at and takes the new title,
    first date, video count and updated_at; a new channel gets a key after the
    largest stored key.  Stored channels absent from the recomputation stay as
    they are.  Returns the whole merged dimension.
    """
    fresh = channel_stats(stage)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    stored_keys = stored.select("channel_title_normalized", "channel_key", "created_at")
    updated = fresh.join(stored_keys, "channel_title_normalized", "inner").select(
        "channel_key", "channel_title", "channel_title_normalized", "first_video_date",
        "total_videos", "created_at", ts.alias("updated_at"))
    added = build_dim_channels(stage, run_ts, existing=stored)
    merged = upsert_by_key(stored.select(*CHANNEL_COLUMNS), updated, "channel_title_normalized")
    return merged.unionByName(added)


def corrected_channels(stored: DataFrame, stage: DataFrame, names: DataFrame, run_ts: str | datetime) -> DataFrame:
    """The stored dimension with the channels of ``names`` (their channel_title_normalized) computed anew from ``stage``.

    They keep their keys and created_at. Channels without any video left leave the dimension, new ones get larger keys.
    """
    key = "channel_title_normalized"
    stats = aggregate_channels(channel_rows(stage).join(names, key, "left_semi")).checkpoint(eager=True)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    known = stats.join(stored.select(key, "channel_key", "created_at"), key).withColumn("updated_at", ts)
    new = assign_surrogate_keys(insert_if_absent(stored, stats, key), "channel_key", [key], start_after=max_key(stored, "channel_key"))
    kept = stored.join(names, key, "left_anti").select(*CHANNEL_COLUMNS)
    added = new.withColumns({"created_at": ts, "updated_at": ts})
    return kept.unionByName(known.select(*CHANNEL_COLUMNS)).unionByName(added.select(*CHANNEL_COLUMNS))


# Reference SQL (DuckDB).  Relations: food_mentions, stage_videos, nutrients_by_name.
# Keys are numbered in natural-key order, as assign_surrogate_keys does.

DIM_FOODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n.food_name) AS BIGINT) AS food_key, n.food_name,
  lower(trim(n.food_name, ' ')) AS food_name_normalized,
  lower(trim(n.food_name, ' ')) IN ('carbohydrates', 'protein', 'fat') AS is_macronutrient,
  lower(trim(n.food_name, ' ')) IN ('protein bar', 'energy gel', 'energy bar', 'sports drink') AS is_sports_nutrition,
  lower(trim(n.food_name, ' ')) IN ('egg', 'banana', 'rice', 'oatmeal', 'pasta', 'chicken', 'yogurt', 'milk',
                                     'coffee', 'fruit') AS is_whole_food,
  u.fdc_id AS usda_fdc_id, coalesce(u.protein_g, 0.0) AS protein_g, coalesce(u.carbs_g, 0.0) AS carbs_g,
  coalesce(u.fat_g, 0.0) AS fat_g, coalesce(u.calories, 0.0) AS calories
FROM (SELECT DISTINCT food_name FROM food_mentions WHERE food_name IS NOT NULL) n
LEFT JOIN nutrients_by_name u ON u.name_normalized = lower(trim(n.food_name, ' '))
"""

CHANNEL_STATS_SQL = """
SELECT lower(trim(channel_title_clean, ' ')) AS channel_title_normalized,
  min(channel_title_clean) AS channel_title, min(published_date) AS first_video_date,
  count(DISTINCT video_id) AS total_videos
FROM stage_videos WHERE channel_title_clean IS NOT NULL
GROUP BY 1
"""

DIM_CHANNELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY channel_title_normalized) AS BIGINT) AS channel_key, channel_title,
  channel_title_normalized, first_video_date, total_videos,
  TIMESTAMP '2026-08-02 02:00:00' AS created_at, TIMESTAMP '2026-08-02 02:00:00' AS updated_at
FROM channel_stats
"""
