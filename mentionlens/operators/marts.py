"""The ranked food mart and the reports read from it.

The fact is aggregated per food_key before it meets the food dimension, so
the join sees one row per food.  Rankings are windows over the mart itself,
one row per food, which is small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.operators.dimensions import enrich_nutrients
from mentionlens.operators.nutrients import NUTRIENT_COLUMNS
from mentionlens.vocabulary import Vocabulary

MART_COLUMNS = ("food_key", "food_name", "food_name_normalized", "is_macronutrient",
                "is_sports_nutrition", "is_whole_food", "video_mention_count", "total_mentions",
                "first_mentioned", "last_mentioned", "days_active", "usda_protein_g", "usda_carbs_g",
                "usda_fat_g", "usda_calories", "mention_rank", "rank_within_category")


def food_metrics(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per food_key: distinct videos, rows, first and last calendar date of its fact rows."""
    days = F.broadcast(calendar.select("date_key", "full_date"))
    return (fact.select("food_key", "video_id", "date_key").join(days, "date_key")
            .groupBy("food_key").agg(
                F.count_distinct("video_id").alias("video_mention_count"),
                F.count(F.lit(1)).alias("total_mentions"),
                F.min("full_date").alias("first_mentioned"),
                F.max("full_date").alias("last_mentioned")))


def rank_foods(metrics: DataFrame) -> DataFrame:
    """mention_rank over all foods and rank_within_category per macronutrient flag.

    Both number 1..n by video_mention_count descending, then food_name, never shared.
    """
    order = [F.col("video_mention_count").desc(), F.col("food_name").asc()]
    return (metrics
            .withColumn("mention_rank", F.row_number().over(Window.orderBy(*order)))
            .withColumn("rank_within_category",
                        F.row_number().over(Window.partitionBy("is_macronutrient").orderBy(*order))))


def mart_from_metrics(metrics: DataFrame, foods: DataFrame) -> DataFrame:
    """Join per-food metrics to the food dimension, add days_active and the rankings."""
    joined = metrics.join(foods, "food_key")
    shaped = joined.select(
        "food_key", "food_name", "food_name_normalized", "is_macronutrient", "is_sports_nutrition",
        "is_whole_food", "video_mention_count", "total_mentions", "first_mentioned", "last_mentioned",
        F.datediff("last_mentioned", "first_mentioned").alias("days_active"),
        F.col("protein_g").alias("usda_protein_g"), F.col("carbs_g").alias("usda_carbs_g"),
        F.col("fat_g").alias("usda_fat_g"), F.col("calories").alias("usda_calories"))
    return rank_foods(shaped).select(*MART_COLUMNS)


def mart_by_name(dated: DataFrame, usda_foods: DataFrame, vocab: Vocabulary) -> DataFrame:
    """The mart without food keys, straight from dated mentions: one shuffled row per food and task."""
    metrics = dated.groupBy("food_name").agg(
        F.count(F.lit(1)).alias("video_mention_count"), F.count(F.lit(1)).alias("total_mentions"),
        F.min("full_date").alias("first_mentioned"), F.max("full_date").alias("last_mentioned"))
    flags = vocab.flags(F.col("food_name"))
    foods = enrich_nutrients(metrics.select("*", F.col("food_name").alias("food_name_normalized"),
                                            *[flag.alias(name) for name, flag in flags.items()]), usda_foods)
    shaped = foods.withColumn("days_active", F.datediff("last_mentioned", "first_mentioned")).withColumnsRenamed(
        {name: f"usda_{name}" for name in NUTRIENT_COLUMNS})
    return rank_foods(shaped).select(*[name for name in MART_COLUMNS if name != "food_key"])


def build_food_mart(fact: DataFrame, foods: DataFrame, calendar: DataFrame) -> DataFrame:
    """One ranked row per food with a fact row.  Readers order by mention_rank."""
    return mart_from_metrics(food_metrics(fact, calendar), foods)


def merge_mart_metrics(previous: DataFrame, added_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fold newly added fact rows into stored per-food metrics.

    Exact because a video's fact rows are all added in one load and each
    (video, food) pair occurs once, so distinct-video counts simply add.
    """
    delta = food_metrics(added_fact, calendar)
    cols = ("food_key", "video_mention_count", "total_mentions", "first_mentioned", "last_mentioned")
    both = previous.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy("food_key").agg(
        F.sum("video_mention_count").alias("video_mention_count"),
        F.sum("total_mentions").alias("total_mentions"),
        F.min("first_mentioned").alias("first_mentioned"),
        F.max("last_mentioned").alias("last_mentioned"))


def ranked_report(mart: DataFrame) -> DataFrame:
    """The whole mart, the most mentioned food first."""
    return mart.orderBy("mention_rank")


def top_foods(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k best-ranked foods with reach, protein and calories."""
    return (mart.where(F.col("mention_rank") <= k)
            .select("mention_rank", "food_name", "video_mention_count", "usda_protein_g", "usda_calories"))


# Reference SQL (DuckDB).  Relations: fact_mentions, dim_foods, calendar_days.

FOOD_MART_SQL = """
SELECT d.food_key, d.food_name, d.food_name_normalized, d.is_macronutrient, d.is_sports_nutrition,
  d.is_whole_food, m.video_mention_count, m.total_mentions, m.first_mentioned, m.last_mentioned,
  CAST(date_diff('day', m.first_mentioned, m.last_mentioned) AS INTEGER) AS days_active,
  d.protein_g AS usda_protein_g, d.carbs_g AS usda_carbs_g, d.fat_g AS usda_fat_g, d.calories AS usda_calories,
  CAST(row_number() OVER (ORDER BY m.video_mention_count DESC, d.food_name) AS INTEGER) AS mention_rank,
  CAST(row_number() OVER (PARTITION BY d.is_macronutrient ORDER BY m.video_mention_count DESC, d.food_name)
       AS INTEGER) AS rank_within_category
FROM (
  SELECT f.food_key, count(DISTINCT f.video_id) AS video_mention_count, count(*) AS total_mentions,
    min(c.full_date) AS first_mentioned, max(c.full_date) AS last_mentioned
  FROM fact_mentions f JOIN calendar_days c ON c.date_key = f.date_key
  GROUP BY f.food_key
) m JOIN dim_foods d ON d.food_key = m.food_key
"""

TOP_FOODS_SQL = """
SELECT mention_rank, food_name, video_mention_count, usda_protein_g, usda_calories
FROM food_mart WHERE mention_rank <= 5
"""

RANKED_REPORT_SQL = "SELECT * FROM food_mart ORDER BY mention_rank"
