"""Analytical reports over the mentions, the star schema and bronze.

Every report here is a grouped aggregate or a small window over an
aggregate, so the shuffled data is at most one row per group and map
partition.  Global windows only ever rank per-food or per-channel
aggregates, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.dates import hours_between
from mentionlens.functions.text import normalize_name
from mentionlens.operators.staging import current_video_rows
from mentionlens.vocabulary import Vocabulary


# -- reports on the mart ---------------------------------------------------------

def macronutrient_mentions(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("is_macronutrient"))
            .select("food_name", "video_mention_count", "rank_within_category"))


def top_actual_foods(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k most-mentioned foods that are not macronutrients (sports products included)."""
    w = Window.orderBy(F.col("video_mention_count").desc(), F.col("food_name").asc())
    ranked = (mart.where(~F.col("is_macronutrient"))
              .select("food_name", "video_mention_count")
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select("rank", "food_name", "video_mention_count")


def overlooked_foods(mart: DataFrame, min_protein_pct: float = 20.0) -> DataFrame:
    """Non-macronutrients with protein share of calories >= min_protein_pct and at most
    the mean video reach of all mart rows.  Zero or NULL calories are never divided."""
    mean_reach = mart.agg(F.avg("video_mention_count")).scalar()
    protein_pct = F.try_divide(F.lit(400.0) * F.col("usda_protein_g"), F.col("usda_calories"))
    candidates = mart.where(~F.col("is_macronutrient") & (F.col("usda_calories") > 0))
    picked = candidates.withColumn("protein_pct", protein_pct)
    return (picked.where((F.col("protein_pct") >= min_protein_pct)
                         & (F.col("video_mention_count") <= mean_reach))
            .select("food_name", "video_mention_count", "protein_pct"))


def protein_vs_carbs(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("usda_calories") > 0)
            .select("food_name", "video_mention_count", "usda_protein_g", "usda_carbs_g",
                    (F.col("usda_carbs_g") > F.col("usda_protein_g")).alias("carbs_exceed_protein")))


def foods_without_nutrients(foods: DataFrame, mart: DataFrame) -> DataFrame:
    """Dimension foods with no nutrient match, with their video reach (0 without a mart row)."""
    reach = mart.select("food_name", "video_mention_count")
    return (foods.where(F.col("usda_fdc_id").isNull()).select("food_name")
            .join(reach, "food_name", "left")
            .select("food_name", F.coalesce("video_mention_count", F.lit(0)).cast("long")
                    .alias("video_mention_count")))


# -- reports on the fact ---------------------------------------------------------

def top_channels(fact: DataFrame, channels: DataFrame, min_videos: int = 3, k: int = 15) -> DataFrame:
    """Channels by distinct fact videos (the stored total_videos freezes, so it is not used)."""
    counts = fact.groupBy("channel_key").agg(F.count_distinct("video_id").alias("videos"))
    named = (counts.where(F.col("videos") >= min_videos)
             .join(channels.select("channel_key", "channel_title", "channel_title_normalized"), "channel_key"))
    w = Window.orderBy(F.col("videos").desc(), F.col("channel_title_normalized").asc())
    ranked = named.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("rank", "channel_title", "channel_title_normalized", "videos")


def yearly_food_trend(fact: DataFrame, mart: DataFrame, calendar: DataFrame) -> DataFrame:
    """Videos per food and calendar year, missing years as 0, with the change on the year before.

    Each mart food is expanded over the calendar's years (a scalar array of a
    few values), so the grid needs no join of its own.
    """
    days = F.broadcast(calendar.select("date_key", F.year("full_date").alias("year")))
    per_year = (fact.select("food_key", "video_id", "date_key").join(days, "date_key")
                .groupBy("food_key", "year").agg(F.count_distinct("video_id").alias("videos")))
    years = calendar.agg(F.array_sort(F.collect_set(F.year("full_date")))).scalar()
    grid = mart.select("food_key", "food_name", F.explode(years).alias("year"))
    filled = (grid.join(per_year, ["food_key", "year"], "left")
              .withColumn("videos", F.coalesce("videos", F.lit(0)).cast("long")))
    w = Window.partitionBy("food_key").orderBy("year")
    prev_year = F.lag("year").over(w)
    change = F.when(prev_year == F.col("year") - 1, F.col("videos") - F.lag("videos").over(w))
    return filled.select("food_name", "year", "videos", change.cast("long").alias("change"))


def new_channels_by_month(channels: DataFrame) -> DataFrame:
    return (channels.groupBy(F.year("first_video_date").alias("year"), F.month("first_video_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_channels")))


def fastest_growing_foods(trend: DataFrame, k: int = 10) -> DataFrame:
    """Foods ranked by the least-squares slope of their yearly video reach.

    Input is ``yearly_food_trend`` (every calendar year, missing years as 0).
    The slope needs only per-food sums (n, sum x, sum y, sum xy, sum x^2),
    so it is one partial aggregation.  The sums are exact integers and are
    divided once, so equal slopes compare equal and ties break by food name.
    """
    x, y = F.col("year").cast("long"), F.col("videos").cast("long")
    sums = trend.groupBy("food_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.min_by("videos", "year").alias("first_year_videos"),
        F.max_by("videos", "year").alias("last_year_videos"))
    slope = F.try_divide((F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double"),
                         (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double"))
    ranked = sums.withColumn("slope", slope).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("slope").desc_nulls_last(), F.col("food_name"))))
    return ranked.where(F.col("rank") <= k).select(
        "rank", "food_name", "first_year_videos", "last_year_videos", "slope")


# -- reports on the mentions -------------------------------------------------------

def monthly_food_trend(mentions: DataFrame) -> DataFrame:
    return (mentions.groupBy("food_name", "year", "month")
            .agg(F.count_distinct("video_id").alias("videos")))


def foods_per_video_histogram(mentions: DataFrame) -> DataFrame:
    per_video = mentions.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_foods"))
    return per_video.groupBy("n_foods").agg(F.count(F.lit(1)).alias("videos"))


def food_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Pairs of foods sharing videos, with counts and Jaccard overlap.

    Videos are first collapsed to their distinct food sets and counted per set
    (map-side partial aggregation), so pairs are emitted once per distinct set,
    weighted by how many videos share it, never once per video.
    """
    sets = (mentions.select("video_id", "food_name").where(F.col("food_name").isNotNull())
            .groupBy("video_id").agg(F.array_sort(F.collect_set("food_name")).alias("foods"))
            .groupBy("foods").agg(F.count(F.lit(1)).alias("n_videos")))
    pairs = sets.select("n_videos", F.explode(F.filter(
        F.flatten(F.transform("foods", lambda a: F.transform("foods", lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"])).alias("pair"))
    both = pairs.groupBy(F.col("pair.a").alias("food_a"), F.col("pair.b").alias("food_b")).agg(
        F.sum("n_videos").alias("videos_both"))
    per_food = (sets.select("n_videos", F.explode("foods").alias("food_name"))
                .groupBy("food_name").agg(F.sum("n_videos").alias("videos")))
    va = per_food.select(F.col("food_name").alias("food_a"), F.col("videos").alias("videos_a"))
    vb = per_food.select(F.col("food_name").alias("food_b"), F.col("videos").alias("videos_b"))
    out = both.join(va, "food_a").join(vb, "food_b")
    jaccard = F.col("videos_both") / (F.col("videos_a") + F.col("videos_b") - F.col("videos_both"))
    return out.select("food_a", "food_b", F.col("videos_both").cast("long").alias("videos_both"),
                      F.col("videos_a").cast("long").alias("videos_a"),
                      F.col("videos_b").cast("long").alias("videos_b"), jaccard.cast("double").alias("jaccard"))


def category_share_by_year(mentions: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mentions per (year, food category) and their share of the year's mentions."""
    labelled = mentions.withColumn("category", vocab.category(F.col("food_name")))
    counts = labelled.groupBy("year", "category").agg(F.count(F.lit(1)).alias("mentions"))
    year_total = F.sum("mentions").over(Window.partitionBy("year"))
    return counts.select("year", "category", "mentions",
                         (F.col("mentions") / year_total).cast("double").alias("share"))


def food_rank_by_year(mentions: DataFrame) -> DataFrame:
    """Each food's rank by video reach within every year, and its move since year - 1."""
    per_year = (mentions.where(F.col("year").isNotNull())
                .groupBy("year", "food_name").agg(F.count_distinct("video_id").alias("videos")))
    ranked = per_year.withColumn(
        "rank", F.row_number().over(Window.partitionBy("year").orderBy(F.col("videos").desc(), F.col("food_name"))))
    prev = ranked.select((F.col("year") + 1).alias("year"), "food_name", F.col("rank").alias("_prev_rank"))
    return (ranked.join(prev, ["year", "food_name"], "left")
            .select("year", "food_name", "videos", F.col("rank").cast("int").alias("rank"),
                    (F.col("_prev_rank") - F.col("rank")).cast("int").alias("rank_change")))


# -- reports on channels -------------------------------------------------------------

def video_channels(stage: DataFrame) -> DataFrame:
    """video_id -> normalised channel of its current row (videos without a channel are left out)."""
    current = current_video_rows(stage)
    return (current.select("video_id", normalize_name(F.col("channel_title_clean")).alias("channel_title_normalized"))
            .where(F.col("channel_title_normalized").isNotNull()))


def channel_food_profile(stage: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per channel and food: distinct videos and their share of the channel's mentioned videos."""
    joined = video_channels(stage).join(mentions.select("video_id", "food_name"), "video_id")
    per_food = joined.groupBy("channel_title_normalized", "food_name").agg(
        F.count_distinct("video_id").alias("videos"))
    per_channel = joined.groupBy("channel_title_normalized").agg(
        F.count_distinct("video_id").alias("_channel_videos"))
    return (per_food.join(per_channel, "channel_title_normalized")
            .select("channel_title_normalized", "food_name", "videos",
                    (F.col("videos") / F.col("_channel_videos")).cast("double").alias("share")))


def top_foods_per_channel(stage: DataFrame, mentions: DataFrame, min_videos: int = 10, k: int = 3) -> DataFrame:
    """The k most-mentioned foods of each channel with at least ``min_videos`` mentioned videos."""
    joined = video_channels(stage).join(mentions.select("video_id", "food_name"), "video_id")
    per_food = joined.groupBy("channel_title_normalized", "food_name").agg(
        F.count_distinct("video_id").alias("videos"))
    active = (joined.groupBy("channel_title_normalized").agg(F.count_distinct("video_id").alias("_n"))
              .where(F.col("_n") >= min_videos).select("channel_title_normalized"))
    w = Window.partitionBy("channel_title_normalized").orderBy(F.col("videos").desc(), F.col("food_name"))
    ranked = per_food.join(active, "channel_title_normalized").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("channel_title_normalized", "rank", "food_name", "videos")


def channel_activity(stage: DataFrame) -> DataFrame:
    """Per channel, never frozen: distinct videos, first and last publish time, active days."""
    named = (stage.where(F.col("channel_title_clean").isNotNull())
             .withColumn("channel_title_normalized", normalize_name(F.col("channel_title_clean"))))
    agg = named.groupBy("channel_title_normalized").agg(
        F.count_distinct("video_id").alias("videos"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"))
    return agg.withColumn("active_days",
                          F.datediff(F.to_date("last_published"), F.to_date("first_published")))


def channel_spelling_variants(stage: DataFrame) -> DataFrame:
    """Channel keys reached by two or more distinct display spellings."""
    named = (stage.where(F.col("channel_title_clean").isNotNull())
             .withColumn("channel_title_normalized", normalize_name(F.col("channel_title_clean"))))
    agg = named.groupBy("channel_title_normalized").agg(
        F.count_distinct("channel_title_clean").alias("n_variants"),
        F.array_sort(F.collect_set("channel_title_clean")).alias("variants"),
        F.count_distinct("video_id").alias("n_videos"))
    return agg.where(F.col("n_variants") >= 2)


def stale_channel_counts(stored: DataFrame, stage_all: DataFrame) -> DataFrame:
    """Stored channels whose frozen count or first date differs from a recomputation."""
    from mentionlens.operators.dimensions import channel_stats

    actual = channel_stats(stage_all).select(
        "channel_title_normalized", F.col("total_videos").alias("actual_total_videos"),
        F.col("first_video_date").alias("actual_first_video_date"))
    joined = stored.select("channel_title_normalized", F.col("total_videos").alias("stored_total_videos"),
                           F.col("first_video_date").alias("stored_first_video_date")).join(
        actual, "channel_title_normalized")
    differs = (~F.col("stored_total_videos").eqNullSafe(F.col("actual_total_videos"))
               | ~F.col("stored_first_video_date").eqNullSafe(F.col("actual_first_video_date")))
    return joined.where(differs).select("channel_title_normalized", "stored_total_videos", "actual_total_videos",
                                        "stored_first_video_date", "actual_first_video_date")


def publishing_by_weekday(stage: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per weekday of each video's current row: videos and those with a food mention."""
    current = current_video_rows(stage).select("video_id", "day_of_week")
    tagged = mentions.select("video_id").distinct().withColumn("_tagged", F.lit(True))
    joined = current.join(tagged, "video_id", "left")
    return joined.groupBy("day_of_week").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct(F.when(F.col("_tagged"), F.col("video_id"))).alias("tagged_videos"))


# -- reports on bronze load timing -------------------------------------------------

def load_lag_by_month(raw_videos: DataFrame) -> DataFrame:
    """Per publish (year, month): rows, mean and worst lag in hours, rows later than 48 hours."""
    timed = (raw_videos.where(F.col("published_at").isNotNull() & F.col("loaded_at").isNotNull())
             .withColumn("lag_hours", hours_between(F.col("published_at"), F.col("loaded_at"))))
    return timed.groupBy(F.year("published_at").alias("year"), F.month("published_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > 48).alias("late_rows"))


# Reference SQL (DuckDB).  Relations: food_mart, fact_mentions, dim_foods, dim_channels,
# food_mentions, stage_videos, current_videos, calendar_days, raw_videos.

MACRONUTRIENT_MENTIONS_SQL = """
SELECT food_name, video_mention_count, rank_within_category FROM food_mart WHERE is_macronutrient
"""

TOP_ACTUAL_FOODS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, food_name, video_mention_count FROM (
  SELECT food_name, video_mention_count,
    row_number() OVER (ORDER BY video_mention_count DESC, food_name) AS rank
  FROM food_mart WHERE NOT is_macronutrient)
WHERE rank <= 10
"""

OVERLOOKED_FOODS_SQL = """
SELECT food_name, video_mention_count, 400.0 * usda_protein_g / usda_calories AS protein_pct
FROM food_mart
WHERE NOT is_macronutrient AND usda_calories > 0
  AND 400.0 * usda_protein_g / usda_calories >= 20
  AND video_mention_count <= (SELECT avg(video_mention_count) FROM food_mart)
"""

PROTEIN_VS_CARBS_SQL = """
SELECT food_name, video_mention_count, usda_protein_g, usda_carbs_g, usda_carbs_g > usda_protein_g AS carbs_exceed_protein
FROM food_mart WHERE usda_calories > 0
"""

FOODS_WITHOUT_NUTRIENTS_SQL = """
SELECT f.food_name, coalesce(m.video_mention_count, 0) AS video_mention_count
FROM dim_foods f LEFT JOIN food_mart m ON m.food_name = f.food_name
WHERE f.usda_fdc_id IS NULL
"""

TOP_CHANNELS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, channel_title, channel_title_normalized, videos FROM (
  SELECT c.channel_title, c.channel_title_normalized, v.videos,
    row_number() OVER (ORDER BY v.videos DESC, c.channel_title_normalized) AS rank
  FROM (SELECT channel_key, count(DISTINCT video_id) AS videos FROM fact_mentions GROUP BY channel_key) v
  JOIN dim_channels c ON c.channel_key = v.channel_key
  WHERE v.videos >= 3)
WHERE rank <= 15
"""

YEARLY_FOOD_TREND_SQL = """
WITH years AS (SELECT DISTINCT CAST(year(full_date) AS INTEGER) AS year FROM calendar_days),
per AS (
  SELECT f.food_key, CAST(year(c.full_date) AS INTEGER) AS year, count(DISTINCT f.video_id) AS videos
  FROM fact_mentions f JOIN calendar_days c ON c.date_key = f.date_key GROUP BY 1, 2),
grid AS (
  SELECT m.food_key, m.food_name, y.year, coalesce(p.videos, 0) AS videos
  FROM food_mart m CROSS JOIN years y LEFT JOIN per p ON p.food_key = m.food_key AND p.year = y.year)
SELECT food_name, year, videos,
  CASE WHEN lag(year) OVER w = year - 1 THEN videos - lag(videos) OVER w END AS change
FROM grid WINDOW w AS (PARTITION BY food_key ORDER BY year)
"""

NEW_CHANNELS_BY_MONTH_SQL = """
SELECT CAST(year(first_video_date) AS INTEGER) AS year, CAST(month(first_video_date) AS INTEGER) AS month,
  count(*) AS new_channels
FROM dim_channels GROUP BY 1, 2
"""

MONTHLY_FOOD_TREND_SQL = """
SELECT food_name, year, month, count(DISTINCT video_id) AS videos FROM food_mentions GROUP BY 1, 2, 3
"""

FOODS_PER_VIDEO_HISTOGRAM_SQL = """
SELECT n_foods, count(*) AS videos FROM (SELECT video_id, count(*) AS n_foods FROM food_mentions GROUP BY 1)
GROUP BY 1
"""

FOOD_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT video_id, food_name FROM food_mentions WHERE food_name IS NOT NULL),
n AS (SELECT food_name, count(*) AS videos FROM p GROUP BY 1),
b AS (SELECT a.food_name AS food_a, c.food_name AS food_b, count(*) AS videos_both
      FROM p a JOIN p c ON a.video_id = c.video_id AND a.food_name < c.food_name GROUP BY 1, 2)
SELECT b.food_a, b.food_b, b.videos_both, na.videos AS videos_a, nb.videos AS videos_b,
  b.videos_both / (na.videos + nb.videos - b.videos_both) AS jaccard
FROM b JOIN n na ON na.food_name = b.food_a JOIN n nb ON nb.food_name = b.food_b
"""

CATEGORY_SHARE_BY_YEAR_SQL = """
WITH c AS (
  SELECT year, CASE WHEN food_name IN ('carbohydrates', 'protein', 'fat') THEN 'macronutrient'
                    WHEN food_name IN ('protein bar', 'energy gel', 'energy bar', 'sports drink') THEN 'sports_nutrition'
                    WHEN food_name IN ('egg', 'banana', 'rice', 'oatmeal', 'pasta', 'chicken', 'yogurt', 'milk',
                                       'coffee', 'fruit') THEN 'whole_food'
                    ELSE 'other' END AS category
  FROM food_mentions),
g AS (SELECT year, category, count(*) AS mentions FROM c GROUP BY 1, 2)
SELECT year, category, mentions, mentions / sum(mentions) OVER (PARTITION BY year) AS share FROM g
"""

FOOD_RANK_BY_YEAR_SQL = """
WITH g AS (
  SELECT year, food_name, count(DISTINCT video_id) AS videos FROM food_mentions WHERE year IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY videos DESC, food_name) AS INTEGER) AS rank FROM g)
SELECT r.year, r.food_name, r.videos, r.rank, CAST(p.rank - r.rank AS INTEGER) AS rank_change
FROM r LEFT JOIN r p ON p.year = r.year - 1 AND p.food_name = r.food_name
"""

VIDEO_CHANNELS_SQL = """
SELECT video_id, lower(trim(channel_title_clean, ' ')) AS channel_title_normalized
FROM current_videos WHERE channel_title_clean IS NOT NULL
"""

CHANNEL_FOOD_PROFILE_SQL = """
WITH j AS (SELECT v.channel_title_normalized, m.food_name, m.video_id
           FROM video_channels v JOIN food_mentions m ON m.video_id = v.video_id),
t AS (SELECT channel_title_normalized, count(DISTINCT video_id) AS n FROM j GROUP BY 1),
f AS (SELECT channel_title_normalized, food_name, count(DISTINCT video_id) AS videos FROM j GROUP BY 1, 2)
SELECT f.channel_title_normalized, f.food_name, f.videos, f.videos / t.n AS share
FROM f JOIN t USING (channel_title_normalized)
"""

TOP_FOODS_PER_CHANNEL_SQL = """
WITH j AS (SELECT v.channel_title_normalized, m.food_name, m.video_id
           FROM video_channels v JOIN food_mentions m ON m.video_id = v.video_id),
t AS (SELECT channel_title_normalized FROM j GROUP BY 1 HAVING count(DISTINCT video_id) >= 10),
f AS (SELECT channel_title_normalized, food_name, count(DISTINCT video_id) AS videos FROM j GROUP BY 1, 2),
r AS (SELECT f.*, CAST(row_number() OVER (PARTITION BY channel_title_normalized ORDER BY videos DESC, food_name)
                       AS INTEGER) AS rank
      FROM f JOIN t USING (channel_title_normalized))
SELECT channel_title_normalized, rank, food_name, videos FROM r WHERE rank <= 3
"""

CHANNEL_ACTIVITY_SQL = """
SELECT lower(trim(channel_title_clean, ' ')) AS channel_title_normalized, count(DISTINCT video_id) AS videos,
  min(published_at) AS first_published, max(published_at) AS last_published,
  CAST(date_diff('day', CAST(min(published_at) AS DATE), CAST(max(published_at) AS DATE)) AS INTEGER) AS active_days
FROM stage_videos WHERE channel_title_clean IS NOT NULL GROUP BY 1
"""

CHANNEL_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(channel_title_clean, ' ')) AS channel_title_normalized,
  count(DISTINCT channel_title_clean) AS n_variants,
  list_sort(list(DISTINCT channel_title_clean)) AS variants, count(DISTINCT video_id) AS n_videos
FROM stage_videos WHERE channel_title_clean IS NOT NULL GROUP BY 1
HAVING count(DISTINCT channel_title_clean) >= 2
"""

PUBLISHING_BY_WEEKDAY_SQL = """
SELECT v.day_of_week, count(DISTINCT v.video_id) AS videos,
  count(DISTINCT v.video_id) FILTER (WHERE v.video_id IN (SELECT video_id FROM food_mentions)) AS tagged_videos
FROM current_videos v GROUP BY 1
"""

LOAD_LAG_BY_MONTH_SQL = """
WITH t AS (
  SELECT CAST(year(published_at) AS INTEGER) AS year, CAST(month(published_at) AS INTEGER) AS month,
    (epoch_us(loaded_at) - epoch_us(published_at)) / 3600000000.0 AS lag_hours
  FROM raw_videos WHERE published_at IS NOT NULL AND loaded_at IS NOT NULL)
SELECT year, month, count(*) AS n_rows, avg(lag_hours) AS avg_lag_hours, max(lag_hours) AS max_lag_hours,
  count(*) FILTER (WHERE lag_hours > 48) AS late_rows
FROM t GROUP BY 1, 2
"""

FASTEST_GROWING_FOODS_SQL = """
WITH s AS (
  SELECT food_name, count(*) AS n, sum(year) AS sx, sum(videos) AS sy, sum(year * videos) AS sxy,
    sum(year * year) AS sxx, arg_min(videos, year) AS first_year_videos, arg_max(videos, year) AS last_year_videos
  FROM yearly_food_trend GROUP BY food_name),
t AS (
  SELECT food_name, first_year_videos, last_year_videos,
    CAST(n * sxy - sx * sy AS DOUBLE) / nullif(CAST(n * sxx - sx * sx AS DOUBLE), 0) AS slope
  FROM s)
SELECT CAST(rank AS INTEGER) AS rank, food_name, first_year_videos, last_year_videos, slope FROM (
  SELECT *, row_number() OVER (ORDER BY slope DESC NULLS LAST, food_name) AS rank FROM t)
WHERE rank <= 10
"""
