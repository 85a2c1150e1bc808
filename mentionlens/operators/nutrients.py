"""Nutrient reference data keyed by normalised food name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.keys import first_per_key
from mentionlens.functions.text import normalize_name
from mentionlens.vocabulary import Vocabulary

NUTRIENT_COLUMNS = ("protein_g", "carbs_g", "fat_g", "calories")


def nutrients_by_name(usda_foods: DataFrame) -> DataFrame:
    """One record per lower(trim(food_name)): the one with the lowest fdc_id, NULLs kept."""
    named = usda_foods.select(normalize_name(F.col("food_name")).alias("name_normalized"),
                              "fdc_id", *NUTRIENT_COLUMNS)
    return first_per_key(named, ["name_normalized"], [F.col("fdc_id").asc_nulls_last()])


def food_nutrient_profiles(usda_foods: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mean nutrients per food over all records whose description names it.

    A record belongs to the food whose form comes first as a whole word, the longest if several start there. NULL
    values don't count, zeros do.
    """
    forms = {form: name for form, name in vocab.forms().items() if form}
    # At one place a regular expression takes the first alternative that fits, so longer forms come first.
    either = "|".join(rf"\Q{form}\E" for form in sorted(forms, key=lambda form: (-len(form), form))) or "(?!)"
    found = F.regexp_extract(F.lower("food_name"), rf"(?<![\p{{L}}\p{{Nd}}])(?:{either})(?![\p{{L}}\p{{Nd}}])", 0)
    named = usda_foods.select(found.alias("form"), *NUTRIENT_COLUMNS).where("form <> ''")
    return named.groupBy(vocab.canonical(F.col("form")).alias("food_name")).agg(
        F.count(F.lit(1)).alias("n_records"), *[F.avg(name).alias(name) for name in NUTRIENT_COLUMNS])


def nutrient_name_conflicts(usda_foods: DataFrame) -> DataFrame:
    """Names held by two or more records, with id range and calorie spread."""
    named = usda_foods.withColumn("name_normalized", normalize_name(F.col("food_name")))
    grouped = named.groupBy("name_normalized").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("fdc_id").alias("min_fdc_id"),
        F.max("fdc_id").alias("max_fdc_id"),
        F.min("calories").alias("calories_min"),
        F.max("calories").alias("calories_max"),
    )
    return grouped.where(F.col("n_records") >= 2)


# Reference SQL (DuckDB) over ``usda_foods``.

NUTRIENTS_BY_NAME_SQL = """
SELECT lower(trim(food_name, ' ')) AS name_normalized, fdc_id, protein_g, carbs_g, fat_g, calories
FROM usda_foods
QUALIFY row_number() OVER (PARTITION BY lower(trim(food_name, ' ')) ORDER BY fdc_id) = 1
"""

NUTRIENT_NAME_CONFLICTS_SQL = """
SELECT lower(trim(food_name, ' ')) AS name_normalized, count(*) AS n_records, min(fdc_id) AS min_fdc_id,
  max(fdc_id) AS max_fdc_id, min(calories) AS calories_min, max(calories) AS calories_max
FROM usda_foods GROUP BY 1 HAVING count(*) >= 2
"""

FOOD_NUTRIENT_PROFILES_SQL = """
SELECT canonical_name AS food_name, count(*) AS n_records, avg(protein_g) AS protein_g, avg(carbs_g) AS carbs_g,
  avg(fat_g) AS fat_g, avg(calories) AS calories
FROM (
  SELECT u.*, l.canonical_name,
    length(regexp_extract(lower(u.food_name), '^(.*?)(^|[^\\p{L}\\p{Nd}])' || l.keyword || '([^\\p{L}\\p{Nd}]|$)', 1))
      + length(regexp_extract(lower(u.food_name), '^(.*?)(^|[^\\p{L}\\p{Nd}])' || l.keyword || '([^\\p{L}\\p{Nd}]|$)', 2)) AS start
  FROM usda_foods u JOIN food_lexicon l
    ON regexp_matches(lower(u.food_name), '(^|[^\\p{L}\\p{Nd}])' || l.keyword || '([^\\p{L}\\p{Nd}]|$)')
  QUALIFY row_number() OVER (PARTITION BY u.fdc_id ORDER BY start, length(l.keyword) DESC) = 1)
GROUP BY canonical_name
"""
