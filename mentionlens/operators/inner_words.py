"""Longer words in which keywords are found by accident, as "fat" is in "fatigue".

Substring matching is what keeps plurals and compounds in, and it is also how a video gets a food that it never
speaks of. This report tells which words do that, and how many videos would lose a food without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import search_text, with_keyword_hits, words_around
from mentionlens.vocabulary import Vocabulary


def keywords_inside_words(raw_videos: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per keyword and longer word around it that is no form of the keyword's food.

    ``videos`` have the keyword in that word; ``videos_unsupported`` are those of them that have no form of the food
    as a word of its own in any of their rows. Rows that repeat a video add nothing. Only short words are shuffled:
    texts are searched where they are read, and a video's words are merged before they are counted.
    """
    text = search_text(F.col("title"), F.col("description"))
    hits = with_keyword_hits(raw_videos.where(F.col("video_id").isNotNull()), text, "_hits", vocab.keywords)
    around = F.transform("_hits", lambda keyword: F.transform(
        words_around(text, keyword), lambda word: F.struct(keyword.alias("keyword"), word.alias("word"))))
    found = hits.select("video_id", F.inline(F.flatten(around))).withColumn("food_name", vocab.canonical(F.col("keyword")))
    sound = F.coalesce(vocab.food_of(F.col("word")) == F.col("food_name"), F.lit(False))
    by_food = found.select("*", sound.alias("sound")).groupBy("video_id", "food_name").agg(
        F.max("sound").alias("supported"), F.collect_set(F.when(~F.col("sound"), F.struct("keyword", "word"))).alias("inside"))
    return by_food.select("food_name", "supported", F.inline("inside")).groupBy("keyword", "word", "food_name").agg(
        F.count("*").alias("videos"), F.count_if(~F.col("supported")).alias("videos_unsupported")).select(
        "keyword", "word", "food_name", "videos", "videos_unsupported")


# Reference SQL (DuckDB) over ``raw_videos`` and ``food_lexicon``. DuckDB lower-cases the dotted capital I to a plain i.

KEYWORDS_INSIDE_WORDS_SQL = """
WITH t AS (
  SELECT DISTINCT video_id, lower(replace(coalesce(title, '') || ' ' || description, 'İ', 'i' || chr(775))) AS text FROM raw_videos),
o AS (
  SELECT DISTINCT video_id, keyword, canonical_name AS food_name,
    unnest(regexp_extract_all(text, '[\\p{L}\\p{Nd}]*' || keyword || '[\\p{L}\\p{Nd}]*')) AS word
  FROM t JOIN food_lexicon ON match_order IS NOT NULL AND contains(text, keyword)),
s AS (SELECT *, (word, food_name) IN (SELECT (keyword, canonical_name) FROM food_lexicon) AS sound FROM o),
f AS (SELECT *, bool_or(sound) OVER (PARTITION BY video_id, food_name) AS supported FROM s)
SELECT keyword, word, food_name, count(*) AS videos, count(*) FILTER (NOT supported) AS videos_unsupported
FROM f WHERE NOT sound GROUP BY ALL
"""
