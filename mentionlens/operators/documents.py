"""Tagging long free-text documents with the food vocabulary.

Everything happens inside each row: keyword hits, their canonical foods and
the per-food keyword count are array expressions, so the job is a single
narrow scan-and-explode with no shuffle, however long or many the texts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.functions.text import with_keyword_hits
from mentionlens.vocabulary import Vocabulary


def document_term_mentions(documents: DataFrame, vocab: Vocabulary, id_col: str = "doc_id",
                           text_col: str = "text", whole_word: bool = False) -> DataFrame:
    """One row per (document, canonical food) found, with the number of distinct keywords."""
    tagged = with_keyword_hits(documents.where(F.col(text_col).isNotNull()), F.lower(F.col(text_col)),
                               "_hits", vocab.keywords, whole_word)
    foods = F.transform(F.col("_hits"), lambda k: vocab.canonical(k))
    per_food = F.transform(
        F.array_distinct(foods),
        lambda food: F.struct(food.alias("food_name"),
                              F.size(F.filter(foods, lambda f: f == food)).alias("n_keywords")))
    found = tagged.select(F.col(id_col).alias("doc_id"), F.explode(per_food).alias("m"))
    return found.select("doc_id", "m.food_name", F.col("m.n_keywords").cast("int").alias("n_keywords"))


# Reference SQL (DuckDB) over ``documents`` and ``food_lexicon``.

DOCUMENT_TERM_MENTIONS_SQL = """
SELECT d.doc_id, l.canonical_name AS food_name, CAST(count(*) AS INTEGER) AS n_keywords
FROM documents d JOIN food_lexicon l ON l.match_order IS NOT NULL AND contains(lower(d.text), l.keyword)
WHERE d.text IS NOT NULL
GROUP BY 1, 2
"""

WHOLE_WORD_DOCUMENT_MENTIONS_SQL = """
SELECT d.doc_id, l.canonical_name AS food_name, CAST(count(*) AS INTEGER) AS n_keywords
FROM documents d JOIN food_lexicon l ON l.match_order IS NOT NULL
  AND regexp_matches(lower(d.text), '(^|[^\\p{L}\\p{Nd}])' || l.keyword || '([^\\p{L}\\p{Nd}]|$)')
WHERE d.text IS NOT NULL
GROUP BY 1, 2
"""
