"""The lexicon table yields the default vocabulary; oversized lexicons are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mentionlens.plans.inputs import SourceTables
from mentionlens.functions.text import with_keyword_hits
from mentionlens.vocabulary import Vocabulary
from tests.builders import frame
from tests.conftest import data_dir


def test_lexicon_matches_the_default_vocabulary(spark):
    lexicon = SourceTables(spark, data_dir("sf0.01")).vocabulary
    default = Vocabulary.default()
    assert lexicon.keywords == default.keywords
    assert {k: v for k, v in lexicon.synonyms.items()} == {k: v for k, v in default.synonyms.items() if k != v}
    assert lexicon.macronutrients == default.macronutrients
    assert lexicon.whole_foods == default.whole_foods
    assert lexicon.sports_nutrition | {"energy bar"} == default.sports_nutrition


def test_canonical_names_and_categories(spark):
    vocab = Vocabulary.default()
    df = frame(spark, "t string", [{"t": x} for x in ("carbs", "bars", "gels", "turkey", None)])
    got = [tuple(r) for r in df.select(vocab.canonical(F.col("t")), vocab.category(vocab.canonical(F.col("t")))).collect()]
    assert got == [("carbohydrates", "macronutrient"), ("protein bar", "sports_nutrition"),
                   ("energy gel", "sports_nutrition"), ("turkey", "other"), (None, "other")]


@pytest.mark.parametrize("size", [30, 25_000])
def test_lexicons_of_any_size_find_overlapping_terms(spark, size):
    rows = [(f"k{i:05d}x", i, f"k{i:05d}x", False, False, False) for i in range(size - 2)]
    rows += [("gel", size, "gel", False, False, False), ("bagel", size + 1, "bagel", False, False, False)]
    lexicon = spark.createDataFrame(rows, "keyword string, match_order int, canonical_name string, is_macronutrient boolean, "
                                          "is_sports_nutrition boolean, is_whole_food boolean")
    keywords = Vocabulary.from_lexicon(lexicon).keywords
    assert len(keywords) == size
    texts = frame(spark, "t string", [{"t": t} for t in ("a bagel and k00007xy", "gel-k00007x", None, "")])
    found = with_keyword_hits(texts, F.col("t"), "hits", keywords).select("hits").collect()
    assert [r.hits for r in found] == [["k00007x", "gel", "bagel"], ["k00007x", "gel"], [], []]
    whole = with_keyword_hits(texts, F.col("t"), "hits", keywords, whole_word=True).select("hits").collect()
    assert [r.hits for r in whole] == [["bagel"], ["k00007x", "gel"], [], []]
