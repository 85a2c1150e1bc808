"""Columns of a user's table that are named like those an operator adds or works with."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from mentionlens.llm.exact_dedup import drop_copies, find_copies
from mentionlens.llm.mixing import mix_sources
from mentionlens.llm.quality import with_statistics


def test_clashing_names_are_kept_or_replaced(spark):
    schema = "doc_id long, text string, source string, _text string, _words int, copies string, Token_ids string, exact int"
    docs = spark.createDataFrame([(1, "one two", "a", "mine", 7, "c", "t", 0), (2, None, None, None, None, None, None, None)], schema)
    measured, names = with_statistics(docs)
    assert measured.columns == [*docs.columns, *names]
    first = measured.where("doc_id = 1").first()
    assert (first["_text"], first["_words"], first["_stat_words"]) == ("mine", 7, 2.0)
    assert drop_copies(docs).columns == docs.columns and {r.copies for r in drop_copies(docs).collect()} == {"c", None}
    replaced = find_copies(docs, F.col("text"))
    assert sorted(replaced.columns) == sorted(docs.columns) and {r.copies.group_size for r in replaced.collect()} == {1}
    mixed = mix_sources(docs, into="Copies")
    assert len(mixed.columns) == len(docs.columns) and {r.Copies.turn for r in mixed.collect()} >= {0}
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert [name.lower() for name in tokens.columns] == [name.lower() for name in docs.columns]
    assert {r.doc_id: (len(r["token_ids"]), r.exact) for r in tokens.collect()} == {1: (2, True), 2: (0, True)}
