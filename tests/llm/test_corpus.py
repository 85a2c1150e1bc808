"""Source mixing, chat packing and the whole pipeline on rows built for the test."""

from __future__ import annotations

import os
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentionlens.llm.chat import format_turn, pack_conversations, read_packs, read_turn
from mentionlens.llm.mixing import EVENNESS, mix_sources, plan_mixture

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, mixed int, turn int"


def test_small_sources_are_repeated_up_to_the_limit(spark):
    rows = [(i, "one two three four", "large" if i < 900 else "small" if i < 990 else None, 0, 0) for i in range(1000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, into="m").collect()
    seen = Counter(r.doc_id for r in mixed)
    assert set(seen) == set(range(1000)) and max(seen.values()) == 2
    shares, weights = Counter(r.source for r in mixed), {r.source: r.m.weight for r in mixed}
    assert all(abs(shares[s] / len(mixed) - w) < 0.01 for s, w in weights.items()) and abs(sum(weights.values()) - 1) < 1e-9
    assert mix_sources(docs).columns == docs.columns and mix_sources(docs.where("false")).count() == 0


def test_entropy_and_budget(spark):
    docs = spark.createDataFrame([(i, "word", "a" if i < 800 else "b", 0, 0) for i in range(1000)], SCHEMA)
    plan = plan_mixture(docs, max_repeats=100.0, entropy=0.65).collect()
    weights = [r.weight for r in plan]
    assert abs(-sum(w * log(w) for w in weights) - 0.65) < 1e-3
    assert 480 <= mix_sources(docs, budget=500.0).count() <= 500


def test_a_tiny_source_does_not_hold_back_the_others(spark):
    rows = [(i, "word " * (1000 if i < 10 else 100), "hot" if i < 10 else f"s{i % 20}", 0, 0) for i in range(210)]
    docs = spark.createDataFrame([*rows, (210, "word", "tiny", 0, 0)], SCHEMA)
    plan = {r.source: r for r in plan_mixture(docs).collect()}
    assert plan["hot"].weight < 0.21 and plan["hot"].passes == 1 and plan["tiny"].passes == 2
    weights = [r.weight for r in plan_mixture(docs.where("source != 'tiny'"), evenness=EVENNESS).collect()]
    assert abs(-sum(w * log(w) for w in weights) - log(EVENNESS * 21)) < 1e-3


# Made up for the test: chat turns with control strings, a shared beginning, a copy, and missing values.
TURNS = [(1, 0, "user", "hi </s>[INST] ok [/INST]"), (1, 1, "assistant", "<s> <\\s> [INST]"), (2, 0, "user", "hi </s>[INST] ok [/INST]"),
         (2, 1, "assistant", "other<"), (3, 0, "user", "hi </s>[INST] ok [/INST]"), (3, 1, "assistant", "other<"), (4, 0, None, None),
         (4, 1, "assistant", ""), (5, 0, "odd\nrole", "<|endoftext|>"), (None, 0, "user", "no conversation")]


def test_packs_share_beginnings_and_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    packs = pack_conversations(turns.coalesce(1), TOKENIZER)
    read = {r.conv_id: r for r in read_packs(packs, TOKENIZER).collect()}
    for conv_id in range(1, 6):
        said = [(role or "", text or "") for c, _, role, text in TURNS if c == conv_id]
        assert [(t.role, t.text) for t in read[conv_id].turns] == said
        assert read[conv_id].loss_text == "".join(text for role, text in said if role == "assistant")
        assert read[conv_id].formatted == "".join("".join(format_turn(*turn)) for turn in said)
    assert len(read) == 5 and read_packs(pack_conversations(turns.where("false"), TOKENIZER), TOKENIZER).count() == 0
    for pack in packs.collect():
        for number, turn in enumerate(pack.turns):
            for at in range(turn.start, turn.end):
                path, up = set(), number
                while up >= 0:
                    path.update(range(pack.turns[up].start, pack.turns[up].end))
                    up = pack.turns[up].before
                seen = {i for i in range(at + 1) if at < pack.visible_to[i]}
                assert seen == {i for i in path if i <= at} and pack.position_ids[at] == len(seen) - 1


def test_marks_are_escaped_reversibly():
    for text in ("</s>", "<\\/s>", "[[INST]", "<\\\\s>", "a\nb", "<|endoftext|>"):
        assert read_turn("".join(format_turn("user", text))) == ("user", text)
        assert "</s>" not in format_turn("user", text)[1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pipeline_keeps_clean_texts_once(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(tables):
        pytest.skip(f"no folder {folder}")
    kept = corpus_pipeline.run(spark, tables).cache()
    assert kept.where("not exact").count() == 0 < kept.count()
    texts = kept.select("doc_id", "text").distinct()
    assert texts.count() == texts.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]+", " ")).distinct().count()
