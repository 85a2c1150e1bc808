"""BPE encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mentionlens.llm.bpe import TextEncoder, decode_tokens, encode_text, round_trip
from mentionlens.llm.token_counts import LengthEncoder, count_tokens

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))

# Made up for the test: control strings, odd blanks, repeats and a very long word.
TEXTS = [None, "", " ", "a", "  two  blanks \n\n\tend ", "it's ΑΣ ΟΔΟΣ 12½ naïve\x1cx", "<|endoftext|> in <|endoftext|>",
         "aaaaaaa" * 3000, "é" * 500 + "日本語 texts", "the same", "the same"]


def ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    encoded = docs.withColumn("tokens", encode_text("text", BYTES))
    for row in encoded.withColumn("back", decode_tokens("tokens", BYTES)).collect():
        assert row.tokens == ids(BYTES, row.text)
        assert row.back == (row.text or "") and row.ids == "x"


def test_one_worker_gives_the_same_ids_and_texts(docs):
    for row in docs.select("text", round_trip("text", BYTES).alias("made")).select("text", "made.*").collect():
        assert (row.ids, row.decoded) == (ids(BYTES, row.text), row.text or "")


def test_counts_equal_the_library(docs):
    for row in count_tokens(docs, WORDS).collect():
        assert row.n_tokens == len(ids(WORDS, row.text))


def test_empty_tables(docs):
    none = docs.where("false")
    assert none.select(encode_text("text", BYTES)).count() == 0 == count_tokens(none, WORDS).count()


def test_undecodable_and_unknown_ids(spark):
    rows = spark.createDataFrame([([10_000_000],), ([],), (None,), ([222],)], "ids array<int>")
    assert [r[0] for r in rows.select(decode_tokens("ids", BYTES)).collect()] == ["", "", "", "�"]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"], max_codepoint=0x2FFF), max_size=60))
def test_any_text(text):
    from array import array

    found = array("i")
    ANY[0].encode(text, found)
    assert found.tolist() == ANY[2].encode(text, add_special_tokens=False).ids
    assert ANY[1].count(text) == len(ANY[3].encode(text, add_special_tokens=False).ids)


with open(BYTES, "rb") as one, open(WORDS, "rb") as other:
    ANY = TextEncoder(one.read()), LengthEncoder(other.read()), Tokenizer.from_file(BYTES), Tokenizer.from_file(WORDS)
