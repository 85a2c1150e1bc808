"""BPE by ranked tokens against the tiktoken library."""

from __future__ import annotations

import os
from base64 import b64decode, b64encode

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mentionlens.llm.ranked_bpe import PATTERN, RankedEncoder, decode_ids, encode_text, round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
with open(PATH, "rb") as opened:
    FILE = opened.read()
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
    b64decode(token): int(rank) for token, rank in map(bytes.split, FILE.splitlines())})
ENCODER = RankedEncoder(FILE)

# Made up for the test: control strings, odd blanks, repeats and very long words.
TEXTS = [None, "", " ", "a", "  two  blanks \n\n\tend ", "it's ΑΣ 12½ naïve\x1cx\x00", "<|endoftext|> <unknown>", "aaaaaaa" * 3000,
         "é" * 500 + "日本語 texts", "the same", "the same"]


def expected(text: str | None) -> list[int]:
    return LIBRARY.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    encoded = docs.withColumn("packed", encode_text("text", PATH))
    rows = encoded.select("*", decode_ids("packed", PATH).alias("back"), round_trip("text", PATH).alias("both")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(row.packed, "<u4").tolist() == expected(row.text)
        assert bytes(row.back) == (row.text or "").encode() and row.ids == "x"
        assert (row.both.ids, row.both.decoded) == (row.packed, row.back)


def test_empty_tables_and_unknown_ids(docs, spark):
    assert docs.where("false").select(round_trip("text", PATH)).count() == 0
    rows = spark.createDataFrame([(b"\xff\xff\xff\x7f",), (None,)], "packed binary").select(decode_ids("packed", PATH))
    assert [bytes(row[0]) for row in rows.collect()] == [b"", b""]


def test_a_token_that_no_merges_reach_is_found_as_a_whole_match():
    tokens = [bytes([byte]) for byte in range(256)] + [b"abc"]
    encoder = RankedEncoder(b"\n".join(b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)))
    assert np.frombuffer(encoder.encode("abc abcd"), "<u4").tolist() == [256, 32, 97, 98, 99, 100]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"], max_codepoint=0x2FFF), max_size=60))
def test_any_text(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == expected(text)
