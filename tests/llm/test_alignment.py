"""Alignment of two tokenizers against a direct computation on all token pairs."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from mentionlens.llm import alignment
from mentionlens.llm.bpe import byte_alphabet

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up for the test: odd blanks, control strings, signs that a model takes for blanks, and repeats.
TEXTS = [None, "", " ", "a", "  two  blanks \n\n\tend ", "it's naïve\x00 日本語 ½", "<|endoftext|> in </s> texts", "a▁b", "x　 y  z",
         "the same words and the same words " * 40, "the same", "the same", "of the same\nlines\n of  lines", "\n", " \n x", "é" * 300]


def tokens_with_ends(text: str) -> tuple[list, list]:
    """Pairs of id and byte offset of the end, for both tokenizers; none if the bytes differ."""
    a, b, alphabet = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_alphabet()
    a.encode_special_tokens = True
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = ["".join(alphabet[c] for c in a.id_to_token(i)).encode("latin-1") for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    return tuple(list(zip(ids, accumulate(map(len, parts)))) for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)))


def expected() -> list[tuple]:
    found = [tokens_with_ends(text or "") for text in TEXTS]
    links = [[(x, y) for x, x_end in a for y, y_end in b if x_end == y_end] for a, b in found]
    counts = Counter(pair for of_text in links for pair in of_text)
    most = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    rows = []
    for (a, b), of_text in zip(found, links):
        groups, start = [], 0
        for end in sorted({end for _, end in a} & {end for _, end in b}):
            groups.append("|".join(",".join(str(i) for i, at in side if start < at <= end) for side in (a, b)))
            start = end
        rows.append((len(a), len(b), len(groups), ";".join(groups), len(of_text), sum(counts[p] == most[p[1]] for p in of_text),
                     sum(counts[p] for p in of_text)))
    return rows


@pytest.mark.parametrize("block_links", [alignment.BLOCK_LINKS, 3])
def test_equals_a_direct_computation(spark, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    docs = spark.createDataFrame([(i, text, 7, "x") for i, text in enumerate(TEXTS)], "id int, text string, pair int, aligned string")
    rows = alignment.align_documents(docs.repartition(3), A, B).orderBy("id").collect()
    assert [tuple(row.aligned) for row in rows] == expected()
    assert [(row.id, row.pair) for row in rows] == [(i, 7) for i in range(len(TEXTS))]


def test_counts_of_documents(spark):
    links = [b"".join(n.to_bytes(8, "little") for n in pairs) for pairs in ([5, 5, 5, 9], [], [5], [9, 9] * 9)]
    rows = [tuple(value.as_py() for value in row) for layer in alignment.pair_bitmaps(links) for row in zip(*layer)]
    index = spark.createDataFrame(rows, "pair long, layer int, dense boolean, bits binary")
    counted = {row.pair: (row.a, row.b, row.documents, row.links) for row in alignment.count_pairs(index, 4).collect()}
    assert counted == {5: (1, 1, 2, 4), 9: (2, 1, 2, 19)}


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "id int, text string"), A, B).count() == 0
