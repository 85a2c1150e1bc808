"""Exact and near copies against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from mentionlens.llm.components import connected_components
from mentionlens.llm.exact_dedup import blanks_as_one_space, drop_copies, find_copies
from mentionlens.llm.simhash import component_ids, drop_near_duplicates, fingerprint_of, near_duplicates, trie_pairs

LONG = "word " * 3000
# Made up for the test: copies that differ in blanks, late differences, one id for two texts, repeated rows.
ROWS = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, LONG + "x"), (8, LONG + "y"), (7, LONG + "x"), (1, None), (2, ""), (None, ""),
        (None, "alone"), (6, "a" * 64), (10, "a" * 64), (11, "a" * 65), (12, "same"), (12, "same"), (12, "other")]
SCHEMA = "doc_id long, text string, copies int, `row` int, number int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, 1, 2, 3) for i, text in ROWS], SCHEMA)


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_of_equal_texts(docs):
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(normalised(text), []).append(doc_id)
    found = find_copies(docs, blanks_as_one_space(docs["text"]), keep=["doc_id", "text"]).collect()
    assert len(found) == len(ROWS)
    for row in found:
        group = groups[normalised(row.text)]
        assert row.copies.group_size == len(group)
        assert row.copies.keep_id == min((i for i in group if i is not None), default=None)
    assert sorted(normalised(r.text) for r in found if r.copies.kept) == sorted(groups)


def test_one_row_of_each_group_stays_with_all_columns(docs):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({normalised(text) for _, text in ROWS})
    assert drop_copies(docs.where("false")).count() == 0


def test_trie_pairs_equal_all_pairs():
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 40, dtype=np.uint64)
    near = base[random.integers(0, 40, 600)] ^ (np.uint64(1) << random.integers(0, 64, 600, dtype=np.uint64))
    values = np.unique(np.concatenate((base, near, random.integers(0, 2**63, 500, dtype=np.uint64))))
    left, right = values[::2].copy(), values[1::2].copy()
    found = {pair for a, b in trie_pairs(left, right, 2) for pair in zip(a.tolist(), b.tolist())}
    assert found == {(a, b) for a in left.tolist() for b in right.tolist() if (a ^ b).bit_count() <= 2}


def test_components_follow_chains_of_near_prints(spark):
    chain = [sum(3 << 2 * i for i in range(n)) for n in range(20)]  # each two bits from the next
    rows = [(100 - i, value) for i, value in enumerate(chain)] + [(1, 0x7000_0000_0000_0000), (2, 0x7000_0000_0000_0000)]
    found = component_ids(spark.createDataFrame(rows, "id long, print long"), 2).collect()
    assert {r.id: r.component_id for r in found} == {i: 81 if i > 2 else 1 for i, _ in rows}


def test_long_paths_become_stars(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long").repartition(16)
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_fingerprints_and_kept_documents(docs, spark):
    assert fingerprint_of(" \t") == 0 and fingerprint_of("One TWO three") == fingerprint_of("one two  three")
    found = near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.root for r in found})
    assert near_duplicates(docs.where("false")).count() == 0 == drop_near_duplicates(docs.where("false")).count()
