"""SimHash fingerprints against an independent computation."""

from __future__ import annotations

import re

import xxhash

from mentionlens.llm.simhash import near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    # Made up for the test: odd blanks, capitals outside A-Z, repeats, and too few words.
    texts = [None, "", " \t", "One", "two Words", "Ä B\x0bc d", "a b c a b c a b c", "no\xa0break here now then", "x " * 500 + "y z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.id: row.print & (1 << 64) - 1 for row in near_duplicates(docs, shingle_words=3, distance=2).collect()}
    assert found == {i: fingerprint(text) for i, text in enumerate(texts)}
