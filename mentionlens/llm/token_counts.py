"""Token counts of whole texts under a lower-casing word BPE tokenizer file.

Lookups have two tiers. A first pass counts written words (pre-tokens between blanks) inside each task;
only each task's short list of frequent ones is merged, into a table of lengths that every worker gets.
The second pass adds up lengths from that table and encodes the words it lacks, keeping their lengths in
the worker. No pre-token of a text is shuffled, and the table only affects speed, never a count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.bpe import BLANKS, Cache, MergeTable, letters_and_numbers, read_tokenizer

#: Entries of the table that is sent to every worker; a written word takes tens of bytes.
TABLE_WORDS = 50_000
#: A task reports the words that make up at least this share of its words, so 20,000 at most.
REPORTED_SHARE = 1 / 20_000
#: Distinct words that a task counts at once; beyond that it forgets those seen once.
COUNTED_WORDS = 1_000_000


class LengthEncoder:
    """Counts the tokens of texts; strings of special tokens inside a text count as those tokens."""

    def __init__(self, file: bytes, frequent: tuple[tuple[str, int], ...] = ()):
        self.table = MergeTable(file)
        letter, number = letters_and_numbers()
        self.pieces = re.compile(
            rf"'(?:[stmd]|re|ve|ll)|[{letter}]+|[{number}]|[^{BLANKS}{letter}{number}]+"
        ).findall
        self.special = re.compile("|".join(map(re.escape, self.table.special)) or "(?!)")
        self.missing = Cache(self._count_word)
        self.frequent = dict(frequent)

    def _count_word(self, word: str) -> int:
        pieces = self.pieces(word)
        if len(pieces) == 1:
            return len(self.table.encode(word))
        return sum(map(self.missing.__getitem__, pieces))

    def count(self, text: str) -> int:
        total = 0
        if "<" in text or not text.isascii():
            text, total = self.special.subn(" ", text)
        frequent, missing = self.frequent.get, self.missing
        return total + sum([frequent(word) or missing[word] for word in words(text)])


#: Separators that str.split() takes for blanks though tokenizers don't.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
not_blank = re.compile(f"[^{BLANKS}]+").findall


def words(text: str) -> list[str]:
    """The written words of a text, normalised as the tokenizer does: NFC, then lower case letter by letter."""
    if not text.isascii():
        text = normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    return not_blank(text) if CONTROL_SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def length_encoder(file: bytes, frequent: tuple[tuple[str, int], ...]) -> LengthEncoder:
    return LengthEncoder(file, frequent)


def frequent_words(docs: DataFrame, text: str = "text", limit: int = TABLE_WORDS) -> DataFrame:
    """The most frequent written words of all texts, with counts: one short list per task, merged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for value in batch.column(0):
                found = words(value.as_py() or "")
                total += len(found)
                counts.update(found)
                if len(counts) > COUNTED_WORDS:
                    counts = Counter({word: n for word, n in counts.items() if n > 1})
                    if len(counts) > COUNTED_WORDS // 2:
                        counts = Counter(dict(counts.most_common(COUNTED_WORDS // 4)))
        often = [(word, n) for word, n in counts.items() if n > 1 and n >= total * REPORTED_SHARE]
        if often:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*often)], ["word", "n"])

    found = docs.select(text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text (long); NULL and empty texts have none.

    All other columns stay as they are. Repeated rows are counted each.
    """
    file = read_tokenizer(tokenizer_path)
    encoder = LengthEncoder(file)
    frequent = tuple((row.word, encoder.count(row.word)) for row in frequent_words(docs, text).collect())
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        known = length_encoder(file, table.value)
        return pa.array([known.count(value.as_py() or "") for value in texts], pa.int64())

    return docs.withColumn(into, count(docs[text]))


def n_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
