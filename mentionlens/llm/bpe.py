"""Byte-pair encoding and decoding of whole texts, equal to a tokenizer file's own result.

A piece of text is encoded by dynamic programming over its prefixes. Every prefix of a piece has one
last token under the merge rules. An automaton over the vocabulary lists the tokens that end at each
position; the one that fits is the one whose boundary with the last token of the remaining prefix no
merge would cross. Following the last tokens back from the end gives the ids. The time is linear in
the length of a piece, however long, and results of common pieces are kept by each worker.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain
from math import inf
from pathlib import Path
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries that a worker's cache holds at most.
CACHE_ENTRIES = 900_000
#: Unicode's White_Space characters, as a regex class body.
BLANKS = r"\t-\r \x85\xa0  -     　"


@lru_cache(maxsize=None)
def letters_and_numbers() -> tuple[str, str]:
    """Regex class bodies for the Unicode letters and numbers."""
    bodies = []
    for major in "LN":
        member = np.fromiter((category(chr(c))[0] == major for c in range(0x110000)), bool)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], member.view(np.int8), [0]))))
        bodies.append("".join(f"\\U{lo:08x}-\\U{hi - 1:08x}" for lo, hi in edges.reshape(-1, 2)))
    return bodies[0], bodies[1]


def byte_alphabet() -> dict[str, str]:
    """The printable characters that tokenizer files write for bytes, mapped to the bytes as Latin-1."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class Cache(dict):
    """Keeps what ``compute`` gives for a key, in bounded memory.

    When half of the entries are new, the older half goes, except for what is still asked for.
    """

    def __init__(self, compute, entries: int = CACHE_ENTRIES):
        self.compute, self.half, self.older = compute, entries // 2, {}

    def __missing__(self, key):
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class Followers(dict):
    """For one token, whether each token met after it so far stays apart from it."""

    def __init__(self, apart, left: int | None):
        self.apart, self.left = apart, left

    def __missing__(self, right: int) -> bool:
        value = self[right] = self.apart(self.left, right)
        return value


class MergeTable:
    """The merge rules of a byte-level tokenizer file, ready to encode single pieces."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model, alphabet = spec["model"], byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.end = "\u0100" if suffix else ""  # stands for the suffix, which no byte can be

        def as_bytes(token: str) -> str:
            ends = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if ends else token
            return "".join(map(alphabet.__getitem__, body)) + self.end * ends

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.text = {i: as_bytes(t) for t, i in vocab.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[left + right], (*pair, rank))
        self.automaton = ahocorasick.Automaton()
        for token, text in self.text.items():
            if token in self.parts or len(text.removesuffix(self.end)) == 1:
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()
        self.edges = (Cache(lambda t: self._edge(t, 0)), Cache(lambda t: self._edge(t, 1)))
        self.after = Cache(lambda left: Followers(self._apart, left), 20_000)
        self.at_start = Followers(lambda left, right: True, None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at one end of a token while it is built, each with the merge rank that absorbs it."""
        line, absorbed = [], inf
        while True:
            line.append((token, absorbed))
            if token not in self.parts:
                return line[::-1]
            *halves, absorbed = self.parts[token]
            token = halves[side]

    def _apart(self, left_token: int, right_token: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across them comes before those inside."""
        left, right = self.edges[1][left_token], self.edges[0][right_token]
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = left[i], right[j]
            across = self.rank.get((a, b), inf)
            if across < a_goes and across <= b_goes:  # of equal merges the leftmost comes first
                return False
            if a_goes == b_goes == inf:
                return True
            if a_goes <= b_goes:
                i += 1
            else:
                j += 1

    def encode(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece."""
        piece = (piece if piece.isascii() else piece.encode().decode("latin-1")) + self.end
        last: list = [None] * (len(piece) + 1)  # the last token of each prefix, with its length
        follow = [self.at_start] * (len(piece) + 1)  # which tokens may come after it
        after = self.after
        for at, found in self.automaton.iter(piece):
            at += 1
            if last[at] is None:
                token, size = found
                if follow[at - size][token]:
                    last[at], follow[at] = found, after[token]
        ids, at = [], len(piece)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return tuple(reversed(ids))


class TextEncoder:
    """Encodes whole texts with a tokenizer file that splits them into words, numbers and signs."""

    def __init__(self, file: bytes):
        self.table = MergeTable(file)
        letter, number = letters_and_numbers()
        self.pieces = re.compile(
            rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{BLANKS}{letter}{number}]+"
            rf"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
        ).findall
        # No piece holds a blank after another character, so a run without blanks can be kept whole.
        self.runs = re.compile(rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+").findall
        self.special = re.compile(f"({'|'.join(map(re.escape, self.table.special)) or '(?!)'})")
        self.of_run = Cache(self._encode_run)

    def _encode_run(self, run: str) -> tuple[int, ...]:
        pieces = self.pieces(run)
        if len(pieces) == 1:
            return self.table.encode(run)
        return tuple(chain.from_iterable(map(self.of_run.__getitem__, pieces)))  # a piece is a run, too

    def encode(self, text: str, ids: array) -> None:
        """Appends the token ids of a text; strings of special tokens inside it become those tokens."""
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(self.table.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.of_run.__getitem__, self.runs(part))))


@lru_cache(maxsize=2)
def text_encoder(file: bytes) -> TextEncoder:
    encoder = TextEncoder(file)
    gc.freeze()  # the tables stay for the worker's life; the collector need not visit them again
    return encoder


def bytes_by_id(table: MergeTable) -> pa.Array:
    """Bytes by token id; ids without a token, and one entry after the last, are empty."""
    known = {i: t.encode("latin-1") for i, t in table.text.items()}
    known |= {i: t.encode() for t, i in table.special.items()}
    return pa.array([known.get(i, b"") for i in range(max(known) + 2)], pa.binary())


@lru_cache(maxsize=2)
def token_bytes(file: bytes) -> pa.Array:
    return bytes_by_id(MergeTable(file))


@lru_cache(maxsize=2)
def encoder_and_bytes(file: bytes) -> tuple[TextEncoder, pa.Array]:
    encoder = text_encoder(file)
    return encoder, bytes_by_id(encoder.table)


def encode_texts(texts: pa.Array, encoder: TextEncoder) -> pa.Array:
    ids, ends = array("i"), [0]
    for text in texts:
        encoder.encode(text.as_py() or "", ids)
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def decode_lists(lists: pa.Array, words: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    ids = np.where((ids < 0) | (ids >= len(words)), len(words) - 1, ids)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_pylist()
    ends = pa.array(list(accumulate(sizes, initial=0)), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, words.take(pa.array(ids))), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.as_py().decode(errors="replace") for text in joined], pa.string())


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's content; it travels to the workers with the function that uses it."""
    return Path(path).read_bytes()


def encode_text(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids (array of int) of a text column under a byte-level BPE tokenizer file.

    Whole texts are encoded, of any length. NULL and empty texts give an empty array.
    """
    file = read_tokenizer(tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, text_encoder(file))

    return encode(text)


def round_trip(text: Column | str, tokenizer_path: str) -> Column:
    """Token ids of a text column, and the text that they decode to: a struct of ``ids`` and ``decoded``.

    Gives what :func:`encode_text` and then :func:`decode_tokens` give. Those two run in separate Python
    workers, each with its own tables and cache; this takes one worker for both.
    """
    file = read_tokenizer(tokenizer_path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        encoder, words = encoder_and_bytes(file)
        ids = encode_texts(texts, encoder)
        return pa.StructArray.from_arrays([ids, decode_lists(ids, words)], ["ids", "decoded"])

    return both(text)


def decode_tokens(token_ids: Column | str, tokenizer_path: str) -> Column:
    """Text of a column of token ids, special tokens included.

    NULL gives an empty text, unknown ids give nothing, and bytes that are not UTF-8 give U+FFFD.
    """
    file = read_tokenizer(tokenizer_path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, token_bytes(file))

    return decode(token_ids)
