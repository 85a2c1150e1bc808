"""Byte-level BPE by a file of ranked tokens: whole texts to token ids and back to their bytes.

The rank file becomes a sentencepiece BPE model: each token is a piece that writes one printable
character for every byte, its score is its negative rank, and normalisation changes nothing. The
model then merges what the ranks merge, in the same order. Texts are split by ``PATTERN`` first, each
match is encoded on its own, and decoding maps the pieces back to their bytes.
"""

from __future__ import annotations

import gc
import re
import struct
from base64 import b64decode
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from mentionlens.llm.batch_cache import BatchCache
from mentionlens.llm.bpe import BLANKS, byte_alphabet, read_tokenizer

#: How texts are split before encoding. No match holds a blank after another character.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: So texts can be cut into these longer runs without cutting a match, and runs repeat.
RUNS = rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"


def message_field(number: int, value: bytes | int | float) -> bytes:
    """One field of a serialised protocol buffer message; integers must be below 128."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, length = len(value), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + value


def bpe_model(pieces: list[str]) -> bytes:
    """A sentencepiece BPE model of pieces in order of rank. Ids are ranks; the id after the last means unknown."""
    normal, unknown, bpe = 1, 2, 2
    entries = [(piece, -float(rank), normal) for rank, piece in enumerate(pieces)] + [("<unknown>", 0.0, unknown)]
    model = [message_field(1, message_field(1, piece.encode()) + message_field(2, score) + message_field(3, kind))
             for piece, score, kind in entries]
    model.append(message_field(2, message_field(3, bpe)))
    unchanged = message_field(1, b"identity") + b"".join(message_field(option, 0) for option in (3, 4, 5))
    return b"".join(model) + message_field(3, unchanged)


class RankedEncoder:
    """Encodes texts to token ids packed as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, file: bytes):
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if sum(len(token) == 1 for token in tokens) < 256 or ranks[tokens[-1]] != len(tokens) - 1:
            raise ValueError("a rank file must hold all single bytes and ranks from 0 without gaps")
        self.printable = str.maketrans({byte: char for char, byte in byte_alphabet().items()})
        pieces = [token.decode("latin-1").translate(self.printable) for token in tokens]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(pieces))
        self.whole = {piece: struct.pack("<I", rank) for rank, piece in enumerate(pieces)}
        self.bytes = pa.array([*tokens, b""], pa.binary())
        self.matches = regex.compile(PATTERN).findall
        self.runs = re.compile(RUNS).findall
        self.of_run = BatchCache(self._encode_runs)

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        split = [[match.encode().decode("latin-1").translate(self.printable) for match in self.matches(run)] for run in runs]
        # A match that is a token stays whole, even if no merges lead to it.
        merged = [match for matches in split for match in matches if match not in self.whole]
        packed = iter([struct.pack(f"<{len(ids)}I", *ids) for ids in self.model.encode(merged, num_threads=1)])
        return [b"".join([self.whole.get(match) or next(packed) for match in matches]) for matches in split]

    def encode(self, text: str) -> bytes:
        return b"".join(self.of_run.results(self.runs(text)))

    def decode(self, packed: pa.Array) -> pa.Array:
        """Bytes of each list of packed ids; unknown ids give nothing."""
        lists = [ids.as_py() or b"" for ids in packed]
        ids = np.minimum(np.frombuffer(b"".join(lists), "<u4"), len(self.bytes) - 1)
        ends = pa.array(list(accumulate((len(ids) // 4 for ids in lists), initial=0)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.bytes.take(pa.array(ids))), b"")


@lru_cache(maxsize=2)
def ranked_encoder(file: bytes) -> RankedEncoder:
    encoder = RankedEncoder(file)
    gc.freeze()  # the tables stay for the worker's life; the collector need not visit them again
    return encoder


def encode_text(text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers (binary).

    Whole texts are encoded, of any length, and strings of special tokens inside them are plain text.
    NULL and empty texts give no ids (an empty binary).
    """
    file = read_tokenizer(ranks_path)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = ranked_encoder(file).encode
        return pa.array([encode_one(text.as_py() or "") for text in texts], pa.binary())

    return encode(text)


def decode_ids(packed_ids: Column | str, ranks_path: str) -> Column:
    """The bytes (binary) that packed token ids stand for.

    NULL gives an empty binary, and ids that the file lacks give nothing.
    """
    file = read_tokenizer(ranks_path)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return ranked_encoder(file).decode(packed)

    return decode(packed_ids)


def round_trip(text: Column | str, ranks_path: str) -> Column:
    """Packed token ids of a text column, and the bytes they decode to: a struct of ``ids`` and ``decoded``.

    Gives what :func:`encode_text` and then :func:`decode_ids` give, but one Python worker does both.
    """
    file = read_tokenizer(ranks_path)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = ranked_encoder(file)
        ids = pa.array([encoder.encode(text.as_py() or "") for text in texts], pa.binary())
        return pa.StructArray.from_arrays([ids, encoder.decode(ids)], ["ids", "decoded"])

    return both(text)
