"""Alignment of two tokenizers over a corpus: which tokens end together, and how often each pair does.

Texts are cut where both tokenizers always cut, and each piece is aligned once. For blocks of documents,
every pair of tokens then gets compressed bitmaps of the documents that link it: one of the documents at
all, and one for each binary digit of how often beyond once. Blocks hold different documents, so the
bitmaps of a pair are merged by adding what they count, without bringing them together. At last each
pair's score travels back along its bitmaps to the documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionlens.llm.batch_cache import BatchCache
from mentionlens.llm.bpe import BLANKS, byte_alphabet, read_tokenizer
from mentionlens.llm.stored import stored

#: Links that a block of documents holds at most, unless one document alone has more.
BLOCK_LINKS = 1 << 22
#: Documents that a block holds at most; their places fit 16 bits.
BLOCK_DOCUMENTS = 1 << 16


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model that puts a space first (B)."""

    def __init__(self, a_file: bytes, b_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True  # their strings inside texts are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        alphabet = byte_alphabet()
        self.a_bytes = {i: "".join(alphabet.get(c, c) for c in token).encode("latin-1", "replace")
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        ids = range(max(max(self.a_bytes), len(pieces)) + 1)
        self.names = np.array([f"{i}{sign}" for sign in ",|;" for i in ids], object)  # as they stand before each sign
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            self.pieces = lambda text: [text]
        else:  # neither tokenizer has a token with a space after another character, so each word starts anew
            self.pieces = re.compile(rf"(?<=[^{BLANKS}])(?= .)", re.DOTALL).split
        self.aligned = BatchCache(self._align, entries=450_000)

    def _align(self, pieces: list[str]) -> list[tuple | None]:
        """For each piece its tokens in A and B, groups as text, and linked pairs; None if tokens don't give its bytes.

        All pieces are aligned as one text, since each starts and ends with a place where both tokenizers cut.
        """
        a_lists = [found.ids for found in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        b_lists = self.b.encode([piece[1:] for piece in pieces], num_threads=1)
        (a, a_ends, a_at, a_text), (b, b_ends, b_at, b_text) = _flat(a_lists, self.a_bytes), _flat(b_lists, self.b_bytes)
        at = np.cumsum([0, *(len(piece.encode()) for piece in pieces)])
        if not (a_text == b_text == "".join(pieces).encode() and (a_ends[a_at] == at).all() and (b_ends[b_at] == at).all()):
            half = len(pieces) // 2
            return self._align(pieces[:half]) + self._align(pieces[half:]) if half else [None]

        # Ends have a zero before them, so the places of shared ends are also numbers of tokens up to there.
        _, a_cut, b_cut = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_last[a_cut[1:] - 1] = b_last[b_cut[1:] - 1] = True
        # A group's tokens of A are written first: after those of B in earlier groups, before those in its own.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.repeat(b_cut[:-1], np.diff(a_cut))] = self.names[a + a_last * len(self.names) // 3]
        written[np.arange(len(b)) + np.repeat(a_cut[1:], np.diff(b_cut))] = self.names[b + b_last * 2 * len(self.names) // 3]
        written, links = written.tolist(), (a[a_last] * len(self.b_bytes) + b[b_last]).tobytes()
        edges = zip(pairwise((a_at + b_at).tolist()), pairwise((8 * np.searchsorted(a_cut, a_at)).tolist()))
        return [(len(of_a), len(of_b), "".join(written[start:end])[:-1], links[first:last])
                for of_a, of_b, ((start, end), (first, last)) in zip(a_lists, b_lists, edges)]

    def align(self, text: str | None) -> tuple[int, int, str, bytes]:
        """As for a piece, for a whole text with a space before it; all zero or empty if the bytes differ."""
        found = list(self.aligned.results(self.pieces(" " + text))) if text else []
        if not found or None in found:
            return 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found)
        return sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


def _flat(lists: list[list[int]], words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """All tokens of several lists, their byte ends after a zero, how many tokens come before each list, and their bytes."""
    tokens = list(chain.from_iterable(lists))
    parts = [words[token] for token in tokens]
    return (np.array(tokens, np.int64), np.cumsum([0, *map(len, parts)]), np.cumsum([0, *map(len, lists)]), b"".join(parts))


@lru_cache(maxsize=1)
def aligner(a_file: bytes, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def bitmaps(keys: np.ndarray, layer: int, n_documents: int) -> list[pa.Array]:
    """Columns pair, layer, dense and bits for sorted keys that join a pair and a document's place in its block.

    Few documents are written as a list of 16-bit places, many as one bit for each document.
    """
    pairs, starts, sizes = np.unique(keys // BLOCK_DOCUMENTS, return_index=True, return_counts=True)
    places = (keys % BLOCK_DOCUMENTS).astype("<u2")
    dense, packed, bits = sizes * 16 > n_documents, places.tobytes(), []
    for many, start, end in zip(dense.tolist(), starts.tolist(), (starts + sizes).tolist()):
        if many:
            member = np.zeros(n_documents, bool)
            member[places[start:end]] = True
            bits.append(np.packbits(member).tobytes())
        else:
            bits.append(packed[2 * start:2 * end])
    return [pa.array(pairs), pa.array(np.full(len(pairs), layer, np.int32)), pa.array(dense), pa.array(bits, pa.binary())]


def pair_bitmaps(links: list[bytes]) -> Iterator[list[pa.Array]]:
    """Bitmaps of each linked pair over the documents of a block, given each document's packed pairs.

    Layer 0 has the documents that link a pair; layer n has those whose further links have 2 ** (n - 1) in their number.
    """
    places = np.repeat(np.arange(len(links)), [len(packed) // 8 for packed in links])
    keys, times = np.unique(np.frombuffer(b"".join(links), np.int64) * BLOCK_DOCUMENTS + places, return_counts=True)
    yield bitmaps(keys, 0, len(links))
    further = times - 1
    for digit in range(int(further.max(initial=0)).bit_length()):
        yield bitmaps(keys[further >> digit & 1 == 1], digit + 1, len(links))


FOUND = "struct<n_a:long,n_b:long,n_groups:long,groups:string>"


def index_blocks(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Rows of documents with their place in a block, and after them the rows of the block's bitmaps."""
    names = ["doc", "found", "block", "place", "pair", "layer", "dense", "bits"]
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
    block, links, n_links = TaskContext.get().partitionId() << 32, [], 0
    align = aligner(*files).align

    def rows_of_bitmaps() -> Iterator[pa.RecordBatch]:
        for columns in pair_bitmaps(links):
            n = len(columns[0])
            empty = [pa.nulls(n, doc.type), pa.nulls(n, found.type), pa.array(np.full(n, block)), pa.nulls(n, pa.int32())]
            yield pa.RecordBatch.from_arrays(empty + columns, names)

    for batch in batches:
        made, at = [], []
        doc, texts = batch.columns
        found = pa.array([], pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string())]))
        ready = []
        for text in texts:
            n_a, n_b, groups, packed = align(text.as_py())
            if links and (n_links + len(packed) // 8 > BLOCK_LINKS or len(links) == BLOCK_DOCUMENTS):
                ready.extend(rows_of_bitmaps())
                block, links, n_links = block + 1, [], 0
            at.append((block, len(links)))
            made.append({"n_a": n_a, "n_b": n_b, "n_groups": len(packed) // 8, "groups": groups})
            links.append(packed)
            n_links += len(packed) // 8
        blocks, places = zip(*at) if at else ((), ())
        columns = [doc, pa.array(made, found.type), pa.array(blocks, pa.int64()), pa.array(places, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns + [pa.nulls(len(doc), kind) for kind in kinds], names)
        yield from ready
    if links:
        yield from rows_of_bitmaps()


def count_pairs(index: DataFrame, n_b: int) -> DataFrame:
    """Per linked pair: its tokens ``a`` and ``b``, the ``documents`` that link it, and its ``links``."""
    times = F.pow(F.lit(2), F.greatest(F.col("layer") - 1, F.lit(0))).cast("long")
    documents = F.when(F.col("dense"), F.bitmap_count("bits")).otherwise(F.octet_length("bits") / 2).cast("long")
    counted = index.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("layer") == 0, documents)).alias("documents"), F.sum(documents * times).alias("links"))
    b = F.col("pair") % n_b
    return counted.select("pair", ((F.col("pair") - b) / n_b).cast("long").alias("a"), b.alias("b"), "documents", "links")


def add_scores(block: pa.Table) -> pa.Table:
    """The documents of a block, each with the scores of all pairs that it links."""
    doc_rows = block.filter(block["place"].is_valid())
    scored = block.filter(block["place"].is_null())
    n = len(doc_rows)
    totals = np.zeros((3, n), np.int64)  # links, those that are best, counts
    times = np.left_shift(1, np.maximum(scored["layer"].to_numpy() - 1, 0).astype(np.int64))
    values = np.stack([times, times * scored["best"].to_numpy(), times * scored["links"].to_numpy()])
    dense = scored["dense"].to_numpy()
    bits = scored["bits"].to_pylist()
    for i in np.flatnonzero(dense).tolist():
        totals += values[:, i:i + 1] * np.unpackbits(np.frombuffer(bits[i], np.uint8), count=n)
    few = np.flatnonzero(~dense)
    lists = [bits[i] for i in few.tolist()]
    places, sizes = np.frombuffer(b"".join(lists), "<u2"), [len(packed) // 2 for packed in lists]
    for total, value in zip(totals, values[:, few]):
        np.add.at(total, places, np.repeat(value, sizes))
    of_doc = totals[:, doc_rows["place"].to_numpy()]
    return pa.table([doc_rows["doc"], doc_rows["found"], *map(pa.array, of_doc)], ["doc", "found", "n_links", "n_best", "count_sum"])


def align_documents(docs: DataFrame, a_path: str, b_path: str, text: str = "text", into: str = "aligned",
                    groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Adds a struct that tells how two tokenizers cut each whole text, and how usual its token pairs are.

    A is a byte-level BPE file, B a sentencepiece model; both see the text with a space before it. Its fields:
    ``n_a`` and ``n_b``, the tokens; ``n_groups``, the parts between places where both have a token end; ``groups``,
    the ids of each part as ``a1,a2|b1;a3|b2`` or what the function ``groups`` makes of that; ``n_links``, the pairs
    of tokens that end together; ``count_sum``, how many links of the corpus have the same pair, added up over the
    document's links; and ``n_best``, its links with the most frequent partner of their B token, ties included.

    Texts that are NULL, empty, or not given back by the tokens of both have zeros and no groups, and count for no
    pair. Repeated rows count each. All columns stay but for the text itself and one named like ``into``.
    """
    spark, files = docs.sparkSession, (read_tokenizer(a_path), read_tokenizer(b_path))
    n_b = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    kept = [docs[name] for name in docs.columns if name.lower() not in (into.lower(), text.lower())]
    rows = docs.select(F.struct(*kept).alias("doc"), docs[text].alias("text"))
    columns = f"found {FOUND}, block long, place int, pair long, layer int, dense boolean, bits binary"
    schema = spark.createDataFrame([], columns).schema
    schema = type(schema)([rows.schema["doc"], *schema.fields])
    schema["doc"].nullable = True
    index = rows.mapInArrow(partial(index_blocks, files=files), schema)
    index = stored(index.withColumn("found", F.col("found").withField("groups", groups(F.col("found.groups")))), "alignment")

    pairs = count_pairs(index, n_b)
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))  # at most one row for each token of B
    scores = pairs.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    told = index.drop("doc", "found").where("pair is not null").join(scores, "pair")
    blocks = index.where("place is not null").unionByName(told, allowMissingColumns=True)
    out = type(schema)([schema["doc"], schema["found"]]).add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    done = blocks.groupBy("block").applyInArrow(add_scores, out)
    return done.select("doc.*", F.struct("found.*", "n_links", "n_best", "count_sum").alias(into))
