"""SimHash near-duplicates: fingerprints of word shingles, joined with themselves over a binary trie.

The distinct fingerprints form a binary trie. The self-join starts with the pair (root, root) and goes
down bit by bit: each pair of nodes leads to the pairs of their children, differing bits add up, and a
pair over the allowed distance is dropped with everything below it.

To share the work, the trie is first cut into subtrees of bounded size. Each pair of subtrees whose
leading bits are close enough is one group of a shuffle, and its task goes down that pair only. A task
returns a spanning forest of the links it finds, and the forests are joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.components import connected_components, spanning_forest
from mentionlens.llm.stored import stored

#: Fingerprints in one subtree of the trie, or a 32,768th of all if that is more.
SUBTREE = 4096
#: Bits by which a subtree that is too large is split.
SPLIT_BITS = 3
#: Node pairs that a task follows at once.
NODE_PAIRS = 1 << 18
BITS = 64


def fingerprint_of(text: str, shingle_words: int = 3) -> int:
    """64-bit majority vote over the XXH64 hashes of a text's word shingles, each repeat counted."""
    words = text.encode().lower().split()  # bytes: only A-Z change case, only ASCII blanks separate
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    starts.append(at)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, starts[size:])], ">u8")
    votes = np.zeros(BITS, np.int64)
    for some in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[some : some + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes())


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text, as a long with the same 64 bits.

    Upper-case ASCII letters count as lower case. A text of fewer words than a shingle is one shingle; a
    text without words, or NULL, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint_of(t.as_py() or "", shingle_words) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return compute(text)


def trie_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs from two sorted arrays of distinct 64-bit values within a Hamming distance, in blocks.

    A trie node is a range of an array. A block of node pairs goes down one bit at a time; pairs of a few
    values each are compared directly.
    """
    blocks = [(0, np.array([[0, len(left), 0, len(right), 0]]))]
    while blocks:
        bit, nodes = blocks.pop()
        low, high, low2, high2, differ = nodes.T
        few = (high - low) * (high2 - low2) <= (16 if bit < BITS else np.inf)
        if few.any():
            width = (high2 - low2)[few]
            counts = (high - low)[few] * width
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            width = np.repeat(width, counts)
            a, b = left[np.repeat(low[few], counts) + at // width], right[np.repeat(low2[few], counts) + at % width]
            near = np.bitwise_count(a ^ b) <= distance
            yield a[near], b[near]
        low, high, low2, high2, differ = nodes[~few].T
        if not len(low):
            continue
        below = np.uint64(BITS - 1 - bit)
        cut, cut2 = (  # where each node's child for a one begins
            np.clip(np.searchsorted(side, ((side[first] >> below) | np.uint64(1)) << below), first, last)
            for side, first, last in ((left, low, high), (right, low2, high2)))
        nodes = np.concatenate([np.stack(pair, 1) for pair in (
            (low, cut, low2, cut2, differ), (cut, high, cut2, high2, differ),
            (low, cut, cut2, high2, differ + 1), (cut, high, low2, cut2, differ + 1))])
        nodes = nodes[(nodes[:, 4] <= distance) & (nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2])]
        blocks += [(bit + 1, nodes[i : i + NODE_PAIRS]) for i in range(0, len(nodes), NODE_PAIRS)]


def cut_trie(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """First value and number of leading bits of subtrees that together hold all values of ``print``.

    Subtrees over the limit are split again, however deep they lie. Only the names of those come to the
    driver: at most 32,768 for each three bits of depth, whatever the number of fingerprints.
    """
    limit = max(SUBTREE, prints.count() >> 15)
    leaves, large, bits = [], [0], 0
    while large:
        bits += SPLIT_BITS
        top = F.shiftrightunsigned("print", BITS - bits).alias("top")
        over = {row.top for row in prints.groupBy(top).count().where(F.col("count") > limit).collect()}
        children = [(node << SPLIT_BITS) + i for node in large for i in range(1 << SPLIT_BITS)]
        leaves += [(node << (BITS - bits), bits) for node in children if node not in over]
        large = [node for node in children if node in over]
    starts, depths = zip(*sorted(leaves))
    return np.array(starts, np.uint64), np.array(depths, np.uint64)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` among the distinct values of ``print`` (long).

    Values within the Hamming distance are connected by them, directly or through others.
    """
    subtrees = prints.sparkSession.sparkContext.broadcast(cut_trie(prints))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends the values of each subtree to all pairs of subtrees that can hold links of theirs."""
        starts, depths = subtrees.value
        for batch in batches:
            values = np.sort(batch.column(0).to_numpy().view(np.uint64))
            own = np.searchsorted(starts, values, "right") - 1
            rows = []
            for tree in np.unique(own).tolist():
                packed = values[own == tree].tobytes()
                shared = np.uint64(BITS) - np.minimum(depths, depths[tree])
                for other in np.flatnonzero(np.bitwise_count((starts ^ starts[tree]) >> shared) <= distance).tolist():
                    rows.append((min(tree, other), max(tree, other), tree > other, packed))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["x", "y", "second", "packed"])

    def join(group: pa.Table) -> pa.Table:
        sides: list[list[bytes]] = [[], []]
        for second, packed in zip(group["second"].to_pylist(), group["packed"].to_pylist()):
            sides[second].append(packed)
        left, right = (np.sort(np.frombuffer(b"".join(side), np.uint64)) for side in sides)
        if group["x"][0] == group["y"][0]:
            right = left
        forest = np.zeros((2, 0), np.uint64)
        for a, b in trie_pairs(left, right, distance) if len(left) and len(right) else ():
            pairs = np.stack([a, b])[:, a != b]
            forest = np.stack(spanning_forest(*np.concatenate((forest, pairs), 1)))
        return pa.table({"a": forest[0].view(np.int64), "b": forest[1].view(np.int64)})

    dealt = prints.repartitionByRange("print").mapInArrow(deal, "x long, y long, second boolean, packed binary")
    return dealt.groupBy("x", "y").applyInArrow(join, "a long, b long")


def component_ids(marked: DataFrame, distance: int) -> DataFrame:
    """Adds to rows with an ``id`` and a ``print`` their component's ``root`` print and ``component_id``.

    ``component_id`` is the smallest id reachable over near prints; NULL ids count only if there is no other.
    """
    least = stored(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-prints")
    roots = connected_components(near_links(least.select("print"), distance))
    least = least.join(roots, least["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    of_root = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(least.join(of_root, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row (``id``, ``print``, ``root``, ``component_id``) for each document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits. NULL texts count as
    empty, and all texts without words are linked. Repeated rows are returned each; an empty table gives none.
    """
    prints = docs.select(docs[doc_id].alias("id"), fingerprint(docs[text], shingle_words).alias("print"))
    return component_ids(stored(prints, "prints"), distance)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                         distance: int = 2) -> DataFrame:
    """One row of each component, that with the smallest id; columns stay as they are."""
    marked = stored(docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[doc_id].alias("id"),
        fingerprint(docs[text], shingle_words).alias("print"), F.monotonically_increasing_id().alias("number")), "marked")
    found = stored(component_ids(marked.select("id", "print", "number"), distance), "components")
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "number"))["number"].alias("number"))
    dropped = found.select("number").join(kept, "number", "left_anti")
    return marked.join(dropped, "number", "left_anti").select("row.*")
