"""Nearest vectors by inner product, found by multiprobe p-stable hashing.

Each table cuts space into buckets by a few Gaussian projections, which keep Euclidean distances in
distribution. A query visits the buckets of every table in the order in which they are likely to hold its
neighbours, and stops once the visited ones hold them with a chosen probability. All rows met in any table
are compared exactly. Vectors of unequal length get one more dimension that makes the order of their
distances to a query that of their inner products.

A bucket with many rows is cut into blocks, and queries stream past one block at a time, so neither a
crowded region nor the number of queries has to fit in memory. On data without structure no hashing can
rule much out: the buckets visited then hold most rows, and the result stays right at that price.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, inf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.functions.keys import first_per_key
from mentionlens.llm.stored import stored

TABLES = 2
#: Chance that the buckets visited in one table hold a given neighbour.
CHANCE = 0.8
#: Rows compared at once; also the mean size aimed at for buckets.
BLOCK = 2048
#: Products computed at once in full precision.
PAIRS = 32_768
#: Candidates that a task holds back to drop those that nearer ones of the same query push out.
HELD = 1_000_000
#: Bucket width in standard deviations of a projection.
WIDTH = 3.0
#: Buckets less likely than this to hold a neighbour are never listed.
UNLIKELY = 1e-6
#: Rows whose own neighbours are searched in full to learn how near neighbours are.
PROBED_ROWS = 64
#: Part of them that may have farther neighbours than searches allow for. It is low, as rows that have close
#: copies would otherwise hide how far scattered ones have to look.
FARTHER = 0.05


@dataclass
class Hashes:
    """Random projections of all tables, and what the buckets hold."""

    planes: np.ndarray  # table, dimension + 1, function
    shifts: np.ndarray  # table, function
    longest: float
    nearness: float
    codes: np.ndarray | None = None  # occupied buckets of all tables, ascending
    sizes: np.ndarray | None = None
    first_cell: np.ndarray | None = None  # number of each bucket's first block

    def project(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        if query:
            return (vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ self.planes[table, :-1]
        unit = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(1)))
        return np.column_stack((unit, rest)) @ self.planes[table]

    def code(self, table: int, cells: np.ndarray) -> np.ndarray:
        """One number for the cells of all functions; a unit vector's cells lie within -7 to 7."""
        code = np.full(len(cells), table, np.int64)
        for column in cells.T:
            code = code * 15 + np.clip(column + 7, 0, 14).astype(np.int64)
        return code

    def buckets(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [self.code(t, np.floor((self.project(vectors, t, False) + self.shifts[t]) / WIDTH))
                for t in range(TABLES)]

    def visits(self, projected: np.ndarray, table: int, wanted: int) -> np.ndarray:
        """Occupied buckets that one query visits, the likeliest first."""
        chance, code, spread = np.ones(1), np.array([table]), sqrt(1 - self.nearness**2)
        for value, shift in zip(projected, self.shifts[table]):
            edges = [erf((WIDTH * c - shift - self.nearness * value) / spread / sqrt(2)) / 2 for c in range(-7, 9)]
            chance = np.outer(chance, np.diff(edges)).ravel()
            code = np.add.outer(code * 15, np.arange(15)).ravel()
            likely = chance > UNLIKELY
            chance, code = chance[likely], code[likely]
        order = np.argsort(-chance, kind="stable")
        chance, code = chance[order], code[order]
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        size = np.where(self.codes[at] == code, self.sizes[at], 0)
        before = np.cumsum(chance) - chance, np.cumsum(size) - size
        if size.sum() < wanted:  # few rows in all: visit every bucket of the table
            low, high = np.searchsorted(self.codes, self.code(table, np.array([[-7] * len(projected), [7] * len(projected)])))
            return np.arange(low, min(high + 1, len(self.codes)))
        return at[(size > 0) & ((before[0] < CHANCE) | (before[1] < wanted))]


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` rows of a block with the largest products for each query, best first, but for itself.

    Equal products go by smaller id, however many there are. Places without a row have the score -inf.
    """
    k = min(k, len(ids))
    products = queries @ rows.T
    products[query_ids[:, None] == ids] = -inf
    edge = np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k]
    # Products are rounded differently for each block, by less than this.
    lengths = np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    least = edge - 4 * rows.shape[1] * np.finfo(float).eps * lengths
    at, row = np.nonzero((products >= least[:, None]) & (products > -inf))
    exact = np.empty(len(at))
    for i in range(0, len(at), PAIRS):
        exact[i : i + PAIRS] = (queries[at[i : i + PAIRS]] * rows[row[i : i + PAIRS]]).sum(-1)
    order = np.lexsort((ids[row], -exact, at))
    place = np.arange(len(at)) - np.searchsorted(at, at)
    order, at, place = order[place < k], at[place < k], place[place < k]
    scores, found = np.full((len(queries), k), -inf), np.zeros((len(queries), k), ids.dtype)
    scores[at, place], found[at, place] = exact[order], ids[row[order]]
    return scores, found


def nearest(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best candidates of each query in several lists of queries, ids and scores; repeated ones count once."""
    asked, ids, scores = map(np.concatenate, zip(*found))
    order = np.lexsort((ids, -scores, asked))
    asked, ids, scores = asked[order], ids[order], scores[order]
    new = np.ones(len(ids), bool)
    new[1:] = (asked[1:] != asked[:-1]) | (ids[1:] != ids[:-1])
    asked, ids, scores = asked[new], ids[new], scores[new]
    near = np.arange(len(ids)) - np.searchsorted(asked, asked) < k
    return asked[near], ids[near], scores[near]


def fit(rows: DataFrame, n: int, k: int) -> Hashes:
    """Draws the projections, measures how near neighbours are, and counts the rows of every bucket."""
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2)))).first()[0]
    some = rows.orderBy(F.xxhash64("id"), "id").limit(PROBED_ROWS).collect()
    probes, probe_ids = np.array([r.vector for r in some], np.float64), np.array([r.id for r in some])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = best(probes, probe_ids, matrix(batch["vector"]), batch["id"].to_numpy(), k)
            at = np.repeat(np.arange(len(probes)), found.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.ravel())], ["probe", "score"])

    scores = rows.mapInArrow(compare, "probe long, score double").where(F.col("score") > -inf)
    place = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score")))
    kth = scores.withColumn("place", place).where(F.col("place") <= k).groupBy("probe").agg(F.min("score").alias("kth"))
    lengths = np.linalg.norm(probes, axis=1)
    near = [r.kth / lengths[r.probe] / longest for r in kth.collect()]
    random = np.random.default_rng(7)
    functions = min(14, max(1, round(log2(max(2, n / BLOCK)))))
    hashes = Hashes(random.standard_normal((TABLES, probes.shape[1] + 1, functions)),
                    random.random((TABLES, functions)) * WIDTH, longest, float(np.clip(np.quantile(near or [0], FARTHER), 0, 0.99)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes = np.unique(np.concatenate(hashes.buckets(matrix(batch["vector"]))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(sizes)], ["code", "n"])

    held = rows.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").collect()
    hashes.codes, hashes.sizes = np.array([r.code for r in held]), np.array([r.n for r in held])
    hashes.first_cell = np.concatenate(([0], np.cumsum(-(-hashes.sizes // BLOCK))))
    return hashes


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties by smaller id; a query is not
    its own neighbour. Rows whose id or vector is NULL, whose vector is zero or holds NULL or non-finite
    numbers, or is not of the most common dimension, take no part. Rows that repeat an id count once. All
    candidates are returned if there are at most ``k``.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("query"))
    empty = "query_id long, rank int, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = stored(first_per_key(rows.where(F.size("vector") == sizes["size"]), ["id"], [F.col("vector")]), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    index = rows.withColumn("place", F.expr("row_number() over (partition by vector order by id)")).where(F.col("place") <= k + 1)
    index = stored(index.select("id", "vector"), "index")
    shared = vectors.sparkSession.sparkContext.broadcast(fit(index, index.count(), k))
    columns = ["cell", "query", "id", "vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row, in the block of its bucket, for every table."""
        hashes = shared.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            for codes in hashes.buckets(matrix(batch["vector"])):
                at = np.searchsorted(hashes.codes, codes)
                blocks = hashes.first_cell[at + 1] - hashes.first_cell[at]
                mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                cell = hashes.first_cell[at] + mixed.astype(np.int64) % blocks
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.zeros(len(ids), bool)), batch["id"], batch["vector"]], columns)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query, for all blocks of the buckets that it visits."""
        hashes = shared.value
        for batch in batches:
            for table in range(TABLES):
                cells = []
                for projected in hashes.project(matrix(batch["vector"]), table, True):
                    at = hashes.visits(projected, table, k + 1)
                    cells.append(np.concatenate([np.arange(hashes.first_cell[b], hashes.first_cell[b + 1]) for b in at]))
                for start in range(0, len(cells), 256):
                    some = cells[start : start + 256]
                    cell, rows = np.concatenate(some), pa.array(np.repeat(np.arange(start, start + len(some)), [len(c) for c in some]))
                    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.ones(len(cell), bool)), batch["id"].take(rows), batch["vector"].take(rows)], columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares the queries of each block with its rows, which come first."""
        now, ids, block, held = None, [], [], []

        def rows_held() -> Iterator[pa.RecordBatch]:
            columns = list(map(pa.array, held[0]))
            for i in range(0, len(columns[0]), PAIRS):
                yield pa.RecordBatch.from_arrays([column.slice(i, PAIRS) for column in columns], ["query_id", "vec_id", "score"])

        for batch in batches:
            kinds = np.stack([batch["cell"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)])
            starts = [0, *(np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for start, end in zip(starts, starts[1:]):
                part, (cell, query) = batch.slice(start, end - start), kinds[:, start]
                if cell != now:
                    now, ids, block = cell, [], []
                some_ids, some = part["id"].to_numpy(), matrix(part["vector"])
                if not query:
                    ids.append(some_ids)
                    block.append(some)
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    ids, block = [np.concatenate(ids)], [np.concatenate(block)]
                for i in range(0, len(some), 1024):
                    scores, found = best(some[i : i + 1024], some_ids[i : i + 1024], block[0], ids[0], k)
                    met = scores > -inf
                    held.append((np.repeat(some_ids[i : i + 1024], met.sum(1)), found[met], scores[met]))
                    if sum(len(asked) for asked, *_ in held) > HELD:
                        held = [nearest(held, k)]
                        if len(held[0][0]) > HELD // 2:  # too many queries to wait for nearer candidates
                            yield from rows_held()
                            held = []
        if held:
            held = [nearest(held, k)]
            yield from rows_held()

    cells = f"cell long, query boolean, id long, vector {vectors.schema[vector].dataType.simpleString()}"
    wanted = rows.where("query").select("id", "vector")
    met = index.mapInArrow(place, cells).unionAll(wanted.mapInArrow(visit, cells)).repartition("cell")
    found = met.sortWithinPartitions("cell", "query").mapInArrow(search, "query_id long, vec_id long, score double")
    # A row met in two tables has one rank. Spark applies the limit in each task before it shuffles.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").distinct()
