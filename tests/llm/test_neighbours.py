"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mentionlens.llm.neighbours import best, nearest, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((3000, 16)) * random.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[100:160] = vectors[100]  # equal vectors
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for row in nearest_vectors(data, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(row.query_id, []).append(row)
    products = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = []
    for query in range(0, 3000, 20):
        rows = sorted(found[query], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert np.allclose([r.score for r in rows], [products[query, r.vec_id] for r in rows], rtol=1e-12)
        others = [i for i in np.lexsort((np.arange(3000), -products[query])) if i != query][:10]
        hits.append(len({r.vec_id for r in rows} & set(others)) / 10)
    assert np.mean(hits) >= 0.9
    same = [r.vec_id for r in found[100] if np.array_equal(vectors[r.vec_id], vectors[100])]
    assert same == sorted(same)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    data = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(data, F.lit(True), k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert nearest_vectors(data.where("vec_id = 3"), F.lit(True)).count() == 0


def test_ties_at_the_edge_go_to_the_smallest_ids():
    random = np.random.default_rng(3)
    query = np.eye(1, 8)
    rows = np.concatenate((np.outer(np.arange(2, 12), query), np.repeat(query, 21, 0), np.outer(np.linspace(-1, 0.9, 400), query)))
    for _ in range(20):
        ids = random.permutation(len(rows))
        scores, found = best(query, np.array([-1]), rows, ids, 20)
        expected = [*ids[9::-1], *sorted(ids[10:31])[:10]]
        assert found[0].tolist() == expected and scores[0].tolist() == [*range(11, 1, -1), *[1] * 10]


def test_nearer_candidates_push_others_out():
    lists = [([7, 7, 5], [1, 2, 9], [0.5, 0.9, 0.1]), ([7, 7, 7], [2, 4, 3], [0.9, 0.5, 0.5])]
    found = nearest([tuple(map(np.array, columns)) for columns in lists], 3)
    assert [column.tolist() for column in found] == [[5, 7, 7, 7], [9, 2, 1, 3], [0.1, 0.9, 0.5, 0.5]]


def test_recall_of_scattered_vectors_among_tight_clusters(spark):
    random = np.random.default_rng(11)
    centres = random.standard_normal((80, 24)) - 6 * np.eye(1, 24)
    close = np.repeat(centres, 100, 0) + 0.01 * random.standard_normal((8000, 24))
    vectors = np.concatenate((close, random.standard_normal((4000, 24))))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for row in nearest_vectors(data, F.col("vec_id").between(8000, 8199), k=10).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    products = vectors[8000:8200].astype(np.float64) @ vectors.astype(np.float64).T
    products[np.arange(200), np.arange(8000, 8200)] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :10]
    assert np.mean([len(found.get(8000 + i, set()) & set(row)) / 10 for i, row in enumerate(nearest.tolist())]) >= 0.93
