"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of letter n-grams. The sample of each language is clustered, so
that a language written in several ways gets several centroids. A text takes the language of the centroid
with the largest cosine, and is rejected if it lies further off than that centroid's own sample does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.bpe import letters_and_numbers
from mentionlens.llm.samples import labelled_sample

#: Slots that letter n-grams are hashed to, and the n-gram lengths.
SLOTS, LENGTHS = 4096, (1, 2, 3)
#: Documents of each language that the centroids are fitted on at most.
SAMPLE = 1000
CENTROIDS = 4
#: Share of a centroid's own sample that its distance limit would reject.
REJECTED = 0.005

letters = re.compile(f"[{letters_and_numbers()[0]}]+").findall


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each slot's n-grams occur in a text; None if it has no letter."""
    words = letters(text.lower())
    if not words:
        return None
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    counts = np.zeros(SLOTS, np.int64)
    code = np.zeros(len(chars), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        code = code[: len(chars) - length + 1] * np.uint64(0x100000001B3) + chars[length - 1 :] + np.uint64(length)
        if length in LENGTHS:
            mixed = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            counts += np.bincount((mixed % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    return counts


def vector_of(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * weights
    return vector / (np.linalg.norm(vector) or 1)


def cluster(vectors: np.ndarray, k: int = CENTROIDS, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and for each the least similarity that it accepts."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = [vectors[nearest == i].sum(0) for i in range(len(centroids)) if (nearest == i).any()]
        centroids = np.array([s / (np.linalg.norm(s) or 1) for s in sums])
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    own = [cosines[nearest == i, i] for i in range(len(centroids))]
    return centroids, np.array([np.quantile(c, REJECTED) if len(c) else 1.0 for c in own])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id"):
    """Learns n-gram weights from all texts of ``docs``, and centroids from a sample of each language."""

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts = ngram_counts(value.as_py() or "")
                if counts is not None:
                    held[:-1] += counts > 0
                    held[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(held)], ["slot", "n"])

    found = docs.where(F.col(lang).isNotNull()).select(text).mapInArrow(document_counts, "slot long, n long")
    held = np.zeros(SLOTS + 1)
    for row in found.groupBy("slot").agg(F.sum("n").alias("n")).collect():
        held[row.slot] = row.n
    weights = np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1

    def vectors(texts: pa.ChunkedArray) -> np.ndarray:
        counts = [ngram_counts(value.as_py()) for value in texts]
        return np.array([vector_of(c, weights) for c in counts if c is not None])

    def centroids(group: pa.Table) -> pa.Table:
        found = vectors(group["text"])
        means, limits = cluster(found) if len(found) else (np.zeros((0, SLOTS)), np.zeros(0))
        return pa.table({"label": pa.array([group["label"][0].as_py()] * len(means), pa.string()),
                         "centroid": pa.array(list(means), pa.list_(pa.float64())), "least": pa.array(limits, pa.float64())})

    sample = labelled_sample(docs, docs.select(doc_id, F.col(lang).cast("string").alias(lang)), lang, SAMPLE, doc_id, text)
    rows = sample.groupBy("label").applyInArrow(centroids, "label string, centroid array<double>, least double").collect()
    rows.sort(key=lambda r: (r.label, r.least, r.centroid))
    return weights, [r.label for r in rows], np.array([r.centroid for r in rows]).reshape(-1, SLOTS), np.array([r.least for r in rows])


def language_of(text: Column | str, model) -> Column:
    """Struct of ``nearest`` language, ``score`` (cosine, 0 to 1) and ``accepted`` for whole texts.

    Texts that are NULL or have no letter get ``und``, 0 and false, as does every text if nothing was learned.
    """
    weights, names, centroids, least = model

    @F.arrow_udf("nearest string, score double, accepted boolean")
    def classify(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            counts = ngram_counts(value.as_py() or "") if names else None
            if counts is None:
                rows.append(("und", 0.0, False))
                continue
            cosines = centroids @ vector_of(counts, weights)
            best = int(cosines.argmax())
            rows.append((names[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= least[best])))
        return pa.StructArray.from_arrays([pa.array(column) for column in zip(*rows)] if rows else [
            pa.array([], pa.string()), pa.array([], pa.float64()), pa.array([], pa.bool_())], ["nearest", "score", "accepted"])

    return classify(text)
