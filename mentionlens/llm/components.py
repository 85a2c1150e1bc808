"""Connected components of a graph of links, without bringing links to one place.

Rounds of two steps turn every component into a star around its smallest node. In the first, every node
points its larger neighbours to the smallest node it knows; in the second, its smaller ones. The number of
rounds grows with the logarithm of the longest path. Each task first replaces its own links by a spanning
forest, which settles small graphs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.stored import stored


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component; the smallest nodes have none."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a) and (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (side.to_numpy(zero_copy_only=False) for side in batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in spanning_forest(a, b)], ["a", "b"])


def _point_to_least(links: DataFrame) -> DataFrame:
    """One round; ``links`` lead from ``a`` to a smaller ``b``, and so do the new ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for all nodes of ``links`` but the roots.

    ``links`` has two long columns ``a`` and ``b``, in any order and with repeats; a node linked only to
    itself is its own root and is left out.
    """
    size = F.struct(F.count("*"), F.sum(F.hash("a", "b").cast("long")))
    links = stored(links.where("a != b").repartition("a").mapInArrow(_forests, "a long, b long"), "links")
    before, now = None, links.agg(size).first()
    while now != before:
        links = stored(_point_to_least(links), "links")
        before, now = now, links.agg(size).first()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
