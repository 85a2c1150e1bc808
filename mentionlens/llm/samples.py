"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.stored import unused_name


def first_by_hash(rows: DataFrame, label: str, key: str, per_label: int | Column) -> DataFrame:
    """At most ``per_label`` rows (which may depend on the label) for each value of ``label``, those whose ``key`` has the smallest hashes.

    Only rows whose hash is small enough for about twice that number are shuffled and sorted, so a label that most
    rows have costs its task no more than others do. The counts that decide this are one row per label, so they are
    sent to all tasks.
    """
    of, n, at, place = (unused_name(rows, name) for name in ("_of", "_n", "_at", "_place"))
    counts = rows.groupBy(F.col(label).alias(of)).agg(F.count("*").alias(n))
    hashed = rows.withColumn(at, F.shiftrightunsigned(F.xxhash64(key), 1))
    near = hashed.join(F.broadcast(counts), F.col(label) == F.col(of)).where(F.col(at) / 2.0**63 * F.col(n) <= 2 * per_label + 100)
    order = F.row_number().over(Window.partitionBy(label).orderBy(at, key))
    return near.withColumn(place, order).where(F.col(place) <= per_label).select(*rows.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int | Column, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``per_label`` documents for each label, the same ones on every run.

    ``labels`` holds ``doc_id`` and ``label``; NULLs in either are left out, and of a document's several
    labels the smallest counts. Only ids are sorted and sent out, so the bound holds for what is broadcast.
    """
    ids = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        F.min(label).alias("label"))
    chosen = first_by_hash(ids, "label", "_id", per_label)
    found = docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    return found.join(F.broadcast(chosen), "_id").select("text", "label")
