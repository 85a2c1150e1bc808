"""A training corpus from raw documents: toxic texts and copies go, sources are evened out, texts become tokens.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, which are written before
the next stage reads them. All stages but the last return the columns of ``documents``.

Every stage takes a NULL text for an empty one, and a NULL source for a source of its own. Rows repeated in full are
copies, of which one stays. Extra columns are kept, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import bpe, exact_dedup, mixing, simhash, toxicity
from mentionlens.llm.stored import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that a model learned from the labelled ones does not take for toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(docs["text"], model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents whose texts are equal up to white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents that SimHash fingerprints of three-word shingles link at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources, at most twice each, so that no source dominates; keeps every document."""
    return mixing.mix_sources(docs, evenness=mixing.EVENNESS)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``token_ids`` and ``exact``, whether they decode to that very text; columns of these names are replaced."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = bpe.round_trip(docs["text"], path)
    return docs.withColumns({"token_ids": made["ids"], "exact": made["decoded"] == F.coalesce("text", F.lit(""))})


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
