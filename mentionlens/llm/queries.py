"""Whole jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import (alignment, bpe, exact_dedup, language, mixing, neighbours, quality, ranked_bpe, simhash,
                             token_counts, toxicity)
from mentionlens.llm.stored import stored

#: A document over so many tokens does not fit a training window.
WINDOW_TOKENS = 2048


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of the ids and of the decoded text show both are exact."""
    path = tokenizer("byte_bpe_50k.json")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", bpe.round_trip("text", path).alias("made")).select("doc_id", "made.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document by a file of ranked tokens; digests show that both are exact."""
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", ranked_bpe.round_trip("text", path).alias("made")).select("doc_id", "made.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how usual their token pairs are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    body = alignment.align_documents(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"),
                                     groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return body.select("doc_id", *[f"aligned.{name}" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
                       F.col("aligned.groups").alias("groups_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a training window."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", token_counts.n_bytes("text").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and the one of each that stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    body = exact_dedup.blanks_as_one_space(docs["text"])
    docs = docs.withColumn("text_sha256", F.sha2(body, 256))
    found = exact_dedup.find_copies(docs, exact_dedup.blanks_as_one_space(docs["text"]), keep=["doc_id", "text_sha256"])
    return found.select("doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "text_sha256")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents under three-word SimHash fingerprints two bits apart."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def fold(doc_id: str, folds: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest shows the accuracy."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), "found.score", "found.accepted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest shows the accuracy."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every appearance of every document in a mixture that evens out the sources, none seen over twice."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, into="mixed", evenness=mixing.EVENNESS).select("doc_id", "source", "mixed.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest shows the accuracy."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    measured, names = quality.with_statistics(docs.select("doc_id", held_out.alias("held_out"), "text"))
    measured = stored(measured.drop("text"), "statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = quality.fit_rules(measured.where(~F.col("held_out")).join(known, "doc_id"), names, "label")
    scored = measured.select("doc_id", "held_out", quality.rule_score(model, names).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
