"""Corpus jobs: each applies one operator to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, language, mixing, neighbours, passages, personal_data, quality, sharding, simhash, token_counts
from tidemark.llm.frames import table
from tidemark.session import new_workspace

SHARDS = 40
#: Tokens that a training sequence can hold.
CONTEXT_TOKENS = 4096


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that lie in passages of the benchmark."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it is in."""
    found = simhash.similar_documents(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in shards of nearly equal bytes."""
    placed = sharding.shard_slots(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, and whether they exceed a training sequence.

    Starts with an empty cache; callers with a lasting one use
    ``token_counts.count_tokens``. ``tokenizers`` is the folder of the
    vocabulary file, by default that of ``TOKENIZER_DIR``.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(table(spark, folder, "documents"), model, new_workspace(spark, "token-counts"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    taken = mixing.mix(table(spark, folder, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's e-mail addresses, IP addresses, card and phone numbers,
    and the other personal data that checks or context confirm."""
    found = table(spark, folder, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    base = personal_data.KINDS[:4]
    plain = F.filter("found", lambda s: s["kind"].isin(*base))
    counts = [F.size(F.array_remove(F.transform("found", lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(plain), 256).alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def _held_out(doc_id: str) -> Column:
    """A fourth of all documents, set aside to measure language identification."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from those that are not held out."""
    docs = table(spark, folder, "documents")
    net = language.learn(docs.where(~_held_out("doc_id")))
    found = language.identify(docs.select("doc_id", "text"), net, "found")
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a passage that several documents share."""
    found = passages.shared_passages(table(spark, folder, "documents"))
    return found.withColumn("group_key", F.lower(F.hex("group_key"))).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, the rules it fails, and whether the standard policy keeps it."""
    judged = quality.ledger(table(spark, folder, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(F.col("failed"), quality.LENIENT)).alias("base_failed"),
        quality.passes(F.col("failed"), quality.STANDARD).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )
