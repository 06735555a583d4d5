"""From raw documents to training shards.

Each stage takes the documents that the one before it kept. All stages but the
last return the documents' own columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, language, mixing, sharding, simhash
from tidemark.llm.frames import table
from tidemark.session import new_workspace

SHARDS = 40


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in no language that the labels teach."""
    return language.in_known_language(docs, language.learn(docs))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark_text(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some repeatedly, until the sources have their target shares."""
    return mixing.mixed_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the number of the shard, all of nearly equal bytes."""
    return sharding.with_shard(docs, SHARDS)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_copy),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, each written to the shared folder and read again."""
    docs = table(spark, folder, "documents")
    out = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
