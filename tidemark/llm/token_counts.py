"""Token counts of whole texts, kept in a cache that later runs reuse."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CACHE = "digest string, n_tokens bigint, tokenizer string"


@lru_cache(maxsize=1)
def _tokenizer(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _token_counter(model: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = _tokenizer(model).encode
        return pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, model_path: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every row.

    Counts are stored in the Parquet folder ``cache`` under the digests of
    the text and of the tokenizer's model file. Only texts without a stored
    count are encoded, each distinct one once, and their counts are appended.
    The only normalisation is that null counts as the empty text, since any other
    could change a count. Several runs may append to one cache at a time:
    texts that both encode are stored twice with the same count. No begin,
    end or other special tokens are added.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    content = F.coalesce(text, F.lit(""))
    digested = docs.select(F.col(doc_id).alias("id"), F.octet_length(content).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("digest"))
    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    texts = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"))
    missing = texts.join(known(), "digest", "left_anti").groupBy("digest").agg(F.first("content").alias("content"))
    counted = missing.select("digest", _token_counter(spark.sparkContext.broadcast(model))("content").alias("n_tokens"), F.lit(version).alias("tokenizer"))
    counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    return digested.join(known(), "digest").select("id", "n_bytes", "n_tokens")
