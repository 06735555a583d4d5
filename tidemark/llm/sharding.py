"""Contiguous shards of nearly equal size.

Documents are kept in the order of their ids. Global prefix sums of their
sizes, cut at equal targets, give the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name, running_totals, saved

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def stored_size(text: str) -> Column:
    """UTF-8 bytes of a text, none for null, plus those of its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def shard_slots(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    A row goes to the shard in which its middle byte falls, so shards differ
    from the target by at most one document. Slots number a shard's rows from
    0 without gaps, in the order of ids, null ids first. A null text counts as
    empty. Repeated rows each get a slot of their own. An empty table gives
    no rows; a document larger than several targets leaves shards empty.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        stored_size(text).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.monotonically_increasing_id().alias("position"),
    )
    placed = running_totals(saved(rows), [F.col("id"), F.col("position")], {"bytes": F.col("size"), "nth": F.lit(1)})
    total = placed.agg(F.max("bytes")).first()[0] or 1
    middle = F.col("bytes") - F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    starts = cut.groupBy("shard").agg(F.min("nth").alias("start"))
    return cut.join(F.broadcast(starts), "shard").select("id", "size", "text_crc32", "shard", (F.col("nth") - F.col("start")).alias("slot"))


def with_shard(docs: DataFrame, shards: int, into: str = "shard", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the number of the shard that each row belongs to.

    The texts stay where they are: the first id of each shard, at most
    ``shards`` values, decides. Rows that share an id therefore stay together,
    and null ids go to shard 0. An existing column ``into`` is kept, and the new one
    gets underscores after its name.
    """
    slots = shard_slots(docs, shards, doc_id, text).where("id is not null")
    firsts = slots.groupBy("shard").agg(F.min("id").alias("first")).orderBy("shard").collect()
    shard = F.lit(0)
    for row in firsts:
        shard = F.when(F.col(doc_id) >= F.lit(row["first"]), F.lit(row["shard"])).otherwise(shard)
    return docs.withColumn(free_name(into, docs), shard)
