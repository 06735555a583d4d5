"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order, over and over. A document's
virtual finish time is the number of words its source has delivered by its end,
divided by the source's target. Sorted by finish time, all sources advance at
their target rates, and the mix ends when the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name, running_totals, saved

#: How often a document may enter the mix.
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets for ``source`` and ``source_size``: weighted shares of the total.

    Sources in code-point order, null last, take ``weights`` in turn. No target
    exceeds ``most`` times its source's size: sources are capped in the order in
    which a rising water level fills them, and the rest share what remains by
    weight. ``queue_start`` is the size of all sources before this one.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("turn", F.row_number().over(in_order) - 1).withColumn(
        "queue_start", F.sum("source_size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size")
    )
    turn = F.pmod(F.col("turn"), F.lit(len(weights))).cast("int")
    weighed = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", most * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "turn", "level"))).over(everyone)["level"]
    target = F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(final * F.col("weight"))
    return levels.select("source", "source_size", "queue_start", target.alias("target"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 7) -> DataFrame:
    """``id``, ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    ``copies`` says how often the mix takes the document, from 0 to
    ``MOST_COPIES``. Null texts have no words and are never taken; neither are
    other texts without words. Null is a source of its own. Rows that share an
    id are one document: it has their words together and the first of their sources.
    The order depends on ids and ``seed`` alone, so reruns agree.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.struct(F.col(source).isNull().alias("absent"), F.col(source).alias("name")).alias("source"), word_count(text).alias("size"))
    sized = saved(rows.groupBy("id").agg(F.sum("size").alias("size"), F.min("source")["name"].alias("source")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    shuffled = F.xxhash64("id", F.lit(seed))
    queued = running_totals(sized, [F.col("source").asc_nulls_last(), shuffled, F.col("id")], {"queued": F.col("size")})
    targets = saved(targets)
    waiting = saved(queued.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    delivered = F.col("copy") * F.col("source_size") + F.col("queued") - F.col("queue_start")
    copies = (
        waiting.where("size > 0")
        .select("id", "size", "source_size", "queued", "queue_start", "target", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))).alias("copy"))
        .select("id", "size", "copy", (delivered / F.col("target")).alias("finish"))
    )
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    served = running_totals(copies, [F.col("finish"), shuffled, F.col("id"), F.col("copy")], {"served": F.col("size")})
    taken = served.where(F.col("served") <= budget).groupBy("id").agg(F.count("*").alias("copies"))
    known = waiting.select("id", "size", "source_size", "target")
    return known.join(taken.withColumnRenamed("id", "taken"), F.col("id").eqNullSafe(F.col("taken")), "left").select(
        "id", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Documents without words are not part of any mix and go.
    """
    key, copies = free_name("mix_key", docs), free_name("copies", docs)
    taken = mix(docs, doc_id, **options).where("copies > 0").select(F.col("id").alias(key), F.col("copies").alias(copies))
    repeated = docs.join(taken, docs[doc_id].eqNullSafe(taken[key]))
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
