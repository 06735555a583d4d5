"""Connected components of links that no single task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import saved

#: Members of a group that one task compares with each other.
GROUP_ROWS = 2048


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        nearer = label.copy()
        np.minimum.at(nearer, label[a], low)
        np.minimum.at(nearer, label[b], low)
        np.minimum.at(nearer, a, low)
        np.minimum.at(nearer, b, low)
        nearer = nearer[nearer]
        if np.array_equal(nearer, label):
            return label
        label = nearer


def groups(members: DataFrame, key: str, member: Column, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Arrays ``members`` of at most about ``2 * group_rows`` values of ``member``.

    Any two rows with the same ``key`` meet in at least one array. A key with
    more rows is cut into blocks by hash, and each pair of blocks becomes an
    array of its own, so that a very common key spreads over many tasks.
    Keys with a single row have no array.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("group_size")).where("group_size > 1")
    rows = members.select(key, member.alias("member")).join(sizes, key)
    blocks = F.ceil(F.col("group_size") / group_rows).cast("int")
    rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")),
    )
    cells = rows.select(key, "member", F.explode(meets).alias("cell"))
    return cells.groupBy(key, "cell").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1).select("members")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each linked node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest it knows. Each round
    is written out, and the number of rounds grows with the logarithm of a
    component's size. Links with a null end and links of a node to itself are
    ignored; repeated links change nothing.
    """
    links = saved(links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if digest == seen:
            return links.withColumnRenamed("low", "component")
        seen = digest
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("first")).select("node", F.least("node", "first").alias("first"))
        hung = both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("first").alias("low")).distinct()
        lowest = hung.groupBy("node").agg(F.min("low").alias("first"))
        lower = hung.join(lowest, "node").where("low > first").select(F.col("low").alias("node"), F.col("first").alias("low"))
        links = saved(lower.union(lowest).distinct())
