"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each hash table rounds a few random projections of a vector to cells. A query
visits the cells around its own in the order of their estimated chance to hold a
neighbour, until their chances add up to a target. The candidates of all tables
are ranked by their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import saved

TABLES = 3
PROJECTIONS = 8
#: Chance, for each table, that the visited cells hold a given neighbour.
SUCCESS = 0.6
#: Width of a cell, in typical distances to a neighbour.
CELL_WIDTH = 3.0
#: Part of all vectors whose last neighbour is within the typical distance.
WITHIN = 0.9
#: Vectors from which that distance is estimated.
SAMPLE_ROWS = 2000
#: Vectors and queries that one task compares.
BLOCK_ROWS = 4096
BLOCK_QUERIES = 512

FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass
class Hashing:
    """Random projections with their offsets, for all tables, and a neighbour's distance."""

    directions: np.ndarray
    offsets: np.ndarray
    width: float
    radius: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return (np.einsum("nd,tpd->ntp", vectors, self.directions) + self.offsets) / self.width

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """One number for the cells of a table; different tables use different numbers."""
        mixed = np.zeros(cells.shape[:-1], np.uint64) + np.arange(cells.shape[-2], dtype=np.uint64)
        for p in range(cells.shape[-1]):
            mixed = (mixed ^ cells[..., p].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    def own_keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(self.keys(np.floor(self.cells(vectors))))

    def probes(self, vectors: np.ndarray, success: float) -> list[np.ndarray]:
        """The keys to visit for each vector."""
        steps = np.array(list(product((-1, 0, 1), repeat=self.directions.shape[1])))
        normal = np.vectorize(lambda x: (1 + erf(x / sqrt(2))) / 2)
        visited = []
        for cells in self.cells(vectors):
            own = np.floor(cells)
            edges = (own[..., None] + np.arange(-1, 3) - cells[..., None]) * self.width / self.radius
            chance = np.diff(normal(edges), axis=-1)
            keys = []
            for table, chances in enumerate(chance):
                likely = np.prod(chances[np.arange(steps.shape[1]), steps + 1], axis=1)
                order = np.argsort(-likely, kind="stable")
                visits = order[: np.searchsorted(np.cumsum(likely[order]), success) + 1]
                around = np.repeat(own[None], len(visits), axis=0)
                around[:, table] += steps[visits]
                keys.append(self.keys(around)[:, table])
            visited.append(np.concatenate(keys))
        return visited


def fit(sample: np.ndarray, neighbours: int, tables: int, projections: int, seed: int = 0) -> Hashing:
    """Hashing whose cells suit the distance to the last neighbour in a sample.

    Copies count once, since their distance of 0 says nothing about other vectors.
    """
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    norms = (sample**2).sum(axis=1)
    away = np.sqrt(np.maximum(norms[:, None] + norms - 2 * sample @ sample.T, 0))
    rank = min(neighbours, len(sample) - 1)
    last = np.partition(away, rank, axis=1)[:, rank]
    radius = float(np.quantile(last, WITHIN)) or 1.0
    width = CELL_WIDTH * radius
    return Hashing(rng.normal(size=(tables, projections, sample.shape[1])), rng.uniform(0, width, (tables, projections)), width, radius)


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.size(vector) == size) & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def nearest(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int) -> list[np.ndarray]:
    """(query id, row id, distance) of each query's ``k`` nearest rows but itself.

    A matrix product narrows the rows down, with a margin for its rounding; the
    distances of those that remain are computed from the differences.
    """
    (query_ids, q), (ids, x) = queries, rows
    rough = (q**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * q @ x.T
    rough[query_ids[:, None] == ids] = np.inf
    bound = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    margin = 1e-9 * ((q**2).sum(axis=1) + (x**2).sum(axis=1).max())
    found = []
    for i, near in enumerate(rough <= (bound + margin)[:, None]):
        near = np.flatnonzero(near & np.isfinite(rough[i]))
        score = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], score))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[near][best], score[best]))
    return [np.concatenate(part) for part in zip(*found)]


def _search(rows: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Each probe's nearest rows among those with the same key.

    Busy keys are cut into blocks of rows and of probes; every pair of blocks is a
    task's group of its own.
    """
    counts = rows.groupBy("key").agg(F.count("*").alias("rows")).join(probes.groupBy("key").agg(F.count("*").alias("probes")), "key")
    blocks = counts.select("key", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("row_blocks"), F.ceil(F.col("probes") / BLOCK_QUERIES).cast("int").alias("probe_blocks"))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        placed = frame.join(blocks, "key").withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        # New columns, since both sides may stem from the same rows.
        fresh = (F.col(name).alias(name) for name in ("key", "id", "vector", own[:-1]))
        return placed.select(*fresh, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [(side["id"].to_numpy(), _matrix(side["vector"])) for side in (right, left)]
        found = nearest(*sides, k) if len(left) and len(right) else [np.array([], t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ("key", "row_block", "probe_block")
    left = dealt(rows, "row_blocks", "probe_blocks").groupBy(*keys)
    right = dealt(probes, "probe_blocks", "row_blocks").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    projections: int = PROJECTIONS,
    success: float = SUCCESS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of each query's nearest rows.

    Queries are the rows for which ``is_query`` holds; all other rows are
    candidates for each. Rows without an id take no part, nor do vectors that are
    null, zero, not finite throughout, or of another length than most. Equal
    distances rank by id. A query whose cells hold fewer than ``k`` rows is
    compared with every row instead.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where("id is not null")
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(usable("vector", lengths["n"]))
    total = rows.count()
    one_in = max(1, total // SAMPLE_ROWS)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).select("id", "vector").limit(2 * SAMPLE_ROWS).collect()
    if total < 2 or not sample:
        sample = rows.select("id", "vector").limit(SAMPLE_ROWS).collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    shared = spark.sparkContext.broadcast(fit(np.array([row["vector"] for row in sorted(sample)], np.float64), k, tables, projections))

    @F.arrow_udf("array<bigint>")
    def own_keys(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.own_keys(_matrix(column)) if len(column) else [], pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def probed_keys(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.probes(_matrix(column), success) if len(column) else [], pa.list_(pa.int64()))

    queries = rows.where("asks").select("id", "vector")
    hashed = saved(rows.select("id", "vector", own_keys("vector").alias("keys"))).select("id", "vector", F.explode("keys").alias("key"))
    probes = saved(queries.select("id", "vector", probed_keys("vector").alias("keys"))).select("id", "vector", F.explode("keys").alias("key"))
    found = saved(_best(_search(hashed, probes, k), k))
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = queries.join(enough, queries["id"] == enough["query_id"], "left_anti")
    if short.isEmpty():
        return found
    everything = F.lit(0).cast("long").alias("key")
    rest = _best(_search(rows.select("id", "vector", everything), short.select("id", "vector", everything), k), k)
    return found.join(enough, "query_id", "left_semi").unionByName(rest)
