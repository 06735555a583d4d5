"""Nearest neighbours and connected components against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.neighbours import fit, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def exact(rows: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[int]]:
    near = {}
    for q in queries:
        far = {n: math.dist(np.float32(rows[q]).astype(float), np.float32(v).astype(float)) for n, v in rows.items() if n != q}
        near[q] = sorted(far, key=lambda n: (far[n], n))[:k]
    return near


def searched(frame, k: int = 10) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    return found


def test_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    rows = {n: (centres[n % 20] + rng.normal(size=24) * 0.5).tolist() for n in range(3000)}
    rows |= {n: rows[7] for n in range(3000, 3400)}
    found = searched(spark.createDataFrame([(n, v, "own") for n, v in rows.items()], SCHEMA))
    want = exact(rows, [n for n in rows if n % 100 == 0], 10)
    assert {q: len(ids) for q, ids in found.items()} == {q: 10 for q in want}
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)
    assert found[3100] == want[3100] == [7, *range(3000, 3009)]


def test_recall_among_copies(spark):
    """Half of the rows are copies of one vector; the other queries find theirs all the same."""
    rng = np.random.default_rng(3)
    rows = {n: rng.normal(size=16).tolist() for n in range(3000)}
    rows |= {n: rows[7] for n in range(3001, 6000)}
    distinct = np.array([rows[n] for n in range(0, 3000, 3)])
    assert fit(np.r_[distinct, np.repeat(distinct[:1], 1000, axis=0)], 10, 3, 8).radius == fit(distinct, 10, 3, 8).radius
    found = searched(spark.createDataFrame([(n, v, "own") for n, v in rows.items()], SCHEMA))
    want = exact(rows, list(range(0, 3000, 100)), 10)
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)


def test_few_and_odd_vectors(spark):
    good = {0: [1.0, 2.0], 1: [1.0, 2.5], 2: [-40.0, 2.0], 100: [1.0, 2.5], 5: [9.0, 9.0]}
    odd = [(6, None), (7, [0.0, 0.0]), (8, [1.0, None]), (200, [float("nan"), 1.0]), (300, [1.0, float("inf")]), (9, []), (10, [1.0, 2.0, 3.0]), (None, [1.0, 2.0])]
    frame = spark.createDataFrame([(n, v, "own") for n, v in [*good.items(), *odd]], SCHEMA)
    assert searched(frame) == exact(good, [0, 100], 10)
    assert searched(frame.union(frame), 1) == {0: [1], 100: [1]}
    assert searched(frame.limit(0)) == searched(frame.where("vec_id = 6")) == searched(frame.where("vec_id = 0")) == {}


@pytest.mark.parametrize("kind", ["chain", "star", "random"])
def test_components(spark, kind):
    rng = np.random.default_rng(2)
    pairs = {
        "chain": [(n, n + 1) for n in range(100, 160)] + [(3, 3), (1, 2), (2, 1)],
        "star": [(500, n) for n in range(80)] + [(600, 601), (None, 4)],
        "random": rng.integers(0, 300, (220, 2)).tolist(),
    }[kind]
    label = {n: n for pair in pairs for n in pair}
    for _ in label:
        for a, b in pairs:
            if a is not None and b is not None:
                label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in pairs if a != b and None not in (a, b) for n in (a, b)}
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert {n: found.get(n, n) for n in linked} == {n: label[n] for n in linked}
