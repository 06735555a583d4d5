"""Sketch estimates against exact answers on the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import estimates as est
from tidemark.plans import audits


def test_distinct_estimate_within_two_percent(spark):
    base = os.path.join(data_dir(), "sf0.01")
    for name, state in audits._final_states(spark, base).items():
        exact = state.select(F.countDistinct("record_key")).first()[0]
        approx = est.approx_distinct(state, "record_key").first()[0]
        assert abs(approx - exact) <= 0.02 * exact, name


def test_quantiles_are_values_within_half_a_percent_of_rank(spark):
    rows = spark.range(0, 20_000).select(((F.col("id") * 7919) % 20_000).cast("double").alias("v"))
    got = est.approx_quantiles(rows, "v", [0.5, 0.9, 0.99, 0.999], ["a", "b", "c", "d"]).first()
    values = sorted(r["v"] for r in rows.collect())
    n = len(values)
    for p, q in zip([0.5, 0.9, 0.99, 0.999], got):
        assert q in values
        exact_rank = max(0, int(-(-p * n // 1)) - 1)
        rank = values.index(q)
        assert abs(rank - exact_rank) <= 0.005 * n


def test_lateness_quantiles_cover_three_sources(spark):
    base = os.path.join(data_dir(), "sf0.001")
    out = audits.lateness_quantiles(spark, base).collect()
    assert {r["source"] for r in out} == {"users", "savings_transaction", "savings_plan"}
    for r in out:
        assert r["q50"] <= r["q90"] <= r["q99"] <= r["q999"]
