"""The scheduled loads against the plain-Python statement of the rules."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests import inputs
from tests.conftest import data_dir
from tidemark.plans import jobs


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return inputs.build(str(tmp_path_factory.mktemp("sources")))


def _spark_targets(spark, res):
    out = {}
    for n in jobs.SOURCE_ORDER:
        t = res.warehouse.raw(n)
        rows = t.read().select("record_key", F.unix_micros("cursor").alias("c"), "loaded_run_id", "stamped", "change_id").collect()
        out[n] = {r["record_key"]: (r["c"], r["loaded_run_id"], r["stamped"], r["change_id"]) for r in rows}
    return out


def _expected_targets(targets):
    def micros(ts):
        return int(ts.timestamp() * 1_000_000) if ts is not None else None

    out = {}
    for n, tgt in targets.items():
        out[n] = {k: (round(v["cursor"].timestamp() * 1_000_000), v["run_id"], v["stamped"], v["change_id"]) for k, v in tgt.items()}
    return out


def _reports(reports):
    return sorted(
        (r["run_id"], r["source"], r["extracted"], r["updated"], r["inserted"], r["target_rows"], r["merged"]) for r in reports
    )


def _check(spark, base, **kw):
    res = jobs.run_full_schedule(spark, base, **kw)
    lookback = timedelta(microseconds=kw.get("lookback_micros", 0))
    names = kw.get("names", bf.ORDER)
    targets, reports = bf.simulate(base, names=names, lookback=lookback)
    got = _spark_targets(spark, res)
    want = _expected_targets(targets)
    for n in names:
        assert got[n] == want[n], n
    assert _reports(res.reports) == _reports(reports)
    return res


def test_schedule_matches_rules_on_small_input(spark, small):
    res = _check(spark, small)
    users = res.warehouse.raw("users").read()
    stamped = {r["record_key"] for r in users.where("stamped").collect()}
    assert stamped == {inputs.oid(2), inputs.oid(7), inputs.oid(8)}
    # the failed plan merge of run 2 left no trace
    assert not [r for r in res.reports if r["run_id"] == 2 and r["source"] == "savings_plan" and r["merged"]]


def test_schedule_with_lookback_matches_rules(spark, small):
    _check(spark, small, names=("savings_plan",), lookback_micros=7 * jobs.DAY_MICROS)


def test_schedule_matches_rules_on_odd_tables(spark):
    _check(spark, os.path.join(data_dir(), "odd"))


def test_second_run_loads_nothing(spark, small):
    res = jobs.run_full_schedule(spark, small)
    before = {n: res.warehouse.raw(n).current_version() for n in jobs.SOURCE_ORDER}
    from tidemark.plans import loader as ld

    last = res.runs[-1]
    for src in jobs.sources(spark, small):
        r = ld.sync_source(res.warehouse, src, 99, last.poll_micros)
        assert r["extracted"] == 0
    assert before == {n: res.warehouse.raw(n).current_version() for n in jobs.SOURCE_ORDER}
