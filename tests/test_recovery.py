"""What loads and streams do when something goes wrong, and how they go on."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests import inputs
from tidemark.functions.cursor import iso_text
from tidemark.operators.incremental import BatchKeyError
from tidemark.plans import jobs
from tidemark.plans import loader as ld
from tidemark.session import new_workspace, use_utc
from tidemark.sources import changelog as cl
from tidemark.sources import live
from tidemark.streaming import jobs as streams


@pytest.fixture
def small(tmp_path):
    return inputs.build(str(tmp_path))


def held(wh, names=jobs.SOURCE_ORDER):
    return {n: {tuple(r) for r in wh.raw(n).read().select("record_key", "cursor", "loaded_run_id", "stamped", "change_id").collect()} for n in names}


@pytest.mark.parametrize("broken", jobs.SOURCE_ORDER)
def test_an_unexpected_error_reaches_the_caller(spark, small, broken):
    use_utc(spark)
    calls = []

    def snapshot_of(source):
        def snapshot(at):
            calls.append(source.name)
            if calls.count(broken) == 2:
                raise RuntimeError("connection lost")
            return source.snapshot(at)

        return snapshot

    sources = [replace(s, snapshot=snapshot_of(s), slicer=None) for s in jobs.sources(spark, small)]
    runs = [replace(r, fails_before=None) for r in jobs.schedule(spark, small)]
    with pytest.raises(RuntimeError, match="connection lost"):
        ld.run_schedule(ld.Warehouse(spark, new_workspace(spark, "broken")), sources, runs)
    assert calls.count(broken) == 2


@pytest.mark.parametrize("interval", [0, 2])
def test_two_documents_with_one_id_raise(spark, small, interval):
    """Both made-up documents hold the same ``_id`` under keys of their own."""
    at = [inputs.t(2023, 1, 30), None, inputs.t(2023, 3, 1, 4)][interval]
    path = f"{small}/user_docs.parquet"
    rows = pq.read_table(path).to_pylist()
    for n in (1, 2):
        doc = inputs.user_doc(77, {"$date": at.strftime("%Y-%m-%dT%H:%M:%SZ")})
        rows.append({"change_id": 9000 + n, "committed_at": at, "op": "insert", "doc_key": f"key-{n}", "doc": doc})
    inputs._write(path, rows, inputs.USER_SCHEMA)
    use_utc(spark)
    wh = ld.Warehouse(spark, new_workspace(spark, "repeated"))
    runs = jobs.schedule(spark, small)
    with pytest.raises(BatchKeyError):
        ld.run_schedule(wh, jobs.sources(spark, small), runs, order=jobs.SOURCE_ORDER)
    before = ld.Warehouse(spark, new_workspace(spark, "before"))
    if interval:
        ld.run_schedule(before, jobs.sources(spark, small, ["users"]), runs[:interval], order=jobs.SOURCE_ORDER)
    assert held(wh, ["users"]) == held(before, ["users"])


def test_loads_go_on_where_they_stopped(spark, small):
    use_utc(spark)
    runs = jobs.schedule(spark, small)
    sources = jobs.sources(spark, small)
    whole = jobs.run_full_schedule(spark, small).warehouse
    root = new_workspace(spark, "resumed")
    ld.run_schedule(ld.Warehouse(spark, root), sources, runs[:2], order=jobs.SOURCE_ORDER)
    resumed = ld.Warehouse(spark, root)
    ld.run_schedule(resumed, sources, runs[2:], order=jobs.SOURCE_ORDER)
    assert held(resumed) == held(whole)


def test_a_new_start_reads_only_what_changed(spark, small):
    """After a load that left nothing to retry, no source state is rebuilt from the whole log."""
    use_utc(spark)
    runs = [replace(r, fails_before=None) for r in jobs.schedule(spark, small)]
    whole = jobs.run_full_schedule(spark, small, runs=runs).warehouse
    root = new_workspace(spark, "starts")
    ld.run_schedule(ld.Warehouse(spark, root), jobs.sources(spark, small), runs[:1])

    def rebuilt(at):
        raise AssertionError("the whole log was read")

    for run in runs[1:]:
        ld.run_schedule(ld.Warehouse(spark, root), [replace(s, snapshot=rebuilt) for s in jobs.sources(spark, small)], [run])
    assert held(ld.Warehouse(spark, root)) == held(whole)


def test_a_failed_run_can_be_repeated_under_its_id(spark, small):
    use_utc(spark)
    source = jobs.sources(spark, small, ["savings_plan"])[0]
    poll = jobs.schedule(spark, small)[0].poll_micros
    tables = []
    for fails in (True, False):
        wh = ld.Warehouse(spark, new_workspace(spark, "retry"))
        if fails:
            assert not ld.sync_source(wh, source, 1, poll, fail_merge=True)["merged"]
        assert ld.sync_source(wh, source, 1, poll)["merged"]
        tables.append(held(wh, ["savings_plan"]))
    assert tables[0] == tables[1]


def test_stream_goes_on_after_a_commit_that_died(spark, small):
    use_utc(spark)
    log = cl.txn_log(small)
    rows = log.read(spark)
    tables = []
    for dies in (True, False):
        root = new_workspace(spark, "died")
        rows.write.parquet(f"{root}/landing")
        args = (f"{root}/landing", cl.log_schema(log.fields), f"{root}/checkpoint")
        stream = streams.upsert_stream(spark, log, root)
        if dies:
            commit = stream.table.commit_batch
            stream.table.commit_batch = lambda records, batch: commit(records.withColumn("record_key", F.raise_error(F.lit("task lost"))), batch)
            with pytest.raises(Exception, match="task lost"):
                streams.run_upsert_stream(spark, stream, *args)
            stream = streams.upsert_stream(spark, log, root)
        found = streams.run_upsert_stream(spark, stream, *args)
        tables.append({tuple(r) for r in found.select("record_key", "change_id", "batch_id").collect()})
    assert tables[0] == tables[1] and tables[0]


def cents(amount):
    return None if amount is None else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_models_hold_the_loaded_values_and_views_follow(spark, small):
    """The transaction that no cent column can hold is left out here."""
    path = f"{small}/txn_changes.parquet"
    inputs._write(path, [r for r in pq.read_table(path).to_pylist() if r["txn_id"] != "TX"], inputs.TXN_SCHEMA)
    res = jobs.run_full_schedule(spark, small, runs=jobs.schedule(spark, small)[:1])
    jobs._publish(spark, res, "followed_")
    for run in jobs.schedule(spark, small)[1:]:
        for source in jobs.sources(spark, small):
            ld.sync_source(res.warehouse, source, run.run_id, run.poll_micros)
    built = {name: frame for name, (_, frame) in jobs._publish(spark, res, "again_").items()}

    by_change = {r["change_id"]: r for name in bf.LOG_FILES.values() for r in bf.read(small, name)}
    source_rows = {n: [by_change[r.change_id] for r in res.warehouse.raw(n).read().select("change_id").collect()] for n in jobs.SOURCE_ORDER}
    owners = {r["plan_id"]: r["customer_uid"] for r in source_rows["savings_plan"]}
    naive = lambda ts: ts and bf.utc(ts).replace(tzinfo=None)
    want = {
        (r["txn_id"], r["plan_id"], owners.get(r["plan_id"]), cents(r["amount"]), r["currency"], r["side"], naive(r["updated_at"]))
        for r in source_rows["savings_transaction"]
    }
    fact = built["fct_transactions"].select("txn_id", "plan_id", "user_id", "amount", "currency", "side", "updated_at")
    assert {tuple(r) for r in fact.collect()} == want and fact.count() == len(want)
    plans = built["dim_savings_plans"].select("plan_id", "customer_uid", "amount", "status", "updated_at")
    assert {tuple(r) for r in plans.collect()} == {(r["plan_id"], r["customer_uid"], cents(r["amount"]), r["status"], naive(r["updated_at"])) for r in source_rows["savings_plan"]}
    documents = [json.loads(r["doc"]) for r in source_rows["users"]]
    users = built["dim_users"].select("user_id", "uid", "first_name")
    assert {tuple(r) for r in users.collect()} == {(bf.doc_id(d), d.get("Uid"), d.get("firstName")) for d in documents}
    for view, model in (("stg_users", "dim_users"), ("stg_savings_plans", "dim_savings_plans"), ("stg_savings_transactions", "fct_transactions")):
        assert spark.table(f"followed_{view}").count() == built[model].count()


def test_ranges_name_their_offset(monkeypatch):
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    assert live.cursor_slices(0, 10, 3) == [(0, 3), (3, 6), (6, 10)]
    assert live.cursor_slices(5, 6, 4) == [(5, 6)]
    assert live.range_predicates("at", -1, 1_000_000, 1) == [
        "at > TIMESTAMP WITH TIME ZONE '1969-12-31 23:59:59.999999+00:00' AND at <= TIMESTAMP WITH TIME ZONE '1970-01-01 00:00:01.000000+00:00'"
    ]


def test_times_before_1970_keep_their_fraction(spark):
    use_utc(spark)
    micros = [-75_000, -1_000_000, 0, 250_000]
    found = spark.createDataFrame([(m,) for m in micros], "m bigint").select("m", iso_text(F.timestamp_micros("m")).alias("t"))
    assert {r.m: r.t for r in found.collect()} == {m: (datetime(1970, 1, 1) + bf.timedelta(microseconds=m)).isoformat() for m in micros}
