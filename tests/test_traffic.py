"""Loads, repairs and reports move only what they need."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import inputs
from tidemark.operators import joins
from tidemark.operators import records as rec
from tidemark.plans import audits, jobs
from tidemark.plans import loader as ld
from tidemark.plans import models as md
from tidemark.session import new_workspace
from tidemark.sources import changelog as cl
from tidemark.sources.raw_table import RAW_SCHEMA, RawTable, list_dirs
from tidemark.streaming import jobs as streams
from tidemark.streaming import upserts as up


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return inputs.build(str(tmp_path_factory.mktemp("traffic")))


def forbidden(*_):
    raise AssertionError("more was read than needed")


def test_a_restored_table_keeps_its_batches(spark, small):
    whole = jobs.scheduled_warehouse(spark, small).warehouse
    version = whole.raw("savings_plan").current_version()
    copy = whole.copied(new_workspace(spark, "copy"), {"savings_plan": version}).raw("savings_plan")
    stored = lambda t: sorted((r.record_key, r.version, r.change_id) for r in t.batches().select("record_key", "version", "change_id").collect())
    held = lambda t: {(r.record_key, r.change_id, r.cursor) for r in t.read().collect()}
    assert stored(copy) == stored(whole.raw("savings_plan")) and held(copy) == held(whole.raw("savings_plan"))
    assert (copy.current_version(), copy.rows(), copy.watermark()) == (version, whole.raw("savings_plan").rows(), whole.raw("savings_plan").watermark())


def test_merges_do_not_count_the_table(spark, monkeypatch):
    monkeypatch.setattr(RawTable, "rows", forbidden)
    table = RawTable(spark, new_workspace(spark, "uncounted"))
    batch = spark.range(5).select(*[(F.col("id") if f.name == "record_key" else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    for _ in range(3):
        table.merge(batch)
    assert table.read().count() == 5
    assert max(table.bases()) > 0, "half of the records were outdated"


def test_repair_reads_whole_records_only_where_they_differ(spark, small):
    res = jobs.run_full_schedule(spark, small, runs=jobs.schedule(spark, small)[:1])
    source = jobs.sources(spark, small, ["savings_plan"])[0]
    poll = jobs.schedule(spark, small)[-1].poll_micros
    written = ld.repair_source(res.warehouse, replace(source, snapshot=forbidden), 90, poll)
    assert written.count()
    state = {(r.record_key, r.change_id) for r in source.snapshot(ld.micros_literal(poll)).collect()}
    assert state <= {(r.record_key, r.change_id) for r in res.warehouse.raw("savings_plan").read().collect()}


def test_lifetimes_tell_the_size_of_every_version(spark, small):
    table = jobs.scheduled_warehouse(spark, small).warehouse.raw("savings_plan")
    spans = table.lifetimes().collect()
    newest = {(r.record_key, r.change_id) for r in table.read().select("record_key", "change_id").collect()}
    for version in range(1, table.current_version() + 1):
        held = {(r.record_key, r.change_id) for r in table.read(version).select("record_key", "change_id").collect()}
        lasting = [r for r in spans if r.merged <= version and (r.replaced is None or r.replaced > version)]
        assert (sum(r.n for r in lasting), sum(r.n for r in lasting if r.replaced)) == (len(held), len(held - newest))


def test_key_estimates_do_not_merge_records(spark, small, monkeypatch):
    held = {n: t.count() for n, t in jobs.raw_frames(jobs.scheduled_warehouse(spark, small)).items()}
    monkeypatch.setattr(RawTable, "read", forbidden)
    assert {r.source: round(r.target_keys) for r in audits.approx_key_counts(spark, small).collect()} == held


def test_the_first_batch_of_a_stream_is_written_once(spark, small):
    log = cl.plan_log(small)
    stream = streams._run_log(spark, log, "first-batch")
    assert not list_dirs(spark, f"{stream.table.path}_batches")
    keys = log.read(spark).where("op != 'delete'").select(log.key).distinct().count()
    assert stream.table.read().count() == keys
    assert [r[3:] for r in stream.reports] == [(keys, keys, 0)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stamping_sends_no_loaded_keys_to_the_driver(spark):
    docs = spark.createDataFrame([(1, "a", '{"_id": "a"}'), (2, "b", '{"_id": "b"}'), (3, "c", '{"_id": "c", "last_updated_at": null}')], "change_id bigint, doc_key string, doc string")
    loaded = spark.createDataFrame([("b",), ("b",), ("z",)], "record_key string")
    stamped = rec.backfill_cursor(rec.documents_to_raw(docs), loaded, ld.micros_literal(7))
    found = {r.record_key: (r.stamped, r.micros) for r in stamped.select("record_key", "stamped", F.unix_micros("cursor").alias("micros")).collect()}
    assert found == {"a": (True, 7), "b": (False, None), "c": (False, None)}
    assert "Broadcast" not in plan(stamped)


def test_owners_are_not_sent_to_the_driver(spark):
    txns = spark.sql("SELECT * FROM VALUES ('t1', 'p'), ('t2', 'p'), ('t3', 'q'), ('t4', NULL) AS t(txn_id, plan_id)")
    owners = spark.sql("SELECT * FROM VALUES ('p', 'a'), ('q', 'b') AS t(plan_id, user_id)")
    # Without a busy plan nothing is broadcast, with one only the owner of that plan.
    for hot_rows, broadcasts in ((5, 0), (1, 1)):
        owned = joins.skew_split_join(txns, owners, "plan_id", hot_rows=hot_rows)
        assert plan(owned).count("BroadcastExchange") == broadcasts
        assert {r.txn_id: r.user_id for r in owned.collect()} == {"t1": "a", "t2": "a", "t3": "b", "t4": None}


def test_a_table_loaded_once_is_read_and_counted_as_it_is(spark, small, monkeypatch):
    monkeypatch.setattr(RawTable, "batches", forbidden)
    res = jobs.run_full_schedule(spark, small, runs=jobs.schedule(spark, small)[:1])
    table = res.warehouse.raw("savings_transaction")
    assert table.rows() == table.read().count() > 0
    assert "Exchange" not in plan(md.stg_savings_transactions(table.read()))


def test_a_stream_merge_moves_each_side_once(spark):
    rows = lambda *r: spark.createDataFrame(r, "record_key string, change_id bigint").selectExpr(
        "record_key", "timestamp_micros(change_id) AS committed_at", "change_id", "0L AS batch_id", "parse_json('{}') AS data"
    )
    merged = up.newer_wins(rows(("kept", 1), ("newer", 1), ("older", 5)), rows(("newer", 2), ("older", 4), ("new", 3)))
    found = {r.record_key: (r.change_id, r.applied, r.inserted) for r in merged.drop("data").collect()}
    assert found == {"kept": (1, False, False), "newer": (2, True, False), "older": (5, False, False), "new": (3, True, True)}
    assert plan(merged).count("Join") == 1 and "Broadcast" not in plan(merged)


def test_a_stream_batch_is_written_with_its_table_only(spark, small):
    log = cl.plan_log(small)
    changes, root = log.read(spark), new_workspace(spark, "later-batch")
    half = F.lit(changes.selectExpr("percentile(unix_micros(committed_at), 0.5)").first()[0])
    stream = streams.upsert_stream(spark, log, root)
    for part in (F.unix_micros("committed_at") <= half, F.unix_micros("committed_at") > half):
        changes.where(part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        streams.run_upsert_stream(spark, stream, f"{root}/landing", cl.log_schema(log.fields), f"{root}/checkpoint")
    assert stream.apply(changes.where("op = 'delete'"), 2) is None
    assert not list_dirs(spark, f"{stream.table.path}_batches") and stream.table.current_version() == 2
    held = {(r.record_key, r.change_id) for r in stream.table.read().drop("data").collect()}
    assert held == {(r.plan_id, r.change_id) for r in up.latest_changes(changes, log.key).collect()}
    assert stream.reports[0][4] + stream.reports[1][4] == len(held) and stream.reports[1][2] == changes.where(F.unix_micros("committed_at") > half).count()
