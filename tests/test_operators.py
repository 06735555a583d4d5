"""Edge cases of the record, incremental and join operators on small rows
built here (all values are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import cursor as C
from tidemark.operators import incremental as inc
from tidemark.operators import joins
from tidemark.operators import records as rec
from tidemark.plans import models as md
from tidemark.plans.loader import Source, Warehouse, sync_source
from tidemark.sources import documents
from tidemark.sources.raw_table import RawTable


def _docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "change_id bigint, doc string")


def test_offsets_are_applied_for_the_watermark(spark):
    raw = rec.documents_to_raw(
        _docs(spark, [
            '{"_id": {"$oid": "a1"}, "last_updated_at": "2024-03-01T10:00:00+02:00"}',
            '{"_id": {"$oid": "a2"}, "last_updated_at": {"$date": "2024-03-01T09:00:00Z"}}',
        ]),
        key=None,
    )
    wm = inc.high_watermark(raw).select(F.date_format("watermark", "yyyy-MM-dd HH:mm:ss").alias("w")).first()["w"]
    assert wm == "2024-03-01 09:00:00"


def test_date_cursor_text_drops_a_zero_fraction(spark):
    raw = rec.documents_to_raw(
        _docs(spark, [
            '{"_id": {"$oid": "b1"}, "last_updated_at": {"$date": "2024-03-01T09:00:00Z"}}',
            '{"_id": {"$oid": "b2"}, "last_updated_at": {"$date": "2024-03-01T09:00:00.250Z"}}',
            '{"_id": {"$oid": "b3"}, "last_updated_at": "2024-03-01T09:00:00-05:00"}',
            '{"_id": {"$oid": "b4"}, "last_updated_at": null}',
            '{"_id": {"$oid": "b5"}}',
        ]),
        key=None,
    )
    got = {r["record_key"]: r["t"] for r in raw.select("record_key", F.variant_get("data", "$.last_updated_at", "string").alias("t")).collect()}
    assert got == {
        "b1": "2024-03-01T09:00:00",
        "b2": "2024-03-01T09:00:00.250000",
        "b3": "2024-03-01T09:00:00-05:00",
        "b4": None,
        "b5": None,
    }
    present = {r["record_key"] for r in raw.where(F.variant_get("data", "$.last_updated_at", "variant").isNotNull()).collect()}
    assert "b5" not in present and "b4" in present


def test_changed_since_is_strict_and_drops_null_cursors(spark):
    df = spark.createDataFrame(
        [("k1", 10), ("k2", 11), ("k3", None)], "record_key string, c bigint"
    ).withColumn("cursor", F.timestamp_micros("c"))
    got = {r["record_key"] for r in inc.changed_since(df, "cursor", C.instant_literal(10)).collect()}
    assert got == {"k2"}
    assert {r["record_key"] for r in inc.changed_since(df, "cursor", C.instant_literal(9)).collect()} == {"k1", "k2"}


def test_repeated_or_null_keys_raise(spark):
    dup = spark.createDataFrame([("k",), ("k",)], "record_key string")
    with pytest.raises(inc.BatchKeyError):
        inc.assert_unique_keys(dup)
    with pytest.raises(inc.BatchKeyError):
        inc.assert_unique_keys(dup, null_keys=1)
    inc.assert_unique_keys(spark.createDataFrame([("a",), ("b",)], "record_key string"))


def test_upsert_replaces_whole_records_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "record_key string, v string")
    batch = spark.createDataFrame([("1", "new"), ("3", "add")], "record_key string, v string")
    got = {r["record_key"]: r["v"] for r in inc.upsert(target, batch, batch_rows=2).collect()}
    assert got == {"1": "new", "2": "keep", "3": "add"}


def test_amounts_round_half_away_from_zero(spark):
    rows = spark.createDataFrame(
        [("p1", Decimal("1.005")), ("p2", Decimal("-1.005"))], "plan_id string, amount decimal(38,18)"
    ).withColumn("updated_at", F.current_timestamp())
    raw = rec.rows_to_raw(rows, "plan_id", "updated_at", ["plan_id", "amount"])
    got = {r["plan_id"]: r["amount"] for r in md.stg_savings_plans(raw).collect()}
    assert got == {"p1": Decimal("1.01"), "p2": Decimal("-1.01")}


def test_strict_casts_raise(spark):
    raw = rec.documents_to_raw(_docs(spark, ['{"_id": "x", "amount": "abc"}']), key=None)
    with pytest.raises(Exception):
        raw.select(F.variant_get("data", "$.amount", "decimal(18,2)")).collect()
    wide = rec.documents_to_raw(_docs(spark, ['{"_id": "y", "Uid": {"nested": 1}}']), key=None)
    with pytest.raises(Exception):
        md.stg_users(wide).collect()


def test_field_names_are_case_sensitive(spark):
    raw = rec.documents_to_raw(_docs(spark, ['{"_id": {"$oid": "c1"}, "uid": "cus_1"}']), key=None)
    row = md.stg_users(raw).first()
    assert row["uid"] is None and row["user_id"] == "c1"


def test_malformed_document_fails_the_scan(spark):
    bad = _docs(spark, ['{"_id": 1}', '{"_id": '])
    with pytest.raises(Exception):
        documents.scan_documents(bad).collect()
    with pytest.raises(Exception):
        documents.scan_documents(bad).count()
    assert documents.scan_documents(_docs(spark, ['{"_id": 1}', None])).count() == 2


def test_failed_merge_leaves_table_and_watermark(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))

    def snap(at):
        rows = spark.createDataFrame([("k1", 5)], "plan_id string, u bigint").withColumn("updated_at", F.timestamp_micros("u"))
        return rec.rows_to_raw(rows, "plan_id", "updated_at", ["plan_id", "updated_at"])

    src = Source("savings_plan", "plan_id", "updated_at", False, snap)
    r = sync_source(wh, src, 1, 100, fail_merge=True)
    assert not r["merged"] and wh.raw("savings_plan").current_version() is None
    r2 = sync_source(wh, src, 2, 100)
    assert r2["merged"] and r2["inserted"] == 1
    assert wh.raw("savings_plan").stats().watermark_micros == 5


def test_raw_tables_send_no_keys_to_the_driver_and_rewrite_only_outdated_records(spark, tmp_path):
    table = RawTable(spark, f"{tmp_path}/raw")

    def merge(first, last, cursor):
        rows = spark.range(first, last).select(F.col("id").cast("string").alias("plan_id"), F.timestamp_micros(F.lit(cursor)).alias("updated_at"))
        return table.merge(rec.rows_to_raw(rows, "plan_id", "updated_at", ["plan_id"]).withColumn("loaded_run_id", F.lit(cursor)))

    for n in range(4):
        merge(10 * n, 10 * n + 12, n + 1)
    assert list(table.bases()) == [0] and [table.rows(v) for v in range(5)] == [0, 12, 22, 32, 42]
    assert "Broadcast" not in table.read()._jdf.queryExecution().executedPlan().toString()
    for n in range(4, 6):
        merge(0, 42, n + 1)
    assert max(table.bases()) > 0 and table.stats().rows == 42
    assert {r.loaded_run_id for r in table.read().collect()} == {6} and RawTable(spark, table.path).stats() == table.stats()


def test_skew_split_join_matches_plain_join(spark):
    left = spark.createDataFrame(
        [(f"t{i}", "hot" if i % 3 else f"p{i}") for i in range(60)] + [("tn", None)], "txn_id string, plan_id string"
    )
    right = spark.createDataFrame([("hot", "owner"), ("p3", "o3"), ("p6", "o6")], "plan_id string, user_id string")
    for how in ("left", "left_anti", "left_semi"):
        split = joins.skew_split_join(left, right, "plan_id", how, hot_rows=5)
        got = sorted(map(repr, map(tuple, split.collect())))
        want = sorted(map(repr, map(tuple, left.join(right, "plan_id", how).select(*split.columns).collect())))
        assert got == want
