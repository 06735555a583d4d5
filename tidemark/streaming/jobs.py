"""Streaming jobs over a folder of change logs.

Each takes ``(spark, base)`` and runs its stream until it has caught up
with the logs (``availableNow``), then returns the table it maintains.  The
logs are read as streams straight from ``base``; a folder that receives new
log files keeps working the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cursor as C
from tidemark.functions import variants as V
from tidemark.plans import models as md
from tidemark.session import new_workspace, use_utc
from tidemark.sources import changelog as cl
from tidemark.sources.raw_table import VersionedTable
from tidemark.streaming import upserts as up


def upsert_stream(spark: SparkSession, log: cl.ChangeLog, root: str) -> up.UpsertStream:
    """The upsert stream of one change log, with its table under ``root``."""
    table = up.StreamTable(spark, f"{root}/raw/{log.name}", log.name)
    if log.name == "users":
        build = up.document_records
    else:
        build = up.table_records(log.field_names, log.key)
    return up.UpsertStream(log.name, table, log.key, build)


def run_upsert_stream(
    spark: SparkSession, stream: up.UpsertStream, log_path: str, schema, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run one upsert stream until caught up; returns its table."""
    use_utc(spark)
    source = up.read_log_stream(spark, log_path, schema, files_per_batch)
    up.run_until_caught_up(source, checkpoint, lambda df, eid: stream.apply(df, eid))
    return stream.table.read()


def _run_log(spark: SparkSession, log: cl.ChangeLog, label: str) -> up.UpsertStream:
    root = new_workspace(spark, label)
    stream = upsert_stream(spark, log, root)
    run_upsert_stream(spark, stream, up.file_glob(log.path), cl.log_schema(log.fields), f"{root}/checkpoints/{log.name}")
    return stream


def _typed(table: DataFrame, fields) -> list:
    return [F.variant_get(F.col("data"), V.path(f.name), f.dataType.simpleString()).alias(f.name) for f in fields.fields]


def stream_upsert_plans(spark: SparkSession, base: str) -> DataFrame:
    """The plan raw table kept current by streaming the plan change log."""
    log = cl.plan_log(base)
    t = _run_log(spark, log, "stream-plans").table.read()
    return t.select(*_typed(t, log.fields), F.col("change_id").alias("applied_change_id"))


def stream_upsert_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction raw table kept current by streaming its change log."""
    log = cl.txn_log(base)
    t = _run_log(spark, log, "stream-transactions").table.read()
    return t.select(*_typed(t, log.fields), F.col("change_id").alias("applied_change_id"))


def stream_upsert_users(spark: SparkSession, base: str) -> DataFrame:
    """The user raw table kept current by streaming the document change log."""
    log = cl.user_log(base)
    t = _run_log(spark, log, "stream-users").table.read()
    return users_view(t)


def users_view(t: DataFrame) -> DataFrame:
    """Profile fields of streamed user records; the cursor as an instant."""
    data = F.col("data")
    return t.select(
        F.coalesce(V.oid_text(V.field(data, "_id")), F.col("record_key")).alias("user_id"),
        *[F.expr(V.strict_text(f)).alias(a) for f, _, a in md.USER_COLUMNS[1:6]],
        C.document_cursor_instant(V.field(data, "last_updated_at")).alias("last_updated_at"),
    )


def stream_load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per micro-batch of the three change streams: rows read, changes
    applied, and how many of those inserted or replaced a record."""
    rows = []
    for log, label in (
        (cl.user_log(base), "stream-users"),
        (cl.txn_log(base), "stream-transactions"),
        (cl.plan_log(base), "stream-plans"),
    ):
        rows.extend(_run_log(spark, log, label).reports)
    return spark.createDataFrame(rows, up.REPORT_SCHEMA)


def stream_dedupe_txn_changes(spark: SparkSession, base: str) -> DataFrame:
    """The transaction change stream without redelivered events.

    Deduplication state is keyed by ``change_id`` and kept by the query's
    checkpoint, so a redelivery is dropped however late it arrives."""
    use_utc(spark)
    log = cl.txn_log(base)
    root = new_workspace(spark, "stream-dedupe")
    source = up.read_log_stream(spark, up.file_glob(log.path), cl.log_schema(log.fields))
    deduped = source.select("change_id", "txn_id", "committed_at", "op").dropDuplicates(["change_id"])
    q = (
        deduped.writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoints/dedupe")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema("change_id bigint, txn_id string, committed_at timestamp, op string").parquet(f"{root}/out")


def stream_fct_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction fact maintained while transaction and plan changes
    stream in: after each micro-batch both tables are current and the fact
    is rewritten from them, so owners follow plan changes."""
    use_utc(spark)
    root = new_workspace(spark, "stream-fact")
    tl, pl = cl.txn_log(base), cl.plan_log(base)
    txns = upsert_stream(spark, tl, root)
    plans = upsert_stream(spark, pl, root)
    fact = VersionedTable(spark, f"{root}/marts/fct_transactions", "fct_transactions")

    def as_changes(log: cl.ChangeLog, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(log.name).alias("source"),
            "change_id",
            "committed_at",
            "op",
            F.col(log.key).alias("key"),
            F.to_variant_object(F.struct(*log.field_names)).alias("payload"),
        )

    both = as_changes(tl, up.read_log_stream(spark, up.file_glob(tl.path), cl.log_schema(tl.fields))).unionByName(
        as_changes(pl, up.read_log_stream(spark, up.file_glob(pl.path), cl.log_schema(pl.fields)))
    )

    def payload_records(latest: DataFrame) -> DataFrame:
        return latest.select(F.col("key").alias("record_key"), "committed_at", "change_id", F.col("payload").alias("data"))

    txns.key = plans.key = "key"
    txns.to_records = plans.to_records = payload_records

    def on_batch(df: DataFrame, batch_id: int) -> None:
        if fact.current_version() is not None and fact.current_version() > batch_id:
            return
        txns.apply(df.where(F.col("source") == tl.name), batch_id)
        plans.apply(df.where(F.col("source") == pl.name), batch_id)
        stg_txns = md.stg_savings_transactions(txns.table.read())
        dim_plans = md.stg_savings_plans(plans.table.read())
        out = md.fct_transactions(stg_txns, dim_plans)
        fact.write_version(out, batch_id + 1)

    up.run_until_caught_up(both, f"{root}/checkpoints/fact", on_batch)
    return fact_frame(spark, fact)


def fact_frame(spark: SparkSession, fact: VersionedTable) -> DataFrame:
    v = fact.current_version()
    if v is None:
        raise RuntimeError("the fact stream produced no version")
    return spark.read.parquet(fact.version_path(v))
