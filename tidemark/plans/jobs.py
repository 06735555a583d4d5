"""Jobs over a folder of source tables.

Every job takes ``(spark, base)``, where ``base`` is a folder holding the
change logs ``user_docs``, ``plan_changes``, ``txn_changes`` and the poll
schedule ``sync_runs`` as Parquet, and returns a DataFrame.  Jobs that need
the raw tables "after the scheduled loads" share one run of the schedule
per Spark application and folder (:func:`scheduled_warehouse`); the run
itself is the ``sync_all_runs`` job.
"""

from __future__ import annotations

import functools
import os
import threading
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import variants as V
from tidemark.functions.cursor import epoch
from tidemark.operators import incremental as inc
from tidemark.operators import records as rec
from tidemark.operators.document_schema import document_schema
from tidemark.sources import documents as docs_src
from tidemark.plans import history as hist
from tidemark.plans import loader as ld
from tidemark.plans import models as md
from tidemark.plans.payments import payment_gaps
from tidemark.session import new_workspace, use_utc
from tidemark.sources import changelog as cl
from tidemark.sources import live
from tidemark.sources.raw_table import RawTable, exists, stage

SOURCE_ORDER = ("users", "savings_transaction", "savings_plan")
DAY_MICROS = 86_400_000_000


def logs(base: str) -> dict[str, cl.ChangeLog]:
    base = base.rstrip("/")
    return {
        "users": cl.user_log(base),
        "savings_transaction": cl.txn_log(base),
        "savings_plan": cl.plan_log(base),
    }


def sources(spark: SparkSession, base: str, names=SOURCE_ORDER) -> list[ld.Source]:
    lg = logs(base)
    out = []
    for n in names:
        if n == "users":
            out.append(ld.collection_from_log(lg[n], spark))
        else:
            out.append(ld.table_from_log(lg[n], spark))
    return out


def schedule(spark: SparkSession, base: str) -> list[ld.Run]:
    return ld.read_schedule(spark, f"{base.rstrip('/')}/sync_runs.parquet")


@dataclass
class ScheduleResult:
    warehouse: ld.Warehouse
    reports: list[dict]
    runs: list[ld.Run]


_DONE: dict[tuple, ScheduleResult] = {}
_LOCK = threading.Lock()


def run_full_schedule(
    spark: SparkSession,
    base: str,
    names=SOURCE_ORDER,
    lookback_micros: int = 0,
    runs: list[ld.Run] | None = None,
    label: str = "schedule",
) -> ScheduleResult:
    """Run the poll schedule into a fresh warehouse."""
    use_utc(spark)
    wh = ld.Warehouse(spark, new_workspace(spark, label))
    runs = schedule(spark, base) if runs is None else runs
    reports = ld.run_schedule(wh, sources(spark, base, names), runs, lookback_micros, order=SOURCE_ORDER)
    return ScheduleResult(wh, reports, runs)


def scheduled_warehouse(spark: SparkSession, base: str) -> ScheduleResult:
    """The warehouse left by the scheduled loads of all three sources, run
    once per Spark application and source folder."""
    use_utc(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(base))
    with _LOCK:
        if key not in _DONE:
            _DONE[key] = run_full_schedule(spark, base)
        return _DONE[key]


def raw_frames(res: ScheduleResult) -> dict[str, DataFrame]:
    return {n: res.warehouse.raw(n).read() for n in SOURCE_ORDER}


# -- loads ---------------------------------------------------------------


def sync_all_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every key the three raw tables hold after the scheduled loads, with
    its stored cursor and the last run that wrote it."""
    res = scheduled_warehouse(spark, base)
    return sync_all_frame(res.warehouse)


# -- models --------------------------------------------------------------


_MARTS: dict[tuple, dict] = {}


def _publish(spark: SparkSession, res: ScheduleResult, prefix: str = "") -> dict[str, tuple[str, DataFrame]]:
    return md.build_marts(md.Marts(spark, res.warehouse.root, prefix), res.warehouse.raw)


def _marts(spark: SparkSession, base: str) -> dict[str, tuple[str, DataFrame]]:
    res = scheduled_warehouse(spark, base)
    key = ("marts", spark.sparkContext.applicationId, os.path.abspath(base))
    with _LOCK:
        if key not in _MARTS:
            _MARTS[key] = _publish(spark, res)
        return _MARTS[key]


def build_marts(spark: SparkSession, base: str) -> DataFrame:
    """Publish the staging views and overwrite the dimensions and fact over
    the scheduled raw tables; one row per model with its kind and row count."""
    res = scheduled_warehouse(spark, base)
    built = _publish(spark, res)
    rows = [(name, kind, df.count()) for name, (kind, df) in built.items()]
    return spark.createDataFrame(rows, "model string, kind string, n_rows bigint")


def refresh_marts_per_run(spark: SparkSession, base: str) -> DataFrame:
    """What every model shows after each scheduled run: rows and latest change.

    Each run starts anew and knows only the tables that earlier ones left.  The
    staging views are published once, before the first run; the tables are
    rebuilt after each run that loads all sources.  Views are read before the next
    run begins; a built table never changes, so it is read while that run loads."""
    use_utc(spark)
    root = new_workspace(spark, "runs")
    marts = md.Marts(spark, root, "per_run_")
    md.publish_views(marts, ld.Warehouse(spark, root).raw)
    shown = []
    with ThreadPoolExecutor(2) as pool:

        def read(run_id: int, kind: str, models: dict[str, DataFrame | None]) -> Future:
            shown.extend((run_id, name, kind, 0, None) for name, df in models.items() if df is None)
            counts = [_shown(df, run_id, name, kind) for name, df in models.items() if df is not None]
            return pool.submit(lambda: shown.extend(functools.reduce(DataFrame.unionByName, counts).collect() if counts else []))

        reads = []
        for run in schedule(spark, base):
            wh = ld.Warehouse(spark, root)
            ld.run_schedule(wh, sources(spark, base), [run], order=SOURCE_ORDER)
            views = {name: spark.table(marts.prefix + name) for name in md.VIEWS}
            views_read = read(run.run_id, "view", views)
            if run.fails_before is None:
                md.build_tables(marts, wh.raw)
            reads.append(read(run.run_id, "table", {name: marts.table(name) for name in md.TABLES}))
            views_read.result()
        for tables_read in reads:
            tables_read.result()
    return spark.createDataFrame(shown, "run_id bigint, model string, kind string, n_rows bigint, latest_change timestamp_ntz")


def _shown(model: DataFrame, run_id: int, name: str, kind: str) -> DataFrame:
    changed = "last_updated_at" if "last_updated_at" in model.columns else "updated_at"
    return model.agg(F.count("*").alias("n_rows"), F.max(changed).alias("latest_change")).select(
        F.lit(run_id).alias("run_id"), F.lit(name).alias("model"), F.lit(kind).alias("kind"), "n_rows", "latest_change"
    )


def _plan_history(spark: SparkSession, base: str) -> DataFrame:
    wh = scheduled_warehouse(spark, base).warehouse
    history = hist.PlanHistory(spark, f"{wh.root}/marts/plan_history", wh.raw("savings_plan"))
    with _LOCK:
        history.extend()
    return history.read()


def snapshot_savings_plans(spark: SparkSession, base: str) -> DataFrame:
    """Every plan version that the scheduled loads merged, with the period in which it was current."""
    return _plan_history(spark, base)


def txn_owner_at_time(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction with its plan's owner when it took place, beside the current one."""
    return hist.owners_at_time(fct_transactions(spark, base), _plan_history(spark, base))


def repair_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Bring in what the scheduled loads missed or left stale, and say for every
    record held afterwards whether the repair inserted, replaced or kept it.

    Works on a copy, since other jobs read the tables as the loads left them."""
    res = scheduled_warehouse(spark, base)
    wh = res.warehouse.copied(new_workspace(spark, "repair"), {n: res.warehouse.raw(n).current_version() or 0 for n in SOURCE_ORDER})
    last = max(res.runs, key=lambda run: run.run_id)
    parts = []
    for source in sources(spark, base):
        written = ld.repair_source(wh, source, last.run_id, last.poll_micros)
        held = wh.raw(source.name).read().select("record_key", "cursor").join(written, "record_key", "left")
        parts.append(held.select(F.lit(source.name).alias("source"), "record_key", "cursor", F.coalesce("action", F.lit("kept")).alias("action")))
    return functools.reduce(DataFrame.unionByName, parts)


FIRST_BAD_RUN = 20


def undo_bad_loads(spark: SparkSession, base: str, first_bad: int = FIRST_BAD_RUN) -> DataFrame:
    """Every key held after the loads from ``first_bad`` on are undone and one run catches up.

    The tables are restored from their stored versions, in a warehouse of their
    own; the catch-up polls at the last scheduled instant."""
    res = scheduled_warehouse(spark, base)
    good = {n: max((r["version"] or 0 for r in res.reports if r["source"] == n and r["run_id"] < first_bad), default=0) for n in SOURCE_ORDER}
    wh = res.warehouse.copied(new_workspace(spark, "undo"), good)
    last = max(res.runs, key=lambda run: run.run_id)
    ld.run_schedule(wh, sources(spark, base), [ld.Run(last.run_id + 1, last.poll_micros)], order=SOURCE_ORDER)
    return sync_all_frame(wh)


def stg_users(spark: SparkSession, base: str) -> DataFrame:
    return md.stg_users(raw_frames(scheduled_warehouse(spark, base))["users"])


def stg_savings_plans(spark: SparkSession, base: str) -> DataFrame:
    return md.stg_savings_plans(raw_frames(scheduled_warehouse(spark, base))["savings_plan"])


def stg_savings_transactions(spark: SparkSession, base: str) -> DataFrame:
    return md.stg_savings_transactions(raw_frames(scheduled_warehouse(spark, base))["savings_transaction"])


def dim_users(spark: SparkSession, base: str) -> DataFrame:
    return _marts(spark, base)["dim_users"][1]


def dim_savings_plans(spark: SparkSession, base: str) -> DataFrame:
    return _marts(spark, base)["dim_savings_plans"][1]


def fct_transactions(spark: SparkSession, base: str) -> DataFrame:
    return _marts(spark, base)["fct_transactions"][1]


def _trimmed(name: str) -> Column:
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def fct_amount_by_currency(spark: SparkSession, base: str) -> DataFrame:
    """Transactions and their total amount per UTC day, currency and side,
    whatever the case and surrounding white space of the two."""
    groups = [
        F.to_date("txn_timestamp").alias("txn_date"),
        F.upper(_trimmed("currency")).alias("currency"),
        F.lower(_trimmed("side")).alias("side"),
    ]
    return fct_transactions(spark, base).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("amount").cast("decimal(38,2)").alias("total_amount")
    )


def monthly_user_statements(spark: SparkSession, base: str) -> DataFrame:
    """Each user's savings statement per currency and UTC month with trades:
    opening balance, bought, sold and closing balance.

    Soft-deleted transactions do not count, nor do those without owner,
    amount, currency, time or a known side.  The months of a user are summed
    before they are put in order, so a very active user is one short window."""
    facts = fct_transactions(spark, base).withColumn("side", F.lower(_trimmed("side")))
    counting = facts.where(
        "user_id is not null and amount is not null and currency is not null and txn_timestamp is not null "
        "and deleted_at is null and side in ('buy', 'sell')"
    )

    def total(side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias(side)

    monthly = counting.groupBy(
        "user_id", F.upper(_trimmed("currency")).alias("currency"), F.trunc("txn_timestamp", "month").alias("month")
    ).agg(total("buy"), total("sell"))
    so_far = Window.partitionBy("user_id", "currency").orderBy("month")
    balanced = monthly.withColumn("closing", F.sum(F.col("buy") - F.col("sell")).over(so_far))
    amounts = {"opening_balance": F.col("closing") - F.col("buy") + F.col("sell"), "bought": F.col("buy"), "sold": F.col("sell"), "closing_balance": F.col("closing")}
    return balanced.select("user_id", "currency", "month", *(a.cast("decimal(38,2)").alias(name) for name, a in amounts.items()))


def plan_payment_gaps(spark: SparkSession, base: str) -> DataFrame:
    """How regularly each plan was paid into by the end of 2024, against its own schedule."""
    return payment_gaps(dim_savings_plans(spark, base), fct_transactions(spark, base), "2025-01-01")


# -- source states ---------------------------------------------------------


def _at(text: str):
    return F.lit(text).cast("timestamp")


def plan_source_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The plan table as it stood at 2024-06-15T00:00:00Z."""
    use_utc(spark)
    log = cl.plan_log(base)
    state = cl.state_as_of(log.read(spark), log.key, _at("2024-06-15T00:00:00Z"))
    return state.select(*log.field_names, "committed_at")


def txn_source_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The transaction table as it stood at 2024-06-15T00:00:00Z."""
    use_utc(spark)
    log = cl.txn_log(base)
    state = cl.state_as_of(log.read(spark), log.key, _at("2024-06-15T00:00:00Z"))
    return state.select(*log.field_names, "committed_at")


def user_source_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The user collection as it stood at 2024-06-15T00:00:00Z."""
    use_utc(spark)
    log = cl.user_log(base)
    state = cl.state_as_of(log.read(spark), log.key, _at("2024-06-15T00:00:00Z"))
    return state.select("doc_key", "doc", "committed_at")


def _raw_fields(raw: DataFrame, fields) -> list:
    """Source fields read back from raw records with their source types."""
    return [F.variant_get(F.col("data"), f'$["{f.name}"]', f.dataType.simpleString()).alias(f.name) for f in fields.fields]


def sync_savings_plan_runs(spark: SparkSession, base: str) -> DataFrame:
    """The raw plan records after the scheduled loads, every field exactly
    as in the log row last loaded, and the last run that wrote it."""
    raw = raw_frames(scheduled_warehouse(spark, base))["savings_plan"]
    return raw.select(*_raw_fields(raw, cl.PLAN_FIELDS), "loaded_run_id")


def sync_savings_transaction_runs(spark: SparkSession, base: str) -> DataFrame:
    """The raw transaction records after the scheduled loads (memo included)."""
    raw = raw_frames(scheduled_warehouse(spark, base))["savings_transaction"]
    return raw.select(*_raw_fields(raw, cl.TXN_FIELDS), "loaded_run_id")


def sync_users_runs(spark: SparkSession, base: str) -> DataFrame:
    """The raw user records after the scheduled loads: profile fields as
    text, the stored cursor, whether it came from the backfill stamp, and
    the last run that wrote the record."""
    raw = raw_frames(scheduled_warehouse(spark, base))["users"]
    return raw.select(
        F.col("record_key").alias("user_id"),
        *[F.expr(V.strict_text(f)).alias(a) for f, _, a in md.USER_COLUMNS[1:6]],
        F.col("cursor").alias("last_updated_at"),
        "stamped",
        "loaded_run_id",
    )


def load_report_runs(spark: SparkSession, base: str) -> DataFrame:
    """Per scheduled run and source reached: watermark used and rows
    extracted, updated and inserted, records held after, and whether the
    merge went through."""
    res = scheduled_warehouse(spark, base)
    return ld.reports_frame(spark, res.reports).select(
        "run_id", "source", "watermark_used", "extracted", "updated", "inserted", "target_rows", "merged"
    )


def merge_versions_per_table(spark: SparkSession, base: str) -> DataFrame:
    """The version history of each raw table: the run that wrote a version,
    the records then held and the watermark.  Empty batches and failed
    merges make no version."""
    res = scheduled_warehouse(spark, base)
    rows = []
    for name in SOURCE_ORDER:
        merges = sorted((r for r in res.reports if r["source"] == name and r["merged"] and r["extracted"]), key=lambda r: r["run_id"])
        rows += [(name, n, r["run_id"], r["target_rows"], r["watermark_after_micros"]) for n, r in enumerate(merges, 1)]
    versions = spark.createDataFrame(rows, "source string, version bigint, run_id bigint, n_rows bigint, micros bigint")
    return versions.withColumn("watermark", F.timestamp_micros("micros")).drop("micros")


def raw_table_upkeep(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """The versions of each raw table that can still be read after the scheduled
    loads and an upkeep that keeps those current in the last ``days``: the run
    that wrote each, its records, and how many of them a later merge replaced."""
    res = run_full_schedule(spark, base, label="upkeep")
    polls = {run.run_id: run.poll_micros for run in res.runs}
    since = polls[max(polls)] - days * DAY_MICROS
    parts = []
    for name in SOURCE_ORDER:
        merges = sorted((r["version"], r["run_id"]) for r in res.reports if r["source"] == name and r["merged"] and r["extracted"])
        replaced_at = [polls[run_id] for _, run_id in merges[1:]] + [since + 1]
        kept = [merge for merge, end in zip(merges, replaced_at) if end > since]
        table = res.warehouse.raw(name)
        if kept:
            table.expire(kept[0][0])
        versions = spark.createDataFrame(kept, "version bigint, run_id bigint")
        # A version holds the records merged by then that no later merge up to it replaced.
        lasting = versions.join(table.lifetimes(), F.expr("version >= merged and (replaced is null or version < replaced)"))
        counts = lasting.groupBy("version", "run_id").agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("replaced").isNull(), 0).otherwise(F.col("n"))).alias("n_outdated"))
        parts.append(counts.select(F.lit(name).alias("source"), "version", "run_id", "n_rows", "n_outdated"))
    return functools.reduce(DataFrame.unionByName, parts)


def merge_actions_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Per run, source and merged key: ``insert`` when the raw table lacked
    the key before that merge, else ``update``, with the batch cursor.

    Keys only enter a raw table through merges, so a key's first merged
    batch is its insert; one window over the staged batches decides."""
    res = scheduled_warehouse(spark, base)
    parts = [
        res.warehouse.raw(n).batches().select(F.col("loaded_run_id").alias("run_id"), F.lit(n).alias("source"), "record_key", "cursor")
        for n in SOURCE_ORDER
    ]
    allb = functools.reduce(DataFrame.unionByName, parts)
    first = F.row_number().over(Window.partitionBy("source", "record_key").orderBy("run_id"))
    return allb.select(
        "run_id", "source", "record_key",
        F.when(first == 1, F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        "cursor",
    )


def backfill_cursor(spark: SparkSession, base: str) -> DataFrame:
    """Every document that the scheduled loads ever stamped, with the run and
    instant of its last stamp.  The source log is only read.

    A stamp lapses when its run does not load it, since the watermark is
    ahead of the poll or the merge fails; the next run then stamps anew."""
    wh = scheduled_warehouse(spark, base).warehouse
    stamps = wh.batches("users").where("stamped").select("record_key", "cursor", F.col("loaded_run_id").alias("run_id"))
    if exists(spark, wh.lapsed_path("users")):
        stamps = stamps.unionByName(spark.read.schema(stamps.schema).parquet(wh.lapsed_path("users")))
    return stamps.groupBy(F.col("record_key").alias("doc_id")).agg(F.max("run_id").alias("run_id"), F.max_by("cursor", "run_id").alias("stamped_at"))


def high_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Per raw table, the watermark the next incremental run would use."""
    res = scheduled_warehouse(spark, base)
    parts = [
        inc.high_watermark(res.warehouse.raw(n).read()).select(F.lit(n).alias("source"), "watermark")
        for n in SOURCE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_after_failed_run(spark: SparkSession, base: str) -> DataFrame:
    """The plan raw table right after the retry that follows the first run
    whose plan merge fails: each plan's cursor and the run that loaded it."""
    res = scheduled_warehouse(spark, base)
    failed = [r.run_id for r in res.runs if r.fails_before == "savings_plan"]
    if not failed:
        raise ValueError("the schedule has no run whose plan merge fails")
    later = [r.run_id for r in res.runs if r.run_id > failed[0]]
    upto = later[0] if later else failed[0]
    versions = [r["version"] for r in res.reports if r["source"] == "savings_plan" and r["run_id"] <= upto and r["merged"]]
    table = res.warehouse.raw("savings_plan")
    v = versions[-1] if versions else None
    raw = table.read(v) if v is not None else table.read(None).limit(0)
    return raw.select(F.col("record_key").alias("plan_id"), F.col("cursor").alias("updated_at"), "loaded_run_id")


def repeat_run_idempotent(spark: SparkSession, base: str) -> DataFrame:
    """Repeat the last scheduled poll once more after the schedule and
    report what it loads (nothing, when loads are idempotent)."""
    res = scheduled_warehouse(spark, base)
    last = res.runs[-1]
    run_id = max(r.run_id for r in res.runs) + 1
    rows = []
    for src in sources(spark, base):
        r = ld.sync_source(res.warehouse, src, run_id, last.poll_micros)
        before = r["target_rows"] - r["inserted"]
        rows.append((src.name, r["extracted"], r["updated"], r["inserted"], r["target_rows"] - before))
    return spark.createDataFrame(rows, "source string, extracted bigint, updated bigint, inserted bigint, target_rows_added bigint")


def initial_load_all(spark: SparkSession, base: str) -> DataFrame:
    """The first load of all three sources into empty raw tables at the
    first scheduled poll: each loaded key with its stored cursor."""
    first = schedule(spark, base)[0]
    res = run_full_schedule(spark, base, runs=[ld.Run(first.run_id, first.poll_micros, None)], label="initial-load")
    return sync_all_frame(res.warehouse).select("source", "record_key", "cursor")


def sync_all_frame(wh: ld.Warehouse) -> DataFrame:
    parts = [
        wh.raw(n).read().select(F.lit(n).alias("source"), "record_key", "cursor", "loaded_run_id")
        for n in SOURCE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh_marts(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the raw tables from empty at the last poll and rebuild the
    marts over them; returns the transaction fact."""
    last = schedule(spark, base)[-1]
    res = run_full_schedule(spark, base, runs=[ld.Run(last.run_id, last.poll_micros, None)], label="full-refresh")
    built = _publish(spark, res, "full_refresh_")
    return built["fct_transactions"][1]


def sync_plans_with_lookback(spark: SparkSession, base: str) -> DataFrame:
    """Plans alone over the schedule, re-reading seven days before the
    watermark on every run so late-arriving changes still load."""
    res = run_full_schedule(spark, base, names=("savings_plan",), lookback_micros=7 * DAY_MICROS, label="plans-lookback")
    raw = res.warehouse.raw("savings_plan").read()
    return raw.select(
        F.col("record_key").alias("plan_id"),
        F.col("cursor").alias("updated_at"),
        F.variant_get(F.col("data"), '$["status"]', "string").alias("status"),
        F.variant_get(F.col("data"), '$["amount"]', "decimal(38,18)").alias("amount"),
        "loaded_run_id",
    )


# -- change selection, merges and record shapes ------------------------------------

FINAL_POLL = "2025-01-01T02:00:00Z"


def _state(spark: SparkSession, log: cl.ChangeLog, at: str) -> DataFrame:
    use_utc(spark)
    return cl.state_as_of(log.read(spark), log.key, _at(at))


def changed_plans_since(spark: SparkSession, base: str) -> DataFrame:
    """Plans of the table at 2024-07-01T02:00Z changed strictly after the
    watermark 2024-06-01T02:00Z."""
    log = cl.plan_log(base)
    state = _state(spark, log, "2024-07-01T02:00:00Z")
    return inc.changed_since(state, "updated_at", _at("2024-06-01T02:00:00Z")).select(*log.field_names)


def changed_transactions_since(spark: SparkSession, base: str) -> DataFrame:
    """Transactions of the table at 2024-07-01T02:00Z changed strictly
    after the watermark 2024-06-01T02:00Z."""
    log = cl.txn_log(base)
    state = _state(spark, log, "2024-07-01T02:00:00Z")
    return inc.changed_since(state, "updated_at", _at("2024-06-01T02:00:00Z")).select(*log.field_names)


def upsert_plans(spark: SparkSession, base: str) -> DataFrame:
    """Merge the plans changed by 2024-07-01T02:00Z into a target holding
    the plans of 2024-01-01T02:00Z; each result row says whether it came
    from the batch or was kept from the target."""
    use_utc(spark)
    log = cl.plan_log(base)
    rows = log.read(spark)
    table = RawTable(spark, new_workspace(spark, "upsert-plans") + "/raw/staging_savings_plan")
    table.create()
    target = rec.rows_to_raw(cl.state_as_of(rows, log.key, _at("2024-01-01T02:00:00Z")), log.key, "updated_at", log.field_names)
    target = inc.changed_since(target, "cursor", epoch())
    table.merge(target.withColumn("loaded_run_id", F.lit(0).cast("bigint")))
    wm = table.watermark()
    batch = rec.rows_to_raw(cl.state_as_of(rows, log.key, _at("2024-07-01T02:00:00Z")), log.key, "updated_at", log.field_names)
    batch = inc.changed_since(batch, "cursor", ld.micros_literal(wm))
    staged = stage(spark, batch, table.path + "_batch")
    inc.assert_unique_keys(staged.records, staged.null_keys, staged.most_per_key)
    if staged.rows:
        table.merge(staged.records.withColumn("loaded_run_id", F.lit(1).cast("bigint")))
    raw = table.read()
    return raw.select(
        *_raw_fields(raw, cl.PLAN_FIELDS),
        F.when(F.col("loaded_run_id") == 1, F.lit("batch")).otherwise(F.lit("target")).alias("origin"),
    )


def rows_to_raw(spark: SparkSession, base: str) -> DataFrame:
    """Plan rows of the final table as raw records: how many fields each
    record holds and which of them are null."""
    log = cl.plan_log(base)
    raw = rec.rows_to_raw(_state(spark, log, FINAL_POLL), log.key, "updated_at", log.field_names)
    m = F.col("data").cast(V.OBJECT_MAP)
    nulls = F.map_keys(F.map_filter(m, lambda k, v: v.isNull() | F.is_variant_null(v)))
    return raw.select(
        F.col("record_key").alias("plan_id"),
        F.size(F.map_keys(m)).cast("int").alias("n_fields"),
        F.array_sort(nulls).alias("null_fields"),
    )


def documents_to_raw(spark: SparkSession, base: str) -> DataFrame:
    """User documents of the final collection as raw records: key, the
    stored cursor text and the sorted top-level field names."""
    log = cl.user_log(base)
    raw = rec.documents_to_raw(_state(spark, log, FINAL_POLL))
    return raw.select(
        F.col("record_key").alias("doc_id"),
        F.variant_get(F.col("data"), '$["last_updated_at"]', "string").alias("cursor_text"),
        V.top_level_names(F.col("data")).alias("field_names"),
    )


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every logged user document (repeats included) parsed strictly: change
    id, document key and sorted top-level field names."""
    use_utc(spark)
    log = cl.user_log(base)
    docs = docs_src.scan_documents(log.read(spark).where(F.col("doc").isNotNull()), "doc")
    return docs.select(
        "change_id",
        V.oid_text(V.field(F.col("document"), "_id")).alias("doc_id"),
        V.top_level_names(F.col("document")).alias("field_names"),
    )


def user_document_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the logged user documents at any depth, with its types, how often and since when.

    A change that was delivered twice counts once."""
    use_utc(spark)
    return document_schema(cl.user_log(base).read(spark).dropDuplicates(["change_id"]), "doc", "committed_at")


# -- live extracts ---------------------------------------------------------


def _last_run_watermarks(res: ScheduleResult) -> dict[str, int]:
    last = max(r["run_id"] for r in res.reports)
    return {r["source"]: r["watermark_micros"] for r in res.reports if r["run_id"] == last}


def extract_live_table(spark: SparkSession, base: str) -> DataFrame:
    """What the last scheduled run reads from the live plan and transaction
    tables: rows changed after its watermark, capped at the cursor maximum
    read before the extract."""
    res = scheduled_warehouse(spark, base)
    marks = _last_run_watermarks(res)
    at = _at(FINAL_POLL)
    parts = []
    for log in (cl.plan_log(base), cl.txn_log(base)):
        table = cl.state_as_of(log.read(spark), log.key, at)
        wm = ld.micros_literal(marks.get(log.name, 0))
        rows = live.changed_rows_capped(table, "updated_at", wm)
        parts.append(rows.select(F.lit(log.name).alias("source"), F.col(log.key).alias("record_key"), F.col("updated_at").alias("cursor")))
    return parts[0].unionByName(parts[1])


def extract_live_collection(spark: SparkSession, base: str) -> DataFrame:
    """What the last scheduled run reads from the live user collection:
    documents changed after its watermark, with missing cursors stamped on
    the way in (the collection is only read)."""
    res = scheduled_warehouse(spark, base)
    marks = _last_run_watermarks(res)
    last = max(res.runs, key=lambda run: run.run_id)
    at = ld.micros_literal(last.poll_micros)
    log = cl.user_log(base)
    docs = cl.state_as_of(log.read(spark), log.key, at).where(F.col("doc").isNotNull())
    earlier = [r["version"] for r in res.reports if r["source"] == "users" and r["run_id"] < last.run_id and r["version"]]
    table = res.warehouse.raw("users")
    loaded = table.read(max(earlier)) if earlier else table.read().limit(0)
    out = live.changed_documents(docs, loaded.select("record_key"), at, ld.micros_literal(marks.get("users", 0)))
    return out.select(F.col("record_key").alias("doc_id"), "cursor", "stamped")
