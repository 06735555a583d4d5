"""Audit and reconciliation jobs over the sources and the loaded raw tables.

Each takes ``(spark, base)`` like :mod:`tidemark.plans.jobs` and returns
the findings as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import cursor as C
from tidemark.functions import variants as V
from tidemark.operators import checks as ck
from tidemark.operators import estimates as est
from tidemark.operators import incremental as inc
from tidemark.operators.joins import skew_split_join
from tidemark.plans import jobs
from tidemark.plans import models as md
from tidemark.session import use_utc
from tidemark.sources import changelog as cl

FINAL_POLL = jobs.FINAL_POLL


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _final_states(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Raw frames of the three sources as they stand at the final poll
    (no stamps applied)."""
    use_utc(spark)
    at = F.lit(FINAL_POLL).cast("timestamp")
    return {s.name: s.snapshot(at) for s in jobs.sources(spark, base)}


LOG_COLUMNS = ("change_id", "committed_at", "op")


def _final_keys(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Keys and change ids of the sources at the final poll.  Tables are
    reduced to these columns before their log is grouped; documents carry
    their key inside."""
    use_utc(spark)
    at = F.lit(FINAL_POLL).cast("timestamp")
    keys = {}
    for name, log in jobs.logs(base).items():
        if name == "users":
            keys[name] = jobs.sources(spark, base, [name])[0].snapshot(at).select("record_key", "change_id")
        else:
            state = cl.state_as_of(log.read(spark).select(*LOG_COLUMNS, log.key), log.key, at)
            keys[name] = state.select(F.col(log.key).alias("record_key"), "change_id")
    return keys


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Transaction keys repeated (or NULL) among the insert rows of the
    transaction log, exact repeats included."""
    use_utc(spark)
    log = cl.txn_log(base)
    inserts = log.read(spark).where(F.col("op") == "insert").select("txn_id")
    return ck.check_primary_key(inserts, "txn_id").select("txn_id", F.col("n_rows").cast("bigint"))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Transactions of the final table whose plan reference matches no plan
    of the final plan table."""
    use_utc(spark)
    at = F.lit(FINAL_POLL).cast("timestamp")
    tl, pl = cl.txn_log(base), cl.plan_log(base)
    txns = cl.state_as_of(tl.read(spark).select(*LOG_COLUMNS, "txn_id", "plan_id"), tl.key, at)
    plans = cl.state_as_of(pl.read(spark).select(*LOG_COLUMNS, "plan_id"), pl.key, at)
    return ck.check_foreign_key(txns, plans, "plan_id", "plan_id", "txn_id", counted=tl.read(spark).select("plan_id"))


def check_target_keys(spark: SparkSession, base: str) -> DataFrame:
    """NULL or repeated keys in the raw tables after the scheduled loads."""
    res = jobs.scheduled_warehouse(spark, base)
    parts = [
        inc.key_violations(res.warehouse.raw(n).read()).select(
            F.lit(n).alias("source"), "record_key", F.col("n_rows").cast("bigint")
        )
        for n in jobs.SOURCE_ORDER
    ]
    return _union(parts)


def cursor_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Records of the final source states whose cursor a watermark load can
    never use correctly: null, at or before the epoch, or in the future."""
    at = F.lit(FINAL_POLL).cast("timestamp")
    parts = []
    for name, raw in _final_states(spark, base).items():
        has_field = (
            F.col("data").isNull() | V.has_field(F.col("data"), "last_updated_at") if name == "users" else None
        )
        problem = ck.cursor_problems(F.col("cursor"), at, has_field)
        parts.append(
            raw.select(F.lit(name).alias("source"), "record_key", problem.alias("problem")).where(
                F.col("problem").isNotNull()
            )
        )
    return _union(parts)


def reconcile_source_target(spark: SparkSession, base: str) -> DataFrame:
    """Keys where the final source states and the raw tables disagree:
    ``missing`` (never loaded), ``stale`` (loaded from an older change) and
    ``deleted_in_source`` (loaded, since deleted)."""
    res = jobs.scheduled_warehouse(spark, base)
    parts = []
    for name, state in _final_keys(spark, base).items():
        src = state.select("record_key", F.col("change_id").alias("src_change"))
        tgt = res.warehouse.raw(name).read().select("record_key", F.col("change_id").alias("tgt_change"))
        j = src.join(tgt, "record_key", "full_outer")
        status = (
            F.when(F.col("tgt_change").isNull() & F.col("src_change").isNotNull(), F.lit("missing"))
            .when(F.col("src_change").isNull(), F.lit("deleted_in_source"))
            .when(F.col("src_change") != F.col("tgt_change"), F.lit("stale"))
        )
        parts.append(j.select(F.lit(name).alias("source"), "record_key", status.alias("status")).where(F.col("status").isNotNull()))
    return _union(parts)


def undeclared_fields(spark: SparkSession, base: str) -> DataFrame:
    """Raw-record fields the typed models do not read, per source, with the
    number of records holding them."""
    res = jobs.scheduled_warehouse(spark, base)
    parts = [
        ck.undeclared_fields(res.warehouse.raw(n).read(), md.MODEL_FIELDS[n]).select(
            F.lit(n).alias("source"), "field_name", F.col("n_records").cast("bigint")
        )
        for n in jobs.SOURCE_ORDER
    ]
    return _union(parts)


STRICT_CASTS = {
    "users": [(f, t) for f, t, _ in md.USER_COLUMNS if f != "_id"],
    "savings_plan": [(f, t) for f, t, _ in md.PLAN_COLUMNS],
    "savings_transaction": [(f, t) for f, t, _ in md.TXN_COLUMNS],
}


def strict_cast_check(spark: SparkSession, base: str) -> DataFrame:
    """Raw values that would make the typed models' strict casts fail."""
    res = jobs.scheduled_warehouse(spark, base)
    parts = [
        ck.strict_cast_failures(res.warehouse.raw(n).read(), STRICT_CASTS[n]).select(
            F.lit(n).alias("source"), "record_key", "field_name"
        )
        for n in jobs.SOURCE_ORDER
    ]
    return _union(parts)


def fct_with_user_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each fact row with the profile of the user whose ``uid`` is the
    fact's ``user_id``; unmatched rows keep NULL profile columns."""
    fct = jobs.fct_transactions(spark, base).select("txn_id", "user_id")
    users = jobs.dim_users(spark, base).select(
        F.col("uid").alias("user_id"),
        F.col("user_id").alias("user_doc_id"),
        "first_name",
        "last_name",
        "occupation",
        "state",
    ).where(F.col("user_id").isNotNull())
    joined = skew_split_join(fct, users, "user_id", "left")
    return joined.select("txn_id", "user_id", "user_doc_id", "first_name", "last_name", "occupation", "state")


def orphan_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows without an owner and why: no plan id, an unknown plan, or
    a plan without an owner."""
    fct = jobs.fct_transactions(spark, base).where(F.col("user_id").isNull()).select("txn_id", "plan_id")
    plans = jobs.dim_savings_plans(spark, base).select("plan_id", F.lit(True).alias("_known"))
    j = skew_split_join(fct, plans, "plan_id", "left")
    reason = (
        F.when(F.col("plan_id").isNull(), F.lit("no_plan_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_plan"))
        .otherwise(F.lit("plan_without_owner"))
    )
    return j.select("txn_id", "plan_id", reason.alias("reason"))


def check_plan_owner_key(spark: SparkSession, base: str) -> DataFrame:
    """Plans whose owner matches no user ``uid`` (exact text)."""
    plans = jobs.dim_savings_plans(spark, base).where(F.col("customer_uid").isNotNull())
    uids = jobs.dim_users(spark, base).select(F.col("uid").alias("customer_uid")).where(F.col("customer_uid").isNotNull()).distinct()
    return plans.join(uids, "customer_uid", "left_anti").select("plan_id", "customer_uid")


def approx_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct keys per final source state and per raw table."""
    res = jobs.scheduled_warehouse(spark, base)
    states = _final_keys(spark, base)
    parts = []
    for n in jobs.SOURCE_ORDER:
        s = est.approx_distinct(states[n], "record_key", "source_keys")
        t = est.approx_distinct(res.warehouse.raw(n).keys(), "record_key", "target_keys")
        parts.append(s.crossJoin(t).select(F.lit(n).alias("source"), "source_keys", "target_keys"))
    return _union(parts)


def lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per source, approximate quantiles of how many seconds after its
    change timestamp a change is committed, over distinct non-delete log
    rows with a cursor."""
    use_utc(spark)
    parts = []
    for name, log in jobs.logs(base).items():
        rows = log.read(spark).where(F.col("op") != "delete")
        if name == "users":
            doc = F.parse_json(F.col("doc"))
            cur = C.document_cursor_instant(V.field(doc, "last_updated_at"))
        else:
            cur = F.col("updated_at")
        late = rows.select(
            "change_id",
            ((F.unix_micros("committed_at") - F.unix_micros(cur)) / F.lit(1_000_000.0)).alias("lateness"),
        ).dropDuplicates(["change_id"]).where(F.col("lateness").isNotNull())
        q = est.approx_quantiles(late, "lateness", [0.5, 0.9, 0.99, 0.999], ["q50", "q90", "q99", "q999"])
        parts.append(q.select(F.lit(name).alias("source"), "*"))
    return _union(parts)
