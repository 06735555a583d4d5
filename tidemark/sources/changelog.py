"""Change logs as sources.

Each source of the loader is delivered as a change log: one row per change
event with ``change_id``, ``committed_at``, ``op`` (insert, update, delete),
the key and the full row (or document text) after the change.  A
redelivered event repeats its ``change_id`` with identical content.

The state of a source at instant ``T`` is, per key, its latest log row
committed by ``T`` (by ``committed_at``, then ``change_id``), absent if that
row is a delete.  :func:`state_as_of` computes it with one aggregation:
``max_by`` over a struct is combined map-side, so each key's versions are
reduced before the shuffle and no key's history is ever held in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_COLUMNS = ("change_id", "committed_at", "op")

PLAN_FIELDS = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("customer_uid", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 18)),
        T.StructField("frequency", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("deleted_at", T.TimestampType()),
    ]
)

TXN_FIELDS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 18)),
        T.StructField("currency", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("rate", T.DecimalType(38, 18)),
        T.StructField("txn_timestamp", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("deleted_at", T.TimestampType()),
        T.StructField("memo", T.StringType()),
    ]
)

USER_FIELDS = T.StructType(
    [
        T.StructField("doc_key", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

_LOG_HEAD = [
    T.StructField("change_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
]


def log_schema(fields: T.StructType) -> T.StructType:
    """The schema of a change log whose rows carry ``fields``."""
    return T.StructType(_LOG_HEAD + list(fields.fields))


@dataclass(frozen=True)
class ChangeLog:
    """A change log of one source: where it lives and how its rows are keyed."""

    name: str
    """Source name, e.g. ``savings_plan``."""
    path: str
    key: str
    """Key column of the log (``plan_id``, ``txn_id``, ``doc_key``)."""
    fields: T.StructType
    """Columns of the source row, after the log columns."""

    def read(self, spark: SparkSession) -> DataFrame:
        """The log with its declared schema (no inference)."""
        return spark.read.schema(log_schema(self.fields)).parquet(self.path)

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields.fields]


def plan_log(base: str) -> ChangeLog:
    return ChangeLog("savings_plan", f"{base}/plan_changes.parquet", "plan_id", PLAN_FIELDS)


def txn_log(base: str) -> ChangeLog:
    return ChangeLog("savings_transaction", f"{base}/txn_changes.parquet", "txn_id", TXN_FIELDS)


def user_log(base: str) -> ChangeLog:
    return ChangeLog("users", f"{base}/user_docs.parquet", "doc_key", USER_FIELDS)


def _version_order() -> Column:
    return F.struct(F.col("committed_at"), F.col("change_id"))


def latest_per_key(log: DataFrame, key: str, keep_deletes: bool = False) -> DataFrame:
    """Per key, the latest row by ``(committed_at, change_id)``.

    Repeated (redelivered) rows collapse, since they are identical.  With
    ``keep_deletes`` the result keeps keys whose latest row is a delete, so
    a caller can tell "deleted" from "never seen".
    """
    cols = [c for c in log.columns if c != key]
    latest = (
        log.groupBy(key)
        .agg(F.max_by(F.struct(*cols), _version_order()).alias("_row"))
        .select(key, "_row.*")
        .select(*log.columns)
    )
    if not keep_deletes:
        latest = latest.where(F.col("op") != F.lit("delete"))
    return latest


def state_as_of(log: DataFrame, key: str, at: Column, keep_deletes: bool = False) -> DataFrame:
    """The source as it stood at instant ``at``: per key the latest log row
    committed by ``at``; keys whose latest row is a delete are absent."""
    return latest_per_key(log.where(F.col("committed_at") <= at), key, keep_deletes)
