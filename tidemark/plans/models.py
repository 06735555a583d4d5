"""Typed models over the raw tables: three staging views, two dimensions
and the transaction fact.

Staging models read listed top-level fields of the raw records with strict
casts (a value that cannot be cast raises); unlisted fields are ignored and
missing ones give NULL.  Amounts are rounded half away from zero to cents,
rates to six decimals, and timestamps become zone-less UTC wall-clock
values.  The dimensions are current-state copies of their staging views,
with no history, surrogate key or filter; the fact joins each transaction
to the plan dimension for the plan's current owner.

Note the naming: ``fct_transactions.user_id`` holds the plan's
``customer_uid`` (a user's ``Uid``), while ``dim_users.user_id`` is the
document ``_id``.  The fact joins to ``dim_users.uid``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import skew_split_join
from tidemark.operators.records import project_typed, typed_fields
from tidemark.sources.raw_table import RawTable, VersionedTable

# (raw field, type, model column) for each staging model.
USER_COLUMNS = [
    ("_id", "string", "user_id"),
    ("Uid", "string", "uid"),
    ("firstName", "string", "first_name"),
    ("lastName", "string", "last_name"),
    ("occupation", "string", "occupation"),
    ("state", "string", "state"),
    ("last_updated_at", "timestamp_ntz", "last_updated_at"),
]

PLAN_COLUMNS = [
    ("plan_id", "string", "plan_id"),
    ("product_type", "string", "product_type"),
    ("customer_uid", "string", "customer_uid"),
    ("amount", "decimal(18,2)", "amount"),
    ("frequency", "string", "frequency"),
    ("start_date", "date", "start_date"),
    ("end_date", "date", "end_date"),
    ("status", "string", "status"),
    ("created_at", "timestamp_ntz", "created_at"),
    ("updated_at", "timestamp_ntz", "updated_at"),
    ("deleted_at", "timestamp_ntz", "deleted_at"),
]

TXN_COLUMNS = [
    ("txn_id", "string", "txn_id"),
    ("plan_id", "string", "plan_id"),
    ("amount", "decimal(18,2)", "amount"),
    ("currency", "string", "currency"),
    ("side", "string", "side"),
    ("rate", "decimal(18,6)", "rate"),
    ("txn_timestamp", "timestamp_ntz", "txn_timestamp"),
    ("updated_at", "timestamp_ntz", "updated_at"),
    ("deleted_at", "timestamp_ntz", "deleted_at"),
]

FACT_COLUMNS = [
    "txn_id",
    "plan_id",
    "user_id",
    "amount",
    "currency",
    "side",
    "rate",
    "txn_timestamp",
    "updated_at",
    "deleted_at",
]

MODEL_FIELDS = {
    "users": [c[0] for c in USER_COLUMNS],
    "savings_plan": [c[0] for c in PLAN_COLUMNS],
    "savings_transaction": [c[0] for c in TXN_COLUMNS],
}


def stg_users(raw_users: DataFrame) -> DataFrame:
    return project_typed(raw_users, USER_COLUMNS)


def stg_savings_plans(raw_plans: DataFrame) -> DataFrame:
    return project_typed(raw_plans, PLAN_COLUMNS)


def stg_savings_transactions(raw_txns: DataFrame) -> DataFrame:
    return project_typed(raw_txns, TXN_COLUMNS)


def fct_transactions(stg_txns: DataFrame, dim_plans: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Every transaction with the current owner of its plan; a NULL or
    unknown ``plan_id`` keeps the row with a NULL ``user_id``.  No filter:
    soft-deleted transactions and plans stay.  For ``counted`` see
    :func:`~tidemark.operators.joins.skew_split_join`."""
    owners = dim_plans.select("plan_id", F.col("customer_uid").alias("user_id"))
    return skew_split_join(stg_txns, owners, "plan_id", "left", counted=counted).select(*FACT_COLUMNS)


@dataclass
class Marts:
    """Where published tables live; views are session temp views, whose names
    start with ``prefix`` so that warehouses of one session can keep apart."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def table_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def publish_view(self, name: str, columns: list[tuple[str, str, str]], raw: RawTable) -> DataFrame:
        """A view of a raw table that always shows its newest version.

        The view is kept as text and finds the table's files whenever it is
        read, so it also shows what other sessions merge later."""
        raw.create()
        view = self.prefix + name
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT {', '.join(typed_fields(columns))} FROM ({raw.records_sql()})")
        return self.spark.table(view)

    def overwrite_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows of a table; readers of the new table see only the
        new rows."""
        return VersionedTable(self.spark, self.table_path(name), name).replace(df)

    def table(self, name: str) -> DataFrame | None:
        """The table as last written; None before that."""
        held = VersionedTable(self.spark, self.table_path(name), name)
        version = held.current_version()
        return None if version is None else self.spark.read.parquet(held.version_path(version))


VIEWS = {"stg_users": ("users", USER_COLUMNS), "stg_savings_plans": ("savings_plan", PLAN_COLUMNS), "stg_savings_transactions": ("savings_transaction", TXN_COLUMNS)}

TABLES = ("dim_users", "dim_savings_plans", "fct_transactions")


def publish_views(marts: Marts, raw: Callable[[str], RawTable]) -> dict[str, DataFrame]:
    """The three staging views over the raw tables that ``raw`` gives by source."""
    return {name: marts.publish_view(name, columns, raw(source)) for name, (source, columns) in VIEWS.items()}


def build_tables(marts: Marts, raw: Callable[[str], RawTable]) -> dict[str, DataFrame]:
    """Overwrite the two dimensions and the fact, plans before the fact.

    They are built from the rows that the staging views show.  The views must merge
    all batches they may find later; here a table that was loaded once is read as it is.

    Plans with very many transactions are found in the stored batches, which
    hold each transaction at least once and need no merging."""
    views = {name: project_typed(raw(source).read(), columns) for name, (source, columns) in VIEWS.items()}
    stored = raw("savings_transaction").batches().select(F.try_variant_get("data", "$.plan_id", "string").alias("plan_id"))
    with ThreadPoolExecutor(1) as pool:
        users = pool.submit(marts.overwrite_table, "dim_users", views["stg_users"])
        plans = marts.overwrite_table("dim_savings_plans", views["stg_savings_plans"])
        fact = marts.overwrite_table("fct_transactions", fct_transactions(views["stg_savings_transactions"], plans, stored))
        return {"dim_users": users.result(), "dim_savings_plans": plans, "fct_transactions": fact}


def build_marts(marts: Marts, raw: Callable[[str], RawTable]) -> dict[str, tuple[str, DataFrame]]:
    """Publish the views and rebuild the tables; returns ``name -> (kind, frame)``."""
    views = publish_views(marts, raw)
    tables = build_tables(marts, raw)
    return {name: ("view", df) for name, df in views.items()} | {name: ("table", df) for name, df in tables.items()}
