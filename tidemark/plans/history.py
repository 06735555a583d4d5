"""The history of the plan dimension, and facts that depend on it.

The dimension shows each plan as it is now.  The history also keeps what
earlier loads brought in, with the period in which it was current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import skew_split_join
from tidemark.operators.records import typed_fields
from tidemark.plans import models as md
from tidemark.sources.raw_table import RawTable, list_dirs, write_at_once


@dataclass
class PlanHistory:
    """Every version of each plan that loads merged, under ``path``.

    A merge closes the versions that it replaces.  These are appended, in a
    folder for the merge, and never touched again; the open versions are the raw
    table's own records.  Extending the history thus costs about as much as the merge."""

    spark: SparkSession
    path: str
    table: RawTable

    def extend(self) -> None:
        """Close what the merges since the last call replaced.

        A call that dies leaves whole folders only, and the next one goes on there.
        Extend the history before the raw table's old versions expire."""
        done = set(list_dirs(self.spark, self.path))
        for version in range(1, (self.table.current_version() or 0) + 1):
            if f"merge={version}" not in done:
                after = self.table.batch(version).select("record_key", F.col("cursor").alias("next"))
                replaced = self.table.read(version - 1).join(after, "record_key")
                closed = replaced.selectExpr(*typed_fields(md.PLAN_COLUMNS), "CAST(next AS timestamp_ntz) AS valid_to")
                write_at_once(self.spark, {"": closed}, f"{self.path}/merge={version}")

    def read(self) -> DataFrame:
        """The eleven plan columns with ``valid_from`` and ``valid_to`` (null while current).

        Loads with a look-back may merge a change that is older than the one it
        replaces; such a period ends before it begins."""
        still_open = md.stg_savings_plans(self.table.read()).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        versions = still_open
        if list_dirs(self.spark, self.path):
            closed = self.spark.read.schema(still_open.schema).parquet(f"{self.path}/merge=*")
            versions = closed.unionByName(still_open)
        return versions.select(*(alias for _, _, alias in md.PLAN_COLUMNS), F.col("updated_at").alias("valid_from"), "valid_to")


def owners_at_time(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with the owner of its plan when it took place, and now.

    A time before the plan's first version counts as in that version.  A plan
    has at most as many versions as there were loads, so they fit in one row,
    and the join is one by plan, in which a plan with very many transactions is
    spread over all tasks."""
    versions = history.groupBy("plan_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", F.col("customer_uid").alias("owner")))).alias("versions"))
    joined = skew_split_join(facts.select("txn_id", "plan_id", "txn_timestamp", F.col("user_id").alias("owner_now")), versions, "plan_id", "left")
    begun = F.filter("versions", lambda version: version["valid_from"] <= F.col("txn_timestamp"))
    current = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("versions", F.lit(0)))
    then = F.when(F.col("txn_timestamp").isNotNull(), current["owner"])
    return joined.select("txn_id", "plan_id", "txn_timestamp", then.alias("owner_then"), "owner_now")
