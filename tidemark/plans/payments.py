"""How regularly savings plans are paid into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _trimmed(name: str) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def _due_dates_by(day: Column) -> Column:
    """Number of the last due date up to ``day``, from 0; negative before the first.

    Monthly dates keep the day of the month of ``start_date``, or take the last one."""
    days = F.datediff(day, "start_date")
    months = (F.year(day) - F.year("start_date")) * 12 + F.month(day) - F.month("start_date")
    monthly = months - (F.add_months("start_date", months) > day).cast("int")
    return F.when(F.col("every") == "daily", days).when(F.col("every") == "weekly", F.floor(days / 7)).otherwise(monthly).cast("bigint")


def payment_gaps(plans: DataFrame, facts: DataFrame, until: str) -> DataFrame:
    """Per plan, the periods of its schedule that ended before ``until``, those paid, and the longest gap.

    A period runs from one due date to the day before the next. It is paid by any
    purchase in it. Purchases are first reduced to days, so a plan with very many
    of them brings at most one row per day to the join."""
    scheduled = plans.withColumn("every", _trimmed("frequency")).where("deleted_at is null and start_date is not null and every in ('daily', 'weekly', 'monthly')")
    ended = _due_dates_by(F.lit(until).cast("date"))
    begun = F.when(F.col("end_date").isNotNull(), _due_dates_by(F.col("end_date")) + 1)
    due = scheduled.select("plan_id", "every", "start_date", F.least(ended, begun).alias("periods_due")).where("periods_due > 0")
    bought = facts.where((_trimmed("side") == "buy") & F.col("deleted_at").isNull() & F.col("txn_timestamp").isNotNull())
    days = bought.select("plan_id", F.to_date("txn_timestamp").alias("day")).distinct()
    period = _due_dates_by(F.col("day"))
    counts = (period >= 0) & (period < F.col("periods_due"))
    paid = due.join(days, "plan_id", "left").groupBy("plan_id", "periods_due").agg(F.sort_array(F.collect_set(F.when(counts, period))).alias("paid"))
    marks = paid.withColumn("marks", F.concat(F.array(F.lit(-1).cast("bigint")), "paid", F.array("periods_due")))
    gaps = F.transform("marks", lambda mark, n: mark - F.get("marks", n - 1) - 1)
    return marks.select("plan_id", "periods_due", F.size("paid").cast("bigint").alias("periods_paid"), F.array_max(gaps).alias("longest_gap"))
