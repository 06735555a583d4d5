"""Extracts straight from live sources.

A live table changes while it is read.  To take a consistent batch, the
extract first reads the cursor's current maximum (the cap) and then only
rows with ``watermark < cursor <= cap``; rows changed during the read wait
for the next run, whose watermark is at most the cap.

For JDBC the ``(watermark, cap]`` range is split into equal slices, one
predicate (and one database query) per Spark partition, since UUID keys
cannot be range-split.  Any other source (a connector's DataFrame, a
Parquet export) is filtered the same way and parallelised by its reader.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import records as rec


def cursor_cap(df: DataFrame, cursor: str) -> Column | None:
    """The cursor's current maximum as a literal, or None when no row has one."""
    row = df.agg(F.unix_micros(F.max(F.col(cursor))).alias("cap")).first()
    if row is None or row["cap"] is None:
        return None
    return F.timestamp_micros(F.lit(int(row["cap"])))


def changed_rows_capped(df: DataFrame, cursor: str, watermark: Column) -> DataFrame:
    """Rows with ``watermark < cursor <= cap``, the cap read beforehand."""
    cap = cursor_cap(df, cursor)
    if cap is None:
        return df.limit(0)
    c = F.col(cursor)
    return df.where(c.isNotNull() & (c > watermark) & (c <= cap))


def cursor_slices(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    """Up to ``parts`` consecutive ``(lo, hi]`` slices covering ``(low, high]``."""
    bounds = sorted({low + (high - low) * i // max(1, parts) for i in range(max(1, parts) + 1)})
    return list(zip(bounds, bounds[1:]))


def range_predicates(cursor: str, low: int, high: int, parts: int) -> list[str]:
    """SQL conditions that split ``(low, high]``, in microseconds since the
    epoch.  Literals name their offset, so neither the driver's nor the
    database's time zone shifts them."""

    def literal(micros: int) -> str:
        instant = datetime(1970, 1, 1) + timedelta(microseconds=micros)
        return f"TIMESTAMP WITH TIME ZONE '{instant:%Y-%m-%d %H:%M:%S.%f}+00:00'"

    return [f"{cursor} > {literal(lo)} AND {cursor} <= {literal(hi)}" for lo, hi in cursor_slices(low, high, parts)]


def jdbc_changed_rows(
    spark: SparkSession,
    url: str,
    table: str,
    cursor: str,
    watermark_micros: int,
    properties: dict | None = None,
    parts: int = 8,
) -> DataFrame:
    """Changed rows of a live JDBC table, read in ``parts`` parallel slices
    of the cursor range and capped at the maximum read beforehand.

    ``table`` and ``cursor`` are identifiers of the source database; quote
    them as it requires."""
    props = dict(properties or {})
    cap_row = spark.read.jdbc(url, f"(SELECT MAX({cursor}) AS cap FROM {table}) cap_query", properties=props).select(F.unix_micros(F.col("cap").cast("timestamp"))).first()
    cap = cap_row[0] if cap_row else None
    if cap is None or cap <= watermark_micros:
        return spark.read.jdbc(url, table, predicates=["1 = 0"], properties=props)
    return spark.read.jdbc(url, table, predicates=range_predicates(cursor, watermark_micros, cap, parts), properties=props)


def changed_documents(
    docs: DataFrame,
    loaded_keys: DataFrame,
    at: Column,
    watermark: Column,
    cursor_field: str = "last_updated_at",
    text: str = "doc",
) -> DataFrame:
    """Changed documents of a live collection as raw records.

    ``docs`` holds the documents as extended JSON text (as a collection
    connector or export delivers them).  Documents without a cursor field
    whose key is not among ``loaded_keys`` are stamped with ``at`` on the
    way in; the collection itself is never written."""
    raw = rec.documents_to_raw(docs, cursor_field, text, key=None)
    stamped = rec.backfill_cursor(raw, loaded_keys, at, cursor_field)
    c = F.col("cursor")
    return stamped.where(c.isNotNull() & (c > watermark))

