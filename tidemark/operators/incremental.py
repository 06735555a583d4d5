"""Incremental-load operators: change selection, watermark, key checks and
the key-based upsert.

The watermark is the latest cursor held in the target; it moves exactly
when a merge succeeds, so the data itself is the load checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cursor import epoch

# Largest batch whose key set is broadcast to the target's scan in a merge.
# A first load is the whole source, so the limit is checked on the staged
# count; above it the anti-join shuffles both sides by key.
BROADCAST_KEY_LIMIT = 1_000_000


class BatchKeyError(ValueError):
    """A change batch holds a NULL or repeated key; merging it would make
    the target ambiguous, so the load stops before writing."""


def changed_since(rows: DataFrame, cursor: Column | str, watermark: Column) -> DataFrame:
    """Rows whose cursor is strictly after the watermark.  NULL cursors
    never qualify; a cursor equal to the watermark does not either.

    Applied to a source scan before any other step, the comparison with a
    literal watermark reaches the Parquet or JDBC reader as a pushed filter."""
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    return rows.where(c.isNotNull() & (c > watermark))


def high_watermark(raw: DataFrame, cursor: Column | str = "cursor") -> DataFrame:
    """One row, one column ``watermark``: the latest cursor as an instant,
    1970-01-01T00:00:00Z when the table is empty or every cursor is NULL."""
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    return raw.agg(F.coalesce(F.max(c), epoch()).alias("watermark"))


def key_violations(rows: DataFrame, key: str = "record_key") -> DataFrame:
    """Keys that are NULL or held by more than one row, with ``n_rows``."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(
        F.col(key).isNull() | (F.col("n_rows") > 1)
    )


def assert_unique_keys(
    batch: DataFrame, null_keys: int | None = None, max_per_key: int | None = None, key: str = "record_key"
) -> None:
    """Raise :class:`BatchKeyError` when the batch has a NULL or repeated key.

    When the caller already observed the NULL-key count and the largest
    rows-per-key while writing the batch, a clean batch needs no extra job;
    otherwise (or to name the offending keys) the batch is grouped by key."""
    if null_keys:
        raise BatchKeyError(f"{null_keys} rows with a NULL {key}")
    if max_per_key is not None and max_per_key <= 1:
        return
    bad = key_violations(batch, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} x{r['n_rows']}" for r in bad)
        raise BatchKeyError(f"repeated or NULL {key} in batch: {shown}")


def upsert(target: DataFrame, batch: DataFrame, key: str = "record_key", batch_rows: int | None = None) -> DataFrame:
    """Merge a batch into a target by key, comparing keys as text.

    Matched keys take the batch record whole (no field is kept from the old
    one), new keys are inserted, and target keys absent from the batch stay.
    Hard deletes in the source therefore never remove records.

    The plan is an anti-join of the target with the batch keys, then a
    union.  When the staged batch is known to be small enough its key set is
    broadcast, so the target is filtered in its own scan tasks with no
    shuffle; otherwise both sides are shuffled by key and AQE may still
    switch strategies at run time."""
    keys = batch.select(F.col(key).cast("string").alias("_batch_key"))
    if batch_rows is not None and batch_rows <= BROADCAST_KEY_LIMIT:
        keys = F.broadcast(keys)
    kept = target.join(keys, target[key].cast("string") == keys["_batch_key"], "left_anti")
    return kept.unionByName(batch, allowMissingColumns=False)
