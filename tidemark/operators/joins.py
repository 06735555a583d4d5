"""Joins that stay balanced when one key holds a large share of the rows.

In the transaction data one pooled plan owns about a tenth of all
transactions; in general one key may own a third.  A shuffle join sends all
rows of a key to one task, so :func:`skew_split_join` first finds the hot
keys with a map-side-combined count, joins the rows of those keys against a
broadcast of their (few) matching right-hand rows, and shuffles only the
rest.  The broadcast side has a proven bound: at most
``rows / hot_rows`` keys can hold ``hot_rows`` rows each, and each key
matches at most one row of a unique-keyed right side.  The rest of the right
side, which grows with its table, is never sent through Spark's driver; left
alone, Spark judges it by its packed size and broadcasts many times that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key holding more rows than this is routed around the shuffle.
DEFAULT_HOT_ROWS = 1_000_000
# Upper bound on hot keys broadcast at once (rows / DEFAULT_HOT_ROWS is far below it).
MAX_HOT_KEYS = 100_000


def hot_keys(df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Keys holding more than ``hot_rows`` rows (NULL keys excluded).  The
    count is combined map-side, so no key's rows meet in one task."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(key)
    )


def skew_split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    hot_rows: int = DEFAULT_HOT_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, key, how)`` for a ``right`` side unique in ``key``,
    with hot keys of ``left`` joined by broadcast.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.  Keys are
    compared as they are (equal text); NULL keys never match.

    ``counted`` is a frame that is cheap to read and holds each key at least as
    often as ``left``, such as the log that ``left`` was reduced from.  With it
    ``left`` is computed once only."""
    hot = hot_keys(left if counted is None else counted, key, hot_rows).limit(MAX_HOT_KEYS).collect()
    if not hot:
        return left.join(right.hint("merge"), on=key, how=how)
    values = [r[key] for r in hot]
    is_hot = F.col(key).isin(values)
    right_hot = right.where(is_hot)
    hot_part = left.where(is_hot).join(F.broadcast(right_hot), on=key, how=how)
    cold_part = left.where(~is_hot | F.col(key).isNull()).join(right.where(~is_hot).hint("merge"), on=key, how=how)
    return hot_part.unionByName(cold_part)
