"""Sketch-based estimates for cheap reconciliation and tuning at scale.

Both use mergeable sketches computed map-side (a DataSketches HLL sketch
for distinct counts, Greenwald-Khanna summaries for quantiles), so each
costs one pass with a tiny shuffle regardless of data size or key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^16 registers give a relative
# standard error of about 0.4%, keeping estimates inside a 2% tolerance at
# five standard errors.  The sketch is one binary buffer per partial
# aggregate (64 KiB at most), merged map-side.
HLL_LG_K = 16
# Percentile accuracy: the rank error is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, key: str | Column, alias: str = "n_keys") -> DataFrame:
    """One row: the estimated number of distinct non-NULL keys, as a double."""
    c = F.col(key) if isinstance(key, str) else key
    sketch = F.hll_sketch_agg(c, HLL_LG_K)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, value: str | Column, probs: list[float], names: list[str]) -> DataFrame:
    """One row with one column per probability: an approximate quantile of
    ``value`` whose rank is within ``1/QUANTILE_ACCURACY`` of the row count
    of the exact rank."""
    c = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(c, probs, QUANTILE_ACCURACY)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])
