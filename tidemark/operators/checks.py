"""Integrity and drift audits.  Each returns the violations as rows, so an
empty result means the check passed.

Parquet enforces no primary or foreign key, and the raw tables are
schemaless, so these checks stand in for the constraints of the source
databases and for a schema registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import variants as V
from tidemark.functions.cursor import epoch
from tidemark.operators.joins import skew_split_join


def check_primary_key(rows: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, or NULL (NULL forms one
    group), with ``n_rows``.  Counting is combined map-side, so a hot key
    costs no more than any other."""
    return (
        rows.groupBy(F.col(key))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col(key).isNull() | (F.col("n_rows") > 1))
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, fk: str, pk: str, child_key: str, counted: DataFrame | None = None
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (exact
    text).  NULL references are not violations.  ``counted`` as in
    :func:`~tidemark.operators.joins.skew_split_join`."""
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    refs = child.where(F.col(fk).isNotNull()).select(child_key, fk)
    return skew_split_join(refs, parents, fk, "left_anti", counted=counted).select(child_key, fk)


def cursor_problems(
    cursor: Column, at: Column, has_cursor_field: Column | None = None
) -> Column:
    """Why a record's cursor cannot serve a watermark load, or NULL:
    ``null_cursor`` (none usable; a document merely lacking the field is
    not listed when ``has_cursor_field`` is given), ``epoch_cursor`` (at or
    before 1970-01-01T00:00:00Z) or ``future_cursor`` (after ``at``)."""
    null_case = cursor.isNull()
    if has_cursor_field is not None:
        null_case = null_case & has_cursor_field
    return (
        F.when(null_case, F.lit("null_cursor"))
        .when(cursor <= epoch(), F.lit("epoch_cursor"))
        .when(cursor > at, F.lit("future_cursor"))
    )


def undeclared_fields(raw: DataFrame, declared: list[str]) -> DataFrame:
    """Top-level field names (case-sensitive) present in some record but
    not read by the models, with the number of records having them (null
    values included).  Names are exploded per record and counted with a
    map-side-combined aggregation."""
    names = raw.select(F.explode(F.map_keys(F.col("data").cast(V.OBJECT_MAP))).alias("field_name"))
    return (
        names.where(~F.col("field_name").isin(declared))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def strict_cast_failures(raw: DataFrame, casts: list[tuple[str, str]]) -> DataFrame:
    """``(record_key, field_name)`` for each non-null value that the typed
    models' strict cast of that field would reject.  ``casts`` lists
    ``(field, type)``; ``string`` accepts JSON strings only."""
    checks = []
    for name, dtype in casts:
        v = V.field(F.col("data"), name)
        present = ~V.is_null_value(v)
        if dtype == "string":
            bad = present & (V.value_kind(v) != F.lit("STRING"))
        else:
            bad = present & F.try_variant_get(v, "$", dtype).isNull()
        checks.append(F.when(bad, F.lit(name)))
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select("record_key", F.explode(failed).alias("field_name"))
