"""Turning source rows and documents into raw records.

A raw frame is the shape the loader stages and merges:

``record_key string``
    the key as text (merges compare keys as text);
``cursor timestamp``
    the change timestamp as an instant, NULL when there is none;
``stamped boolean``
    true when the cursor came from :func:`backfill_cursor`;
``change_id bigint``
    the change event the record came from, NULL when the source has none;
``data variant``
    the whole record, every field kept, nulls included.

Everything is built from JVM-side expressions; no record enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cursor as C
from tidemark.functions import variants as V

RAW_COLUMNS = ("record_key", "cursor", "stamped", "change_id", "data")


def _change_id(df: DataFrame) -> Column:
    if "change_id" in df.columns:
        return F.col("change_id").cast("bigint")
    return F.lit(None).cast("bigint")


def rows_to_raw(rows: DataFrame, key: str, cursor: str, fields: list[str], keep: list[str] = ()) -> DataFrame:
    """Wrap relational rows as raw records: one object per row keyed by
    column name, null columns kept, decimals and microsecond timestamps
    exact.  ``keep`` lists further columns to pass through."""
    return rows.select(
        F.col(key).cast("string").alias("record_key"),
        F.col(cursor).cast("timestamp").alias("cursor"),
        F.lit(False).alias("stamped"),
        _change_id(rows).alias("change_id"),
        F.to_variant_object(F.struct(*[F.col(f) for f in fields])).alias("data"),
        *keep,
    )


def parse_documents(docs: DataFrame, text: str = "doc") -> DataFrame:
    """Parse extended JSON document text into a ``variant`` column ``document``.

    ``parse_json`` raises on malformed text, so a bad document fails the
    job instead of turning into NULL."""
    return docs.withColumn("document", F.parse_json(F.col(text)))


def normalize_document(document: Column, cursor_field: str = "last_updated_at") -> Column:
    """The raw record of one document: ``_id`` as text, a ``{"$date": t}``
    cursor as zone-less UTC ISO text, every other field unchanged.  An
    absent cursor stays absent and a null one stays null."""
    m = document.cast(V.OBJECT_MAP)
    rest = F.map_filter(m, lambda k, _: ~k.isin("_id", cursor_field))
    ident = F.create_map(F.lit("_id"), V.oid_text(m["_id"]).cast("variant"))
    has_cursor = F.map_contains_key(m, cursor_field)
    stamp = F.when(
        has_cursor,
        F.create_map(F.lit(cursor_field), C.document_cursor_text(m[cursor_field]).cast("variant")),
    ).otherwise(F.create_map().cast(V.OBJECT_MAP))
    return F.to_variant_object(F.map_concat(rest, ident, stamp))


def documents_to_raw(
    docs: DataFrame,
    cursor_field: str = "last_updated_at",
    text: str = "doc",
    key: str | None = "doc_key",
    keep: list[str] = (),
) -> DataFrame:
    """Raw records of documents given as extended JSON text.

    A row whose text is NULL is a change without a document: it keeps the
    row's ``key`` column as its key and a NULL ``data``, so it has no usable
    cursor, is never stamped and never loaded."""
    parsed = parse_documents(docs, text)
    data = normalize_document(F.col("document"), cursor_field)
    fallback = F.col(key).cast("string") if key and key in docs.columns else F.lit(None).cast("string")
    out = parsed.select(
        _change_id(parsed).alias("change_id"), data.alias("data"), fallback.alias("_fallback_key"), *keep
    )
    return out.select(
        F.when(F.col("data").isNull(), F.col("_fallback_key"))
        .otherwise(V.oid_text(V.field(F.col("data"), "_id")))
        .alias("record_key"),
        C.raw_cursor_instant(F.col("data"), cursor_field).alias("cursor"),
        F.lit(False).alias("stamped"),
        "change_id",
        "data",
        *keep,
    )


def stamp_record(data: Column, cursor_field: str, at: Column) -> Column:
    """The record with its cursor field set to ``at`` as zone-less UTC text."""
    m = data.cast(V.OBJECT_MAP)
    return F.to_variant_object(
        F.map_concat(
            F.map_filter(m, lambda k, _: k != F.lit(cursor_field)),
            F.create_map(F.lit(cursor_field), C.iso_text(at).cast("variant")),
        )
    )


def backfill_cursor(
    raw: DataFrame, loaded_keys: DataFrame, at: Column, cursor_field: str = "last_updated_at"
) -> DataFrame:
    """Stamp ``at`` on records whose cursor field is absent (not merely null)
    and whose key is not in ``loaded_keys``.  Returns the raw frame with the
    stamps applied; the source itself is never written.

    The records are read once, and the loaded keys, which grow with the target,
    are matched where they are instead of being sent to every task."""
    lacks = F.col("data").isNotNull() & ~V.has_field(F.col("data"), cursor_field)
    keys = loaded_keys.select(F.col("record_key").alias("_loaded")).distinct().hint("merge")
    marked = raw.join(keys, raw["record_key"] == keys["_loaded"], "left").withColumn("_fresh", lacks & F.col("_loaded").isNull())
    return marked.select(
        "record_key",
        F.when(F.col("_fresh"), at.cast("timestamp")).otherwise(F.col("cursor")).alias("cursor"),
        (F.col("_fresh") | F.col("stamped")).alias("stamped"),
        "change_id",
        F.when(F.col("_fresh"), stamp_record(F.col("data"), cursor_field, at)).otherwise(F.col("data")).alias("data"),
    )


def typed_fields(columns: list[tuple[str, str, str]]) -> list[str]:
    """SQL that extracts, casts and renames top-level fields of raw records.

    ``columns`` lists ``(field, type, alias)``.  Casts are strict: a value
    that cannot be cast raises.  ``string`` fields accept JSON strings only.
    Fields not listed are ignored; a missing field gives NULL."""
    value = lambda name, dtype: V.strict_text(name) if dtype == "string" else f"variant_get(data, {V.sql_path(name)}, '{dtype}')"
    return [f"{value(name, dtype)} AS `{alias}`" for name, dtype, alias in columns]


def project_typed(raw: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Raw records as typed rows; see :func:`typed_fields`."""
    return raw.selectExpr(*typed_fields(columns))
