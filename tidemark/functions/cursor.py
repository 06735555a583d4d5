"""Column expressions for change-timestamp cursors.

A cursor is the field an incremental load compares with its watermark
(``updated_at`` for tables, ``last_updated_at`` for documents).  Tables
carry it as a ``timestamp``; documents carry it as extended JSON, either
``{"$date": "...Z"}`` or ISO-8601 text with or without an offset.  Text
without an offset is read as UTC, so every job pins the session time zone
to UTC (see :func:`tidemark.session.use_utc`).

All functions build JVM-side expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MICROS = 0


def epoch() -> Column:
    """1970-01-01T00:00:00Z as a ``timestamp``: the watermark of an empty table."""
    return F.timestamp_micros(F.lit(EPOCH_MICROS))


def instant_literal(value) -> Column:
    """A UTC instant literal from a ``datetime``, ISO text or microseconds."""
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def iso_text(ts: Column) -> Column:
    """Zone-less UTC ISO text of an instant, as a naive ``datetime.isoformat()``
    prints it: ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the fraction
    is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    frac = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(micros == 0, whole).otherwise(F.concat(whole, frac))
    )


def document_cursor_text(field: Column) -> Column:
    """Text of a document's cursor field as stored in a raw record.

    ``field`` is the field's value as a variant (SQL NULL when absent).
    ``{"$date": t}`` becomes zone-less UTC ISO text; text stays unchanged;
    a JSON null stays null.
    """
    date_text = F.variant_get(field, '$["$date"]', "string")
    as_text = F.try_variant_get(field, "$", "string")
    return F.when(date_text.isNotNull(), iso_text(date_text.cast("timestamp"))).otherwise(as_text)


def document_cursor_instant(field: Column) -> Column:
    """A document cursor as an instant: ``$date`` or text, offset applied,
    none means UTC; NULL when the field is absent or null."""
    date_text = F.variant_get(field, '$["$date"]', "string")
    return F.when(date_text.isNotNull(), date_text.cast("timestamp")).otherwise(
        F.variant_get(field, "$", "timestamp")
    )


def raw_cursor_instant(data: Column, field: str) -> Column:
    """The cursor stored in a raw record as an instant (offset applied)."""
    return F.variant_get(data, f'$["{field}"]', "timestamp")
