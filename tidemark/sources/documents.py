"""Document sources: schemaless documents as one ``variant`` each.

Documents arrive as a text column of extended JSON (a change log, a
connector's output) and are parsed strictly: one malformed document fails the
read instead of becoming NULL and being dropped by a later filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_documents(rows: DataFrame, text: str = "doc") -> DataFrame:
    """Parse a text column of JSON documents into ``document`` (variant).

    ``parse_json`` raises on malformed text and on duplicate keys, so the
    whole job fails on the first bad document.  The filter drops nothing; it
    keeps the parse in plans that use no parsed field, such as a count."""
    parsed = rows.withColumn("document", F.parse_json(F.col(text)))
    return parsed.where(F.col("document").isNotNull() | F.col(text).isNull())
