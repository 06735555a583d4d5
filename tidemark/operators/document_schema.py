"""The schema of documents that declare none: every field found, with its types."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.documents import scan_documents

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields(document: str) -> set[tuple[str, str]]:
    """Path and type of every value below the top of a JSON document.

    Names are joined with ``.``, and the elements of an array add ``[]``."""
    found = set()
    below = [("", json.loads(document))]
    while below:
        path, value = below.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        below += inner
    return found


def _field_column(document: Column) -> Column:
    @F.arrow_udf("array<struct<path:string,type:string>>")
    def find(documents: pa.Array) -> pa.Array:
        rows = [[{"path": path, "type": kind} for path, kind in fields(d.as_py())] for d in documents]
        return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))

    return find(document)


def document_schema(rows: DataFrame, text: str, seen_at: str) -> DataFrame:
    """One row per path and type in the JSON column ``text``: how many rows have it, and since and until when.

    Rows without a document are skipped; a malformed one fails the read."""
    parsed = scan_documents(rows.where(F.col(text).isNotNull()), text)
    found = parsed.select(F.col(seen_at).alias("seen"), F.explode(_field_column(F.to_json("document"))).alias("field"))
    return found.groupBy("field.path", "field.type").agg(
        F.count("*").alias("n_documents"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")
    )
