"""Variant helpers for schemaless raw records.

A raw record is one ``variant`` object.  These helpers read its top level
the way the typed models do: paths are case-sensitive, an absent or JSON
null field gives SQL NULL, and a value of the wrong type raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_MAP = "map<string,variant>"


def path(field: str) -> str:
    """A variant path to a top-level field, quoted so any name works."""
    return '$["' + field.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def field(data: Column, name: str) -> Column:
    """The field's value as a variant; SQL NULL when absent."""
    return F.variant_get(data, path(name), "variant")


def has_field(data: Column, name: str) -> Column:
    """True when the top-level field is present, even if it holds JSON null."""
    return field(data, name).isNotNull()


def is_null_value(value: Column) -> Column:
    """True when a variant is SQL NULL or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def value_kind(value: Column) -> Column:
    """The variant's type name as ``schema_of_variant`` prints it
    (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...)."""
    return F.schema_of_variant(value)


def strict_text(name: str, data: str = "data") -> str:
    """SQL for a top-level field as text; NULL when absent or null.  Any value
    that is not a JSON string raises, as a strict cast does."""
    value = f"variant_get({data}, {sql_path(name)}, 'variant')"
    return (
        f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN CAST(NULL AS STRING) "
        f"WHEN schema_of_variant({value}) = 'STRING' THEN variant_get({value}, '$', 'string') "
        f"ELSE CAST(raise_error(concat('field is not text: ', to_json({value}))) AS STRING) END"
    )


def sql_path(name: str) -> str:
    """The path to a top-level field as an SQL text literal."""
    return "'" + path(name).replace("\\", "\\\\").replace("'", "\\'") + "'"


def top_level_names(data: Column) -> Column:
    """Top-level field names of an object, sorted by code point."""
    return F.array_sort(F.map_keys(data.cast(OBJECT_MAP)))


def oid_text(value: Column) -> Column:
    """A document ``_id`` as text: ``{"$oid": x}`` gives ``x``, a scalar its text."""
    oid = F.variant_get(value, '$["$oid"]', "string")
    return F.when(oid.isNotNull(), oid).otherwise(F.variant_get(value, "$", "string"))
