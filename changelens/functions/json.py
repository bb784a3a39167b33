"""JSON helpers over Spark's variant type.

Change messages carry schemaless JSON.  Parsing each value once into a
``VARIANT`` keeps the JSON types, so a job can tell a JSON integer from the
string ``"5000"`` or from ``5.0``, an object from a plain string, and a JSON
``null`` from a missing field -- distinctions a declared ``from_json`` schema
would blur.  All helpers are JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that schema_of_variant reports for JSON integers.
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col) -> Column:
    """Parse JSON text to a variant; malformed text gives SQL NULL."""
    return F.try_parse_json(_c(col))


def field(v, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); missing gives SQL NULL."""
    return F.try_variant_get(_c(v), path, "variant")


def json_type(v) -> Column:
    """The variant's type name: ``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID`` ..."""
    return F.schema_of_variant(_c(v))


def is_object(v) -> Column:
    """True when the variant is a JSON object (false for NULL).

    Casting to an empty struct succeeds only for objects and copies nothing,
    which is far cheaper than rendering the variant's schema.
    """
    return F.try_variant_get(_c(v), "$", "struct<>").isNotNull()


def is_json_null(v) -> Column:
    """True when the variant holds a JSON ``null`` literal."""
    return F.coalesce(F.is_variant_null(_c(v)), F.lit(False))


def is_absent_or_null(v) -> Column:
    """True when the field is missing or JSON ``null``."""
    return _c(v).isNull() | is_json_null(v)


def as_string(v) -> Column:
    """The value as text when it is a JSON string, else NULL."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(_c(v), "$", "string"))


def as_text(v) -> Column:
    """Any scalar as text: strings unquoted, numbers in decimal form; NULL for JSON null."""
    return F.try_variant_get(_c(v), "$", "string")


def as_integer(v) -> Column:
    """The value as a long when it is a JSON integer, else NULL."""
    return F.when(json_type(v).isin(INTEGER_TYPES), F.try_variant_get(_c(v), "$", "long"))


def is_number(v) -> Column:
    """True for JSON numbers (integers, decimals, doubles)."""
    t = json_type(v)
    return F.coalesce(
        t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"),
        F.lit(False),
    )


def as_number(v) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(_c(v), "$", "double"))


def as_map(v) -> Column:
    """An object's fields as ``map<string, variant>``; NULL when not an object."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def compact(v) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(_c(v))


def key_id(key) -> Column:
    """The ``id`` of a JSON record key such as ``{"id":"<uuid>"}`` or ``{"id":42}``, as text."""
    return as_text(field(parse(key), "$.id"))
