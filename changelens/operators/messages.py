"""Decoding change messages.

Each message value is parsed once into a variant and the envelope fields are
pulled out as columns.  Later operators only read these columns, so the JSON
text is never parsed twice in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J

ENVELOPE_OPS = ["c", "u", "r", "d"]

# The declared change envelope: row images stay schemaless (variants), the
# operation is text and the capture time epoch milliseconds.
ENVELOPE_SCHEMA = "before variant, after variant, op string, ts_ms bigint"


def materialize(df: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    """Add ``columns``, computed once per row and never recomputed by a later filter.

    The optimizer pushes filters below projections by substituting column
    definitions, which would parse a message once for the filter and again
    for the projection.  Producing the columns through a one-row ``inline``
    generator stops that: a filter on generated columns stays above it.
    """
    cols = [c for c in df.columns if c not in columns]
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*cols, F.inline(F.array(packed)))


def decode(msgs: DataFrame) -> DataFrame:
    """Add the parsed value and the envelope's fields (:data:`ENVELOPE_SCHEMA`).

    Added columns: ``v`` (variant, NULL if the value is NULL or malformed),
    ``is_obj``, ``op``, ``after``, ``before``, ``ts_ms``, ``has_after``
    (after is an object), ``key_id`` (the record key's ``id`` as text).
    """
    parsed = materialize(msgs, {"v": J.parse("value"), "key_id": J.key_id("key")})
    is_obj = J.is_object("v")
    after = J.field("v", "$.after")
    return materialize(
        parsed,
        {
            "is_obj": is_obj,
            "op": F.when(is_obj, J.as_text(J.field("v", "$.op"))),
            "after": after,
            "before": J.field("v", "$.before"),
            "ts_ms": J.as_integer(J.field("v", "$.ts_ms")),
            "has_after": J.is_object(after),
        },
    )


def is_envelope() -> F.Column:
    """A JSON object whose ``op`` is one of c, u, r, d."""
    return F.col("is_obj") & F.coalesce(F.col("op").isin(ENVELOPE_OPS), F.lit(False))


def row_id() -> F.Column:
    """The changed row's id: ``after.id``, or ``before.id`` for deletes (JSON integers only)."""
    return F.when(
        F.col("op") == "d", J.as_integer(J.field("before", "$.id"))
    ).otherwise(J.as_integer(J.field("after", "$.id")))


def row_id_text() -> F.Column:
    """As :func:`row_id`, for ids of any JSON type, as text."""
    return F.when(
        F.col("op") == "d", J.as_text(J.field("before", "$.id"))
    ).otherwise(J.as_text(J.field("after", "$.id")))
