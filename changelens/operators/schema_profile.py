"""Which fields and JSON types the messages of a topic hold.

Spark reads JSON by a declared schema or as a variant whose fields must be
named; listing unknown fields at any depth needs a walk over each value.  That
walk is a small function run on Arrow batches; everything else is counted by
Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..sources.tables import distinct_narrowed

_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def _no_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Numbers are only told from other types, never computed with.
_DECODER = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_no_json)


def fields(value: str | None) -> list[str]:
    """``"<type> <path>"`` of every field of a JSON object, at any depth outside arrays."""
    try:
        whole = _DECODER.decode(value) if value else None
    except (ValueError, RecursionError):
        return []
    found, left = set(), [("", whole)] if isinstance(whole, dict) else []
    while left:
        above, holder = left.pop()
        for name, inner in holder.items():
            found.add(f"{_TYPES[type(inner)]} {above}{name}")
            if isinstance(inner, dict):
                left.append((f"{above}{name}.", inner))
    # Half a surrogate pair is legal in JSON text but not in a Spark string.
    return [f.encode("utf-8", "replace").decode() for f in sorted(found)]


@F.pandas_udf(ArrayType(StringType()))
def _fields(values: pd.Series) -> pd.Series:
    return values.map(fields)


def profile(log: DataFrame) -> DataFrame:
    """Per topic, field path and JSON type: messages holding it, first and last seen.

    ``log`` may hold redelivered copies; they count once.
    """
    each = distinct_narrowed(
        log, lambda df: df.select("topic", "partition", "offset", "timestamp", _fields("value").alias("fields"))
    )
    found = each.select("topic", "timestamp", F.explode("fields").alias("_f"))
    return found.groupBy("topic", "_f").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).select(
        "topic", F.expr("substr(_f, instr(_f, ' ') + 1)").alias("path"), F.substring_index("_f", " ", 1).alias("json_type"),
        "messages", "first_seen", "last_seen",
    )
