"""Stream-path records: schemaless engagement messages, keyed by content id.

A message is kept when its value is JSON, it names a content key, and its row
image is absent, null or an object.  Enveloped and flat (un-enveloped)
messages both work: the record is ``after`` when that is an object, else the
whole value.  Every other message is a reject with the first reason that
applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from . import messages

# Record fields exposed as typed columns.
RECORD_FIELDS = ["id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload"]
# Fields the enrichment sets itself, never carried over from the record.
ENRICHED_FIELDS = ["content_id", "content_type", "length_seconds"]

RECORD_COLUMNS = [
    "partition", "offset", "content_key", "id", "user_id", "event_type", "event_ts",
    "duration_ms", "device", "raw_payload", "other_fields",
]


def content_key() -> F.Column:
    """First non-null of after.content_id, after.contentId, content_id, contentId, as text."""
    return F.coalesce(
        J.as_text(J.field("v", "$.after.content_id")),
        J.as_text(J.field("v", "$.after.contentId")),
        J.as_text(J.field("v", "$.content_id")),
        J.as_text(J.field("v", "$.contentId")),
    )


def reject_reason() -> F.Column:
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("v").isNull(), F.lit("malformed"))
        .when(F.col("content_key").isNull(), F.lit("no_key"))
        .when(
            ~J.is_absent_or_null("after") & ~F.col("has_after"), F.lit("bad_image")
        )
    )


def classify(msgs: DataFrame) -> DataFrame:
    """Decode distinct engagement messages and add ``content_key`` and ``reason``."""
    d = messages.materialize(messages.decode(msgs), {"content_key": content_key()})
    return messages.materialize(d, {"reason": reject_reason()})


def _record_columns(df: DataFrame) -> DataFrame:
    rec = F.when(F.col("has_after"), F.col("after")).otherwise(F.col("v"))
    df = df.withColumn("rec", rec)
    dropped = RECORD_FIELDS + ENRICHED_FIELDS
    others = F.transform_values(
        F.map_filter(J.as_map("rec"), lambda k, _: ~k.isin(dropped)),
        lambda _, val: J.compact(val),
    )
    return df.select(
        "*",
        J.as_integer(J.field("rec", "$.id")).alias("id"),
        J.as_string(J.field("rec", "$.user_id")).alias("user_id"),
        J.as_string(J.field("rec", "$.event_type")).alias("event_type"),
        J.as_string(J.field("rec", "$.event_ts")).alias("event_ts"),
        J.as_number(J.field("rec", "$.duration_ms")).alias("duration_ms"),
        J.as_string(J.field("rec", "$.device")).alias("device"),
        J.as_string(J.field("rec", "$.raw_payload")).alias("raw_payload"),
        F.coalesce(others, F.create_map().cast("map<string,string>")).alias("other_fields"),
    )


def kept_records(classified: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Records of :func:`classify` output that the stream path keeps."""
    kept = _record_columns(classified.filter(F.col("reason").isNull()))
    extra = ["topic", "timestamp", "op", "is_obj"] if keep_meta else []
    return kept.select(*RECORD_COLUMNS, *extra)


def rejected(classified: DataFrame) -> DataFrame:
    """Messages of :func:`classify` output that the stream path drops, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def event_records(msgs: DataFrame, keep_meta: bool = False) -> DataFrame:
    """Kept stream-path records of distinct engagement messages.

    With ``keep_meta`` the message's ``topic``, ``timestamp`` and envelope
    ``op`` stay as extra columns for downstream stream jobs.
    """
    return kept_records(classify(msgs), keep_meta)


def event_rejects(msgs: DataFrame) -> DataFrame:
    """Messages the stream path drops, with the first reason that applies."""
    return rejected(classify(msgs))
