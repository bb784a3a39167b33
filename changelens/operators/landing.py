"""Warehouse-profile landing: typed rows from change messages, plus rejects.

Every version of an item lands as its own row (no deduplication); text is
kept as is, missing text becomes ``''`` and missing integers ``0``, as the
warehouse's JSON extractors do.  Messages that cannot land go to a rejects
table with the first reason that applies instead of failing the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import checks as C
from ..functions import json as J
from ..functions import metrics as M
from . import messages, records

CONTENT_LANDED = [
    "partition", "offset", "id", "slug", "title", "content_type", "length_seconds",
    "publish_ts", "op", "ingest_from_kafka_ts",
]
EVENTS_LANDED = [
    "partition", "offset", "id", "content_id", "user_id", "event_type", "event_ts",
    "duration_ms", "device", "raw_payload", "op", "ingest_from_kafka_ts",
]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason"]


def _text(path: str) -> F.Column:
    return F.coalesce(J.as_text(J.field("after", path)), F.lit(""))


def _uuid_text(path: str) -> F.Column:
    return J.as_string(J.field("after", path))


def _common_reason() -> F.Column:
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("is_obj"), F.lit("malformed"))
        .when(~F.col("has_after"), F.lit("no_image"))
    )


def _meta() -> list[F.Column]:
    return [
        F.coalesce(F.col("op"), F.lit("")).alias("op"),
        M.ingest_time("ts_ms").alias("ingest_from_kafka_ts"),
    ]


def classify_content(msgs: DataFrame) -> DataFrame:
    d = messages.materialize(messages.decode(msgs), {"_id": _uuid_text("$.id")})
    reason = F.coalesce(
        _common_reason(), F.when(~C.is_uuid("_id"), F.lit("bad_id"))
    )
    return messages.materialize(d, {"reason": reason})


def classify_events(msgs: DataFrame) -> DataFrame:
    d = messages.materialize(
        messages.decode(msgs), {"_cid": _uuid_text("$.content_id"), "_uid": _uuid_text("$.user_id")}
    )
    reason = F.coalesce(
        _common_reason(),
        F.when(~C.is_uuid("_cid"), F.lit("bad_content_id")),
        F.when(~C.is_uuid("_uid"), F.lit("bad_user_id")),
    )
    return messages.materialize(d, {"reason": reason})


def mend_events(classified: DataFrame) -> DataFrame:
    """:func:`classify_events` output in which refused messages that name their content and user land too.

    Producers spell the content id in several ways and may leave out the envelope; the
    record is then the whole value.  A message is ``mended`` if both ids are UUIDs in
    the end.  Nothing is guessed: deletes, malformed JSON and events without one of the
    ids stay refused with their reason.
    """
    usable = F.col("reason").isNotNull() & F.col("is_obj") & ~F.coalesce(F.col("op") == "d", F.lit(False))
    record = F.when(F.col("has_after"), F.col("after")).when(J.is_absent_or_null("after"), F.col("v"))
    found = messages.materialize(classified, {
        "_record": F.when(usable, record),
        "_key": F.when(usable, records.content_key()),
        "_user": F.when(usable, J.as_string(J.field(record, "$.user_id"))),
    })
    mended = C.is_uuid("_key") & C.is_uuid("_user")
    instead = lambda new, old: F.when(mended, F.col(new)).otherwise(F.col(old))
    out = messages.materialize(found, {
        "after": instead("_record", "after"), "_cid": instead("_key", "_cid"), "_uid": instead("_user", "_uid"),
        "reason": F.when(~mended, F.col("reason")), "mended": mended,
    })
    return out.drop("_record", "_key", "_user")


def land_content(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed content rows from :func:`classify_content` output."""
    ok = classified.filter(F.col("reason").isNull())
    return ok.select(
        "partition", "offset",
        F.lower("_id").alias("id"),
        _text("$.slug").alias("slug"),
        _text("$.title").alias("title"),
        _text("$.content_type").alias("content_type"),
        F.coalesce(J.as_integer(J.field("after", "$.length_seconds")).try_cast("int"), F.lit(0)).alias(
            "length_seconds"
        ),
        _text("$.publish_ts").alias("publish_ts"),
        *_meta(),
        *keep,
    )


def land_events(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed engagement rows from :func:`classify_events` output."""
    ok = classified.filter(F.col("reason").isNull())
    return ok.select(
        "partition", "offset",
        F.coalesce(J.as_integer(J.field("after", "$.id")), F.lit(0).cast("long")).alias("id"),
        F.lower("_cid").alias("content_id"),
        F.lower("_uid").alias("user_id"),
        _text("$.event_type").alias("event_type"),
        _text("$.event_ts").alias("event_ts"),
        F.coalesce(J.as_integer(J.field("after", "$.duration_ms")), F.lit(0).cast("long")).alias(
            "duration_ms"
        ),
        _text("$.device").alias("device"),
        _text("$.raw_payload").alias("raw_payload"),
        *_meta(),
        *keep,
    )


def rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
