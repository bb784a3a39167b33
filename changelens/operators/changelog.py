"""Changelogs to tables: latest value per key, version histories and merges.

Latest-per-key uses ``max_by`` over an ordering struct, a partial aggregate,
so a key with many messages is combined map-side instead of landing in one
task.  Only the version history needs per-key order (a window); a content
item's messages are bounded by how often the item changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from . import messages

CONTENT_FIELDS = ["slug", "title", "content_type", "length_seconds", "publish_ts"]


def content_states(msgs: DataFrame) -> DataFrame:
    """One row per usable content message: the state of its item after the message.

    Unparsable values are skipped.  ``deleted`` is true for a NULL value, op
    ``d`` or a missing/null ``after``; otherwise the five fields come from
    ``after`` (text, ``length_seconds`` as int).
    Columns: id, partition, offset, timestamp, ts_ms, op, deleted, has_after, fields...
    """
    d = messages.decode(msgs).filter(F.col("value").isNull() | F.col("v").isNotNull())
    deleted = (
        F.col("value").isNull()
        | F.coalesce(F.col("op") == "d", F.lit(False))
        | J.is_absent_or_null("after")
    )
    a = F.col("after")
    return d.select(
        F.col("key_id").alias("id"),
        "partition", "offset", "timestamp", "ts_ms", "op", "has_after",
        deleted.alias("deleted"),
        F.when(~deleted, J.as_text(J.field(a, "$.slug"))).alias("slug"),
        F.when(~deleted, J.as_text(J.field(a, "$.title"))).alias("title"),
        F.when(~deleted, J.as_text(J.field(a, "$.content_type"))).alias("content_type"),
        F.when(~deleted, F.try_variant_get(a, "$.length_seconds", "int")).alias("length_seconds"),
        F.when(~deleted, J.as_text(J.field(a, "$.publish_ts"))).alias("publish_ts"),
    ).filter(F.col("id").isNotNull())


def changelog_table(states: DataFrame) -> DataFrame:
    """Current content table: per id the latest message by (timestamp, offset) wins; deletes remove."""
    latest = (
        states.groupBy("id")
        .agg(
            F.max_by(
                F.struct("deleted", *CONTENT_FIELDS, "offset", "timestamp"),
                F.struct("timestamp", "offset", "partition"),
            ).alias("s")
        )
        .filter(~F.col("s.deleted"))
    )
    return latest.select(
        "id",
        *[F.col(f"s.{c}").alias(c) for c in CONTENT_FIELDS[:3]],
        F.col("s.length_seconds").alias("length_seconds"),
        F.col("s.publish_ts").alias("publish_ts"),
        F.col("s.offset").alias("version_offset"),
        F.col("s.timestamp").alias("version_ts"),
    )


# Messages of one item are ordered within buckets of this many offsets, so an
# item with a huge change log is spread over many tasks.
OFFSET_BUCKET = 100_000


def _with_prev(df: DataFrame, key: str, order: list[str], value: F.Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same ``key`` by ``order``.

    Rows are grouped in (key, offset bucket); the first row of a bucket takes
    the last value of the key's previous non-empty bucket.
    """
    d = df.withColumn("_v", value).withColumn("_bk", F.floor(F.col("offset") / OFFSET_BUCKET).cast("long"))
    w = Window.partitionBy(key, "_bk").orderBy(*order)
    d = d.withColumn("_in", F.lag(F.struct(F.col("_v").alias("v"))).over(w))
    lasts = d.groupBy(key, "_bk").agg(F.max_by(F.struct(F.col("_v").alias("v")), F.struct(*order)).alias("_last"))
    lasts = lasts.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_bk")))
    d = d.join(lasts.select(key, "_bk", "_before"), [key, "_bk"], "left")
    return d.withColumn(name, F.coalesce("_in", "_before")["v"]).drop("_v", "_bk", "_in", "_before")


def with_next(df: DataFrame, key: str, order: list[str], value: F.Column, name: str,
              bucket: F.Column | None = None) -> DataFrame:
    """Add ``name``: struct(v) of the next row of the same ``key`` by ``order`` (NULL for the last).

    Rows are grouped in (key, ``bucket``), which must rise with ``order``
    (default: buckets of offsets); the last row of a bucket takes the first
    value of the key's next non-empty bucket.
    """
    if bucket is None:
        bucket = F.floor(F.col("offset") / OFFSET_BUCKET).cast("long")
    d = df.withColumn("_v", value).withColumn("_bk", bucket)
    w = Window.partitionBy(key, "_bk").orderBy(*order)
    d = d.withColumn("_in", F.lead(F.struct(F.col("_v").alias("v"))).over(w))
    firsts = d.groupBy(key, "_bk").agg(F.min_by(F.struct(F.col("_v").alias("v")), F.struct(*order)).alias("_first"))
    firsts = firsts.withColumn("_after", F.lead("_first").over(Window.partitionBy(key).orderBy("_bk")))
    d = d.join(firsts.select(key, "_bk", "_after"), [key, "_bk"], "left")
    return d.withColumn(name, F.coalesce("_in", "_after")).drop("_v", "_bk", "_in", "_after")


def version_history(states: DataFrame) -> DataFrame:
    """Validity intervals of each item's distinct versions, from messages in offset order.

    An image equal to the open version adds nothing (a re-read); a different
    image closes the open version at its ``ts_ms`` and opens a new one; a
    delete closes the open version.  NULL values carry no ``ts_ms`` and are
    ignored, as are unparsable values.
    """
    s = states.filter(F.col("op").isNotNull() | F.col("has_after"))
    order = ["offset", "partition"]
    image = F.when(~F.col("deleted"), F.struct(*CONTENT_FIELDS))
    s = _with_prev(s, "id", order, F.struct(F.col("deleted").alias("deleted"), image.alias("img")), "_prev")
    opens = ~F.col("deleted") & (
        F.col("_prev").isNull()
        | F.col("_prev.deleted")
        | ~image.eqNullSafe(F.col("_prev.img"))
    )
    marked = s.withColumn("opens", opens).filter(F.col("opens") | F.col("deleted"))
    ts = F.timestamp_millis(F.col("ts_ms"))
    out = with_next(marked, "id", order, ts, "_next").filter(F.col("opens"))
    return out.select(
        "id", ts.alias("valid_from"), F.col("_next.v").alias("valid_to"), *CONTENT_FIELDS,
        F.col("_next").isNull().alias("is_current"),
    )


def engagement_changes(msgs: DataFrame) -> DataFrame:
    """Envelope messages of the engagement log with the changed row's id and image fields."""
    d = messages.decode(msgs).filter(messages.is_envelope())
    a = F.col("after")
    return d.select(
        messages.row_id().alias("id"),
        "partition", "offset", "timestamp", "op", "has_after", "ts_ms",
        J.as_text(J.field(a, "$.content_id")).alias("content_id"),
        J.as_text(J.field(a, "$.user_id")).alias("user_id"),
        J.as_text(J.field(a, "$.event_type")).alias("event_type"),
        T.parse_iso_utc(J.as_text(J.field(a, "$.event_ts"))).alias("event_ts"),
        J.as_integer(J.field(a, "$.duration_ms")).alias("duration_ms"),
        J.as_text(J.field(a, "$.device")).alias("device"),
        J.as_text(J.field(a, "$.raw_payload")).alias("raw_payload"),
    ).filter(F.col("id").isNotNull())


ENGAGEMENT_COLUMNS = [
    "id", "content_id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload",
]


def latest_engagement(changes: DataFrame) -> DataFrame:
    """Current engagement table: per id the message with the highest (timestamp, partition, offset)."""
    vals = [c for c in ENGAGEMENT_COLUMNS if c != "id"]
    latest = changes.groupBy("id").agg(
        F.max_by(F.struct("op", *vals), F.struct("timestamp", "partition", "offset")).alias("s")
    )
    cols = [
        F.col(f"s.{c}").try_cast("int").alias(c) if c == "duration_ms" else F.col(f"s.{c}").alias(c)
        for c in vals
    ]
    return latest.filter(F.col("s.op") != "d").select("id", *cols)


def corrections_audit(changes: DataFrame) -> DataFrame:
    """Events changed after insert: op sequence and first/last values of their images."""
    order = F.struct("timestamp", "offset", "partition")
    with_img = F.when(F.col("has_after"), order)
    g = changes.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("op")))).alias("seq"),
        F.max(F.col("op").isin("u", "d").cast("int")).alias("changed"),
        F.min_by(F.struct("duration_ms", "event_type"), with_img).alias("first"),
        F.max_by(F.struct("duration_ms", "event_type"), with_img).alias("last"),
        F.max_by(F.col("op"), order).alias("last_op"),
    )
    return g.filter(F.col("changed") == 1).select(
        "id",
        F.transform("seq", lambda x: x["op"]).alias("ops"),
        F.col("first.duration_ms").cast("long").alias("first_duration_ms"),
        F.col("last.duration_ms").cast("long").alias("last_duration_ms"),
        F.col("first.event_type").alias("first_event_type"),
        F.col("last.event_type").alias("last_event_type"),
        (F.col("last_op") == "d").alias("deleted"),
    )
