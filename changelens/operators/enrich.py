"""Joining engagement records to the content version valid at a point in time.

Spark has no as-of join, so it is composed from built-in operators.  Time is cut
into buckets.  Within a bucket each content message is valid until the item's next
one, and the version in force when a bucket begins is carried into every bucket in
which the item has events.  So records and versions meet on (item, bucket): a record
is compared with the versions of its own bucket only, and an item that draws a large
share of all events is spread over as many keys as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metrics as M
from ..functions import time as T

# Timestamp used for content messages without a capture time: always earlier.
EARLIEST = "0001-01-01 00:00:00"


def _bucket(time: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_micros)).cast("long")


def asof_join(events: DataFrame, states: DataFrame, key: str, at: str, time_col: str, order: list[str],
              bucket_micros: int = T.MICROS_PER_HOUR) -> DataFrame:
    """Left-join each event to the state of ``states.id == events[key]`` in force at ``events[at]``.

    That is the last state by ``(time_col, *order)`` whose time isn't later.
    Returns the event columns plus ``content_type`` and ``length_seconds``
    (NULL without such a state, or when it is a delete).
    """
    live = lambda c: F.when(~F.col("deleted"), F.col(c)).alias(c)
    versions = states.select(
        F.col("id").alias("_id"), _bucket(time_col, bucket_micros).alias("_bucket"), F.col(time_col).alias("_from"),
        F.struct(live("content_type"), live("length_seconds")).alias("_state"),
        F.struct(time_col, *order).alias("_order"),
    )
    inside = versions.withColumn("_to", F.lead("_from").over(Window.partitionBy("_id", "_bucket").orderBy("_order")))

    # The last state of each bucket goes on into the later buckets that have events.
    events = events.withColumn("_bucket", _bucket(at, bucket_micros))
    lasts = versions.groupBy("_id", "_bucket").agg(F.min("_from").alias("_first"), F.max_by("_state", "_order").alias("_last"))
    asked = events.filter(F.col("_bucket").isNotNull()).select(F.col(key).alias("_id"), "_bucket", F.lit(True).alias("_asked")).distinct()
    earlier = Window.partitionBy("_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        lasts.join(asked, ["_id", "_bucket"], "full")
        .withColumn("_state", F.last("_last", ignorenulls=True).over(earlier))
        .filter(F.col("_asked") & F.col("_state").isNotNull())
        .select("_id", "_bucket", F.lit(None).cast("timestamp").alias("_from"), F.col("_first").alias("_to"), "_state")
    )
    valid = inside.select("_id", "_bucket", "_from", "_to", "_state").unionByName(carried).withColumnRenamed("_bucket", "_in")
    match = (
        (F.col(key) == F.col("_id"))
        & (F.col("_bucket") == F.col("_in"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col(at)))
        & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    )
    # An item has a row for each hour with events.  The change log, from which Spark guesses their number, may be tiny.
    return events.join(valid.hint("merge"), match, "left").select(*[c for c in events.columns if c != "_bucket"], "_state.content_type", "_state.length_seconds")


def with_stream_metrics(df: DataFrame) -> DataFrame:
    """Stream-profile seconds and percent."""
    return df.withColumn("engagement_seconds", M.engagement_seconds("duration_ms")).withColumn(
        "engagement_pct", M.engagement_pct("engagement_seconds", "length_seconds")
    )


ENRICHED_COLUMNS = [
    "partition", "offset", "content_key", "id", "user_id", "event_type", "event_ts",
    "duration_ms", "device", "raw_payload", "other_fields", "content_type", "length_seconds",
    "engagement_seconds", "engagement_pct",
]


def enrich_on_arrival(records: DataFrame, states: DataFrame) -> DataFrame:
    """Stream path: each record sees the content state current when its message arrived.

    A content message counts when its broker ``timestamp`` is at or before
    the event message's; the latest by (timestamp, offset) decides.
    ``records`` must keep the message ``timestamp`` column.
    """
    joined = asof_join(records.withColumnRenamed("timestamp", "_at"), states, "content_key", "_at", "timestamp", ["offset", "partition"])
    return with_stream_metrics(joined).withColumnRenamed("_at", "timestamp")


def enrich_at_event_time(records: DataFrame, states: DataFrame) -> DataFrame:
    """History replay: each record sees the content version valid at its ``event_ts``.

    Content messages are placed at their envelope ``ts_ms`` (missing counts
    as always earlier); an event whose ``event_ts`` is NULL or unparsable sees
    no content.
    """
    placed = states.withColumn(
        "_ct",
        F.coalesce(F.timestamp_millis(F.col("ts_ms")), F.to_timestamp(F.lit(EARLIEST))),
    )
    ev = records.withColumn("_at", T.parse_iso_utc("event_ts"))
    joined = asof_join(ev, placed, "content_key", "_at", "_ct", ["offset", "partition"]).drop("_at")
    return with_stream_metrics(joined)


_PUBLISHED_FIELDS = [
    "id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload",
    "content_type", "length_seconds", "engagement_seconds", "engagement_pct",
]


def publish_records(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stream-path rows as JSON records keyed by content id.

    The value holds the named fields (NULL written as ``null``) and every
    carried-over field with its original JSON value.  The columns named in ``keep``
    stay beside it.
    """
    named = F.try_variant_get(
        F.parse_json(F.to_json(F.struct(*_PUBLISHED_FIELDS), {"ignoreNullFields": "false"})),
        "$", "map<string,variant>",
    )
    # A message may carry a field named like a computed one; the computed value is published.
    carried = F.map_filter("other_fields", lambda k, _: ~k.isin(_PUBLISHED_FIELDS))
    others = F.transform_values(carried, lambda _, v: F.parse_json(v))
    value = F.to_json(F.map_concat(others, named))
    return enriched.select("partition", "offset", F.col("content_key").alias("key"), value.alias("value"), *keep)
