"""Audits of the change logs: delivery, volume, lag, lateness and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import time as T
from ..sources.tables import distinct_narrowed
from . import messages


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offsets seen twice or more, extra copies."""
    per_offset = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("n") > 1, 1)).alias("duplicated"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_copies"),
    )


def op_class() -> F.Column:
    return (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.col("is_obj"), F.lit("malformed"))
        .when(J.field("v", "$.op").isNull(), F.lit("flat"))
        .otherwise(F.col("op"))
    )


def change_volume(log: DataFrame) -> DataFrame:
    """Messages per topic, capture day and operation class; ``log`` may hold redelivered copies."""
    d = distinct_narrowed(
        log,
        lambda df: messages.decode(df).select(
            "topic", "partition", "offset", T.utc_date("timestamp").alias("capture_date"),
            op_class().alias("op_class"),
        ),
    )
    return d.groupBy("topic", "capture_date", "op_class").agg(F.count(F.lit(1)).alias("messages"))


def lag_monitor(log: DataFrame) -> DataFrame:
    """Per UTC minute of arrival: messages, envelopes and capture-to-broker delivery times.

    ``log`` may hold redelivered copies; they count once.
    """
    def narrow(df: DataFrame) -> DataFrame:
        d = messages.decode(df)
        ts_ms = F.when(F.col("is_obj") & J.is_number(J.field("v", "$.ts_ms")),
                       F.try_variant_get(J.field("v", "$.ts_ms"), "$", "double"))
        return d.select("topic", "partition", "offset", "timestamp",
                        (F.unix_millis("timestamp").cast("double") - ts_ms).alias("delivery"))

    d = distinct_narrowed(log, narrow)
    return d.groupBy(T.floor_micros("timestamp", T.MICROS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("delivery").alias("envelopes"),
        F.max("delivery").cast("long").alias("max_delivery_ms"),
        F.avg("delivery").alias("avg_delivery_ms"),
    )


_INSERT_FIELDS = "op string, ts_ms long, after struct<event_ts string>"


def inserted_events(log: DataFrame) -> DataFrame:
    """Distinct insert envelopes (op 'c') with their parsed ``event_ts`` and capture time.

    Only three fields are needed, so the value is read with a narrow declared
    schema instead of being parsed whole, before redelivered copies are
    dropped; non-objects and malformed values yield no ``op`` and drop out.
    """
    def narrow(df: DataFrame) -> DataFrame:
        e = F.from_json("value", _INSERT_FIELDS)
        return df.select("topic", "partition", "offset", "timestamp", e.alias("_e")).filter(
            F.col("_e.op") == "c"
        ).select(
            "topic", "partition", "offset", "timestamp",
            T.parse_iso_utc(F.col("_e.after.event_ts")).alias("event_time"),
            F.timestamp_millis(F.col("_e.ts_ms")).alias("capture_time"),
        )

    return distinct_narrowed(log, narrow)


def capture_lags(msgs: DataFrame) -> DataFrame:
    """``capture_date, lag_seconds`` per insert message: broker time minus event time."""
    e = inserted_events(msgs).filter(F.col("event_time").isNotNull())
    return e.select(
        T.utc_date("timestamp").alias("capture_date"),
        T.seconds_between("timestamp", "event_time").alias("lag_seconds"),
    )


def late_events(msgs: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    e = inserted_events(msgs).filter(F.col("event_time").isNotNull())
    lag = T.seconds_between("capture_time", "event_time")
    g = e.groupBy(T.utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(lag > F.lit(threshold_seconds), 1)).alias("late"),
        (F.max(lag) / F.lit(3600.0)).alias("max_lag_hours"),
    )
    return g.select(
        "event_date", "messages", "late",
        (F.col("late") / F.col("messages").cast("double")).alias("late_share"),
        "max_lag_hours",
    )


def events_before_content(event_log: DataFrame, content_msgs: DataFrame) -> DataFrame:
    def narrow(df: DataFrame) -> DataFrame:
        d = messages.decode(df).filter(messages.is_envelope() & (F.col("op") == "c"))
        return d.select(
            "topic", "partition", "offset",
            J.as_integer(J.field("after", "$.id")).alias("id"),
            J.as_text(J.field("after", "$.content_id")).alias("content_id"),
            F.col("timestamp").alias("event_time"),
        ).filter(F.col("content_id").isNotNull())

    ev = distinct_narrowed(event_log, narrow)
    first = (
        content_msgs.select(J.key_id("key").alias("_cid"), "timestamp")
        .groupBy("_cid").agg(F.min("timestamp").alias("first_seen"))
    )
    j = ev.join(first, F.col("content_id") == F.col("_cid"), "left")
    return j.filter(
        F.col("first_seen").isNull() | (F.col("event_time") < F.col("first_seen"))
    ).select("id", "content_id", "event_time", "first_seen", F.col("first_seen").isNull().alias("orphan"))


def backfill_audit(msgs: DataFrame) -> DataFrame:
    """Per topic and capture day: backfill re-reads, and how many differ from what consumers had.

    Each message needs the count of earlier messages of its row id and the
    latest earlier image.  Both are computed within (topic, id, hour) buckets
    and completed from per-bucket totals of the earlier buckets, so a row id
    with a huge history is spread over many tasks.
    """
    d = messages.decode(msgs).filter(messages.is_envelope())
    d = d.withColumn("rid", messages.row_id_text()).filter(F.col("rid").isNotNull())
    d = d.withColumn("img", F.when(F.col("has_after"), J.compact("after"))).withColumn(
        "_bk", F.floor(F.unix_micros("timestamp") / F.lit(T.MICROS_PER_HOUR)).cast("long")
    )
    key = ["topic", "rid"]
    order = ["timestamp", "offset", "partition"]
    prior = Window.partitionBy(*key, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_n_in", F.count(F.lit(1)).over(prior)).withColumn(
        "_img_in", F.last("img", ignorenulls=True).over(prior)
    )
    buckets = d.groupBy(*key, "_bk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("img", F.when(F.col("img").isNotNull(), F.struct(*order))).alias("_last_img"),
    )
    earlier = Window.partitionBy(*key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *key, "_bk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.last("_last_img", ignorenulls=True).over(earlier).alias("_img_before"),
    )
    d = d.join(buckets, [*key, "_bk"], "left")
    n_before = F.col("_n_in") + F.col("_n_before")
    prev_img = F.coalesce("_img_in", "_img_before")
    rereads = d.filter((F.col("op") == "r") & (n_before > 0))
    changed = prev_img.isNull() | ~F.col("img").eqNullSafe(prev_img)
    g = rereads.groupBy("topic", T.utc_date("timestamp").alias("capture_date")).agg(
        F.count(F.lit(1)).alias("rereads"),
        F.count(F.when(changed, 1)).alias("changed"),
    )
    return g.withColumn("unchanged", F.col("rereads") - F.col("changed"))
