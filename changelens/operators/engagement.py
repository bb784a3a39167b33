"""Engagement analytics over the engagement extract and the content extracts.

An event's item is the content row with the same id (exact text) from the
latest extract holding that id.  The item table is a dimension: the join is
left to Catalyst, which broadcasts it only when its measured size is under
the broadcast threshold and otherwise shuffles both sides on the id (with
adaptive skew splitting for heavily engaged items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import time as T
from ..sources.tables import latest_snapshot_items


def _seconds() -> F.Column:
    """Engaged seconds as an exact decimal, so sums do not depend on summation order."""
    return F.col("duration_ms").cast("decimal(12,0)") / F.lit(1000).cast("decimal(4,0)")


def sum_seconds() -> F.Column:
    return F.sum(_seconds()).cast("double")


def with_items(events: DataFrame, snapshots: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join each event to its item's ``cols`` (prefixed ``item_``)."""
    items = latest_snapshot_items(snapshots, cols).select(
        F.col("id").alias("_item_id"), *[F.col(c).alias(f"item_{c}") for c in cols]
    )
    return events.join(items, F.col("content_id") == F.col("_item_id"), "left").drop("_item_id")


def by_content_item(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    e = with_items(events.filter(F.col("content_id").isNotNull()), snapshots,
                   ["content_type", "length_seconds"])
    pct = F.when(
        F.col("duration_ms").isNotNull() & (F.col("item_length_seconds") > 0),
        F.col("duration_ms") / F.lit(1000.0) / F.col("item_length_seconds") * F.lit(100.0),
    )
    return e.groupBy("content_id").agg(
        F.first("item_content_type").alias("content_type"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count(F.when(F.col("event_type") == "finish", 1)).alias("finishes"),
        sum_seconds().alias("engagement_seconds"),
        F.avg(pct).alias("avg_pct"),
    )


def completion_by_type(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    e = with_items(events, snapshots, ["content_type"])
    g = e.groupBy(F.col("item_content_type").alias("content_type")).agg(
        F.count(F.when(F.col("event_type") == "play", 1)).alias("plays"),
        F.count(F.when(F.col("event_type") == "finish", 1)).alias("finishes"),
    )
    return g.withColumn(
        "completion_rate",
        F.when(F.col("plays") > 0, F.col("finishes") / F.col("plays").cast("double")),
    )


def daily_rollup(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    e = with_items(events, snapshots, ["content_type"])
    return e.groupBy(
        T.utc_date("event_ts").alias("event_date"),
        F.col("item_content_type").alias("content_type"),
        "device",
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        sum_seconds().alias("engagement_seconds"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy(T.utc_date("event_ts").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("event_type") == "finish", F.col("user_id"))).alias(
            "users_with_finish"
        ),
    )


def distinct_users_approx(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct users per item (relative standard error ~0.4% at k=16).

    Sketches are built map-side and merged, so a heavily engaged item never
    gathers its users in one task.
    """
    return (
        events.filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users_estimate"))
    )


def time_to_first(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    items = latest_snapshot_items(snapshots, ["publish_ts"]).select("id", "publish_ts")
    first = (
        events.filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.min("event_ts").alias("first_event_ts"))
    )
    j = items.join(first, items["id"] == first["content_id"], "left")
    return j.select(
        "id", "publish_ts", "first_event_ts",
        (T.seconds_between("first_event_ts", "publish_ts") / F.lit(3600.0)).alias("hours_to_first"),
    )


def age_cohorts(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    e = with_items(events, snapshots, ["publish_ts"])
    age = F.floor(
        (F.unix_micros("event_ts") - F.unix_micros("item_publish_ts")) / F.lit(T.MICROS_PER_DAY)
    )
    cohort = (
        F.when(F.col("item_publish_ts").isNull(), F.lit(None))
        .when(age < 0, "<0")
        .when(age <= 6, "0-6")
        .when(age <= 29, "7-29")
        .when(age <= 89, "30-89")
        .when(age <= 364, "90-364")
        .otherwise("365+")
    )
    return e.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("content_id").alias("items"),
        sum_seconds().alias("engagement_seconds"),
    )


def user_summary(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("content_id").alias("items"),
            sum_seconds().alias("engagement_seconds"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.array_sort(F.collect_set("device")).alias("devices"),
        )
    )


def seconds_quantiles_approx(events: DataFrame, snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and p90 of engaged seconds per item type.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most 1/accuracy of the group's count) and merges partial summaries.
    """
    e = with_items(events.filter(F.col("duration_ms").isNotNull()), snapshots, ["content_type"])
    q = F.percentile_approx(F.col("duration_ms") / F.lit(1000.0), [0.25, 0.5, 0.75, 0.9], accuracy)
    g = e.groupBy(F.col("item_content_type").alias("content_type")).agg(
        F.count(F.lit(1)).alias("values"), q.alias("q")
    )
    return g.select(
        "content_type", "values",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )
