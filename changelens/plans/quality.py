"""Data-quality jobs over the source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import time as T
from ..operators import quality as Q
from ..sources import capture
from ..sources.tables import read_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row breaking a declared constraint: not-null, UUID form, allowed values, length."""
    return Q.check_constraints(
        read_table(spark, data_dir, "content_snapshots"),
        read_table(spark, data_dir, "engagement_source"),
        read_table(spark, data_dir, "snapshot_signals"),
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement rows whose content id names no content item of any extract."""
    return Q.foreign_key_violations(
        read_table(spark, data_dir, "engagement_source"), read_table(spark, data_dir, "content_snapshots")
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary keys and slugs held by several ids."""
    return Q.unique_key_violations(
        read_table(spark, data_dir, "content_snapshots"),
        read_table(spark, data_dir, "engagement_source"),
        read_table(spark, data_dir, "snapshot_signals"),
    )


def daily_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of nulls, orphans, off-list values and negative durations."""
    return Q.daily_quality(
        read_table(spark, data_dir, "engagement_source"), read_table(spark, data_dir, "content_snapshots")
    )


def catalog_change_summary(spark: SparkSession, data_dir: str, old_date: str = "2024-05-01",
                           new_date: str = "2024-06-01") -> DataFrame:
    """Created, updated, deleted and re-typed items between two extracts, per content type."""
    changes = content_changes(spark, data_dir, old_date, new_date)
    a = F.try_parse_json("after")
    b = F.try_parse_json("before")
    after_type = F.try_variant_get(a, "$.content_type", "string")
    before_type = F.try_variant_get(b, "$.content_type", "string")
    typed = changes.select(
        "op",
        F.when(F.col("op") == "d", before_type).otherwise(after_type).alias("content_type"),
        ((F.col("op") == "u") & ~after_type.eqNullSafe(before_type)).alias("type_changed"),
    )
    return typed.groupBy("content_type").agg(
        F.count(F.when(F.col("op") == "c", 1)).alias("created"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updated"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deleted"),
        F.count(F.when(F.col("type_changed"), 1)).alias("type_changed"),
    )


def content_changes(spark: SparkSession, data_dir: str, old_date: str, new_date: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "content_snapshots")
    return capture.change_records(
        snaps.filter(F.col("snapshot_date") == F.lit(old_date).cast("date")),
        snaps.filter(F.col("snapshot_date") == F.lit(new_date).cast("date")),
        capture.CONTENT_TABLE,
        capture.CONTENT_COLUMNS,
    )


def content_log_reconciliation(spark: SparkSession, data_dir: str, snapshot_date: str = "2024-06-01") -> DataFrame:
    """Differences between the content table rebuilt from its log and a daily extract."""
    from .stream_path import content_table

    left = content_table(spark, data_dir).withColumn("publish_ts", T.parse_iso_utc("publish_ts"))
    snaps = read_table(spark, data_dir, "content_snapshots")
    right = snaps.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).dropDuplicates(["id"])
    cols = ["slug", "title", "content_type", "length_seconds", "publish_ts"]
    return Q.reconcile(left, right, "id", cols, "only_in_log", "only_in_snapshot")


def engagement_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the engagement table rebuilt from its log and the source extract."""
    from .stream_path import engagement_table

    left = engagement_table(spark, data_dir)
    right = read_table(spark, data_dir, "engagement_source")
    cols = ["content_id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload"]
    return Q.reconcile(left, right, "id", cols, "only_in_log", "only_in_source")


def table_append(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                 table: str = "engagement_events") -> DataFrame:
    """Append engagement rows that pass every constraint and foreign key to a relational table.

    Without ``jdbc_url`` the target is a Parquet table in a fresh run folder.
    Returns the target's rows after the load.
    """
    from ..functions import checks as C
    from ..session import run_dir
    from ..sources.sinks import TableTarget, append_new_rows

    events = read_table(spark, data_dir, "engagement_source")
    content = read_table(spark, data_dir, "content_snapshots")
    valid = events.filter(
        F.col("event_ts").isNotNull()
        & (F.col("content_id").isNull() | C.is_uuid("content_id"))
        & (F.col("user_id").isNull() | C.is_uuid("user_id"))
        & C.null_or_in("event_type", C.EVENT_TYPES)
    )
    bad_fk = Q.foreign_key_violations(events, content).select("id")
    candidates = valid.join(bad_fk, "id", "left_anti")
    target = (
        TableTarget(jdbc_url=jdbc_url, table=table)
        if jdbc_url
        else TableTarget(path=f"{run_dir(spark, 'table_append')}/{table}")
    )
    append_new_rows(spark, candidates, target, "id")
    return target.read(spark, "id").select(*events.columns)
