"""Audit jobs over the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, comparison, order_stats, schema_profile
from ..sources.tables import both_logs, content_log, distinct_messages, engagement_log
from pyspark.sql import functions as F
from . import stream_path, warehouse_path


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered messages per topic partition."""
    return audit.duplicate_deliveries(both_logs(spark, data_dir))


def change_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic, capture day and operation class (including non-envelopes)."""
    return audit.change_volume(both_logs(spark, data_dir))


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that producers send on each topic, and since when."""
    return schema_profile.profile(both_logs(spark, data_dir))


def compare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events for which the warehouse path and the stream path deliver different values, or only one delivers any."""
    return comparison.compare_paths(warehouse_path.serving_upsert(spark, data_dir), stream_path.stream_enrich(spark, data_dir))


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: arriving engagement messages and capture-to-broker delivery time."""
    return audit.lag_monitor(engagement_log(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per event day: inserts captured more than the threshold after they happened."""
    return audit.late_events(engagement_log(spark, data_dir), threshold_seconds)


_PERCENTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily nearest-rank percentiles of the delay from user action to topic."""
    lags = audit.capture_lags(engagement_log(spark, data_dir))
    counts = lags.groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_seconds").alias("max_lag"),
        F.count(F.when(F.col("lag_seconds") > 5, 1)).alias("over_5s"),
    )
    pct = order_stats.nearest_rank_percentiles(lags, "capture_date", "lag_seconds", _PERCENTILES, 1.0)
    return counts.join(pct, "capture_date").select(
        "capture_date", "messages", "p50", "p95", "p99", "max_lag", "over_5s"
    )


def capture_lag_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily lag percentiles (rank error at most 1/accuracy of the day's count)."""
    lags = audit.capture_lags(engagement_log(spark, data_dir))
    g = lags.groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag_seconds", list(_PERCENTILES.values()), accuracy).alias("q"),
        F.count(F.when(F.col("lag_seconds") > 5, 1)).alias("over_5s"),
    )
    return g.select(
        "capture_date", "messages",
        *[F.col("q")[i].alias(n) for i, n in enumerate(_PERCENTILES)],
        "over_5s",
    )


def events_before_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert messages that reached the topic before any message of their content item."""
    return audit.events_before_content(
        engagement_log(spark, data_dir), content_log(spark, data_dir)
    )


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: backfill re-reads and how many differ from the previous image."""
    return audit.backfill_audit(distinct_messages(both_logs(spark, data_dir)))
