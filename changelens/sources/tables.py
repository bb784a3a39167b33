"""Reading the project's tables and topic logs.

A topic log is a table of ``topic, partition, offset, timestamp, key, value``
rows, as a Kafka source or a file copy of one delivers them.  Redelivered
messages repeat a ``(topic, partition, offset)`` and are identical, so
:func:`distinct_messages` keeps one copy of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTENT_TOPIC = "pg.public.content"
ENGAGEMENT_TOPIC = "pg.public.engagement_events"

LOG_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
MESSAGE_ID = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; copies are identical, so any copy will do."""
    return log.dropDuplicates(MESSAGE_ID)


def distinct_narrowed(log: DataFrame, narrow) -> DataFrame:
    """``narrow(log)`` with one row per message.

    Copies of a message are identical, so a per-row projection of them is
    identical too; projecting first means the de-duplicating shuffle carries
    only the narrow columns, not whole message values.  ``narrow`` must keep
    ``topic``, ``partition`` and ``offset``.
    """
    return narrow(log).dropDuplicates(MESSAGE_ID)


def content_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_topic")


def engagement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement_topic")


def both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_log(spark, data_dir).unionByName(engagement_log(spark, data_dir))


def latest_snapshot_items(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per content id, its row (``columns`` of it) from the latest ``snapshot_date`` holding it.

    Rows repeated within one extract are identical, so the pick is exact.
    Aggregating with ``max_by`` is a partial aggregate: no key can pile up in
    one task.  Only the requested columns travel through the shuffle.
    """
    cols = [c for c in (columns or snapshots.columns) if c not in ("id", "snapshot_date")]
    return (
        snapshots.groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.col("snapshot_date")).alias("r"))
        .select("id", "r.*")
    )
