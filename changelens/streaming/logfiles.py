"""Topic log files: the file form of a topic that streaming jobs read.

A log folder holds Parquet files of ``topic, partition, offset, timestamp,
key, value`` rows.  Producers append whole files; a file-stream source picks
up each new file once, and its checkpoint remembers which files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import LOG_SCHEMA

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def append_log(messages: DataFrame, path: str) -> None:
    """Append messages to a log folder as new files, sorted by partition and offset."""
    (
        messages.select(*LOG_COLUMNS)
        .sortWithinPartitions("partition", "offset")
        .write.mode("append")
        .parquet(path)
    )


def append_log_segments(messages: DataFrame, path: str, cut_points: list) -> None:
    """Append a log in arrival-time segments, one write per segment, oldest first.

    Each segment becomes its own files, so a stream with
    ``maxFilesPerTrigger`` or a stop between segments sees the log arrive in
    order.  ``cut_points`` are increasing timestamps (Python datetimes).
    """
    bounds = [None, *cut_points, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        seg = messages
        if lo is not None:
            seg = seg.filter(F.col("timestamp") >= F.lit(lo))
        if hi is not None:
            seg = seg.filter(F.col("timestamp") < F.lit(hi))
        append_log(seg, path)


def read_log_stream(spark: SparkSession, path: str | None, max_files_per_trigger: int | None = None,
                    source: str = "parquet", **options: str) -> DataFrame:
    """A topic as a stream of ``topic, partition, offset, timestamp, key, value``.

    By default ``path`` is a log folder, or one table stored as
    ``<dir>/<name>.parquet``.  ``source`` names another format that Spark can
    stream, with its ``options``: for ``kafka`` the servers and the topic, and no
    path.  Keys and values that come as bytes are read as UTF-8 text.  Redelivered
    messages are still in the stream; :mod:`.ledger` leaves them out.
    """
    reader = spark.readStream.format(source).options(**options)
    if source != "kafka":
        reader = reader.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path is None:
        messages = reader.load()
    elif path.endswith(".parquet"):
        # A single table file or folder: match it by pattern, rooted at its parent.
        messages = reader.option("basePath", path.rsplit("/", 1)[0]).load(f"{path}*")
    else:
        messages = reader.load(path)
    text = {"key": F.col("key").cast("string"), "value": F.col("value").cast("string")}
    return messages.withColumns(text).select(*LOG_COLUMNS)
