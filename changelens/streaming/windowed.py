"""Event-time window totals and rankings on a stream, emitted once a window closes.

A row counts in a window only if it arrives (broker ``timestamp``) no later
than the window end plus the allowed lateness.  Arrival times rise within a topic
partition, so no more rows can count once *every* partition has passed that time:
the low-water mark is the least of the partitions' highest arrival times.  Each
micro-batch appends its events, each once, to a table partitioned by the day on
which their last window closes, notes the partitions' arrival times, and emits the windows
that close between the old mark and the new one.  So each window is emitted once, also
if a partition lags or the job restarts.  All writes overwrite the batch's own folder,
so a retried batch changes nothing.  Where the input has ended, ``flush`` emits the
windows still open, since no more rows can reach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking
from . import keyed_table
from .state_jobs import _enriched_stream, _run


#: Later than any arrival time.
ENDED = 1 << 62


def _closing(end: Column, lateness_seconds: int) -> Column:
    return F.unix_micros(end) + F.lit(lateness_seconds * 1_000_000)


def _day(micros: Column) -> Column:
    return F.floor(micros / 86_400_000_000).cast("int")


def _emit(spark: SparkSession, root: str, batch_id: int, span: str, slide: str, group: str, k: int | None, low: int | None, high: int,
          lateness_seconds: int) -> None:
    """Emit the windows that close from ``low`` on and before ``high``."""
    close = _closing(F.col("window_end"), lateness_seconds)
    events = keyed_table.read_all(spark, f"{root}/events").filter((F.col("batch_id") <= batch_id) & (_closing(F.col("at"), lateness_seconds) < high))
    if low is not None:
        events = events.filter(F.col("closing_day") >= _day(F.lit(low)))
    contrib = ranking.windowed_contributions(events, span, slide, lateness_seconds, group).filter(close < high)
    totals = ranking.window_totals(contrib if low is None else contrib.filter(close >= low), group)
    out = ranking.top_per_window(totals, k, group) if k else totals
    keyed_table.write_batch(out, f"{root}/windows", batch_id)


def _arrivals(spark: SparkSession, root: str, before_batch: int) -> dict[int, int]:
    """Per partition the highest arrival time seen by earlier batches."""
    if not keyed_table.exists(spark, f"{root}/progress"):
        return {}
    seen = keyed_table.read_all(spark, f"{root}/progress").filter(F.col("batch_id") < before_batch)
    return {r["partition"]: r["micros"] for r in seen.groupBy("partition").agg(F.max("micros").alias("micros")).collect()}


def _mark(arrivals: dict[int, int], partitions: int) -> int | None:
    """The low-water mark, or None until all partitions have been heard of."""
    return min(arrivals.values()) if len(arrivals) >= max(1, partitions) else None


def run_windowed(spark: SparkSession, enriched_dir: str, root: str, span: str, slide: str, lateness_seconds: int,
                 group: str, k: int | None = None, flush: bool = True, partitions: int = 1) -> DataFrame:
    """Run the windowed job over every enriched file present now; return all emitted windows.

    ``partitions`` is the number of the topic's partitions: no window closes before
    each of them has sent a row.  ``flush`` tells that the input ends here.
    """
    stream = _enriched_stream(spark, enriched_dir)
    last = {"batch": -1}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = _arrivals(spark, root, batch_id)
            seen = batch.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("micros"))
            now = before | {r["partition"]: max(r["micros"], before.get(r["partition"], r["micros"])) for r in seen.collect()}
            low, high = _mark(before, partitions), _mark(now, partitions)
            last_end = F.col("at") + F.expr(f"interval {span}")
            events = ranking.timed_events(batch, group).withColumn("closing_day", _day(_closing(last_end, lateness_seconds)))
            keyed_table.write_batch(events, f"{root}/events", batch_id, partition_by=["closing_day"])
            keyed_table.write_batch(spark.createDataFrame([*now.items()], "partition int, micros long"), f"{root}/progress", batch_id)
            if high is not None and high != low:
                _emit(spark, root, batch_id, span, slide, group, k, low, high, lateness_seconds)
            last["batch"] = batch_id
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(process), f"{root}/checkpoint", f"windowed_{group}")
    if flush and last["batch"] >= 0:
        _emit(spark, root, last["batch"] + 1, span, slide, group, k, _mark(_arrivals(spark, root, last["batch"] + 1), partitions), ENDED, lateness_seconds)
    return keyed_table.read_all(spark, f"{root}/windows").drop("batch_id")
