"""Dropping replayed engagement records on a stream, remembering each id for a bounded time.

Each micro-batch folds its records per event id (in arrival order) starting
from the id's last kept record of earlier batches.  Those are read from the
job's own output, restricted to arrival times within the retention before
the batch's earliest record: an id last kept longer ago than that is
forgotten, so the remembered state never grows beyond one retention period.
Kept records are written to the batch's own folder with overwrite, so a
retried batch changes nothing; the checkpoint carries the stream position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, records
from . import keyed_table
from .ledger import each_message_once
from .logfiles import read_log_stream
from .state_jobs import _run


def _remembered(spark: SparkSession, kept_path: str, batch_id: int, since_micros: int, ids: DataFrame) -> DataFrame | None:
    if not keyed_table.exists(spark, kept_path):
        return None
    kept = keyed_table.read_all(spark, kept_path)
    recent = kept.filter((F.col("batch_id") < batch_id) & (F.col("micros") >= F.lit(since_micros)))
    return recent.join(ids, "id", "left_semi").groupBy("id").agg(F.max("micros").alias("last_kept"))


def run_dedup(spark: SparkSession, log_dir: str, root: str, retention_seconds: int = 86_400,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dedup over every engagement log file present now; the kept records."""
    msgs = read_log_stream(spark, log_dir, max_files_per_trigger)
    kept_path = f"{root}/kept"

    def process(batch: DataFrame, batch_id: int) -> None:
        recs = records.event_records(batch, keep_meta=True).filter(F.col("id").isNotNull())
        batch = recs.select("id", "partition", "offset", "timestamp").persist()
        try:
            first = batch.agg(F.min(F.unix_micros("timestamp")).alias("m")).first()["m"]
            if first is None:
                return
            prior = _remembered(spark, kept_path, batch_id, first - retention_seconds * 1_000_000,
                                batch.select("id").distinct())
            kept = dedup.bounded_dedup(batch, retention_seconds, prior)
            keyed_table.write_batch(kept, kept_path, batch_id)
        finally:
            batch.unpersist()

    _run(msgs.writeStream.foreachBatch(each_message_once(spark, f"{root}/read", process)), f"{root}/checkpoint", "event_dedup")
    return keyed_table.read_all(spark, kept_path).select("partition", "offset", "id")
