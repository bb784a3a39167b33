"""Which messages of a log a job has read, as intervals of offsets.

A redelivered message must count once, however late its copy comes, and a
partition may lag behind another by any time.  Offsets rise by one within a
topic partition, so all that has been read fits into a few intervals per
partition, however long the log is; gaps that a lagging writer fills later are
intervals of their own until then.  Each micro-batch writes the intervals after
it to its own folder and starts from those of the batch before, so a retried
batch sees what its first attempt saw.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import MESSAGE_ID
from . import keyed_table

PARTITION = ["topic", "partition"]
#: Offsets whose intervals one task finds; what touches is joined afterwards.
SPAN = 1 << 17


def intervals(messages: DataFrame, span: int = SPAN) -> DataFrame:
    """Runs of consecutive offsets (topic, partition, first, last) among distinct messages."""
    cell = [*PARTITION, F.floor(F.col("offset") / span)]
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*cell).orderBy("offset"))
    runs = messages.select(*MESSAGE_ID, F.floor(F.col("offset") / span).alias("cell"), run.alias("run"))
    return runs.groupBy(*PARTITION, "cell", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("cell", "run")


def joined(some: DataFrame) -> DataFrame:
    """The intervals with those that touch or overlap made one."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = some.withColumn("begins", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The intervals read by all batches before ``batch_id``."""
    if keyed_table.exists(spark, f"{path}/batch_id={batch_id - 1}"):
        return spark.read.parquet(f"{path}/batch_id={batch_id - 1}")
    if not keyed_table.exists(spark, path):
        return None
    earlier = keyed_table.read_all(spark, path).filter(F.col("batch_id") < batch_id)
    newest = earlier.agg(F.max("batch_id")).first()[0]
    return None if newest is None else earlier.filter(F.col("batch_id") == newest).drop("batch_id")


def unread(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One copy of each message of ``batch`` that lies in no interval of ``seen``."""
    fresh = batch.dropDuplicates(MESSAGE_ID)
    if seen is None:
        return fresh
    known = seen.groupBy(*PARTITION).agg(F.collect_list(F.struct("first", "last")).alias("_seen"))
    again = F.exists("_seen", lambda s: F.col("offset").between(s["first"], s["last"]))
    return fresh.join(known, PARTITION, "left").filter(~F.coalesce(again, F.lit(False))).select(*batch.columns)


def each_message_once(spark: SparkSession, path: str, process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``process`` only messages not read before.

    ``path`` is the job's own ledger folder.  The messages stay cached while
    ``process`` runs, as it may read them several times.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        seen = read_before(spark, path, batch_id)
        fresh = unread(batch, seen).persist()
        try:
            own = intervals(fresh)
            keyed_table.write_batch(joined(own if seen is None else own.unionByName(seen)), path, batch_id)
            process(fresh, batch_id)
        finally:
            fresh.unpersist()

    return run
