"""Dropping replayed records of an event id for a bounded retention time.

A record is kept unless an earlier *kept* record of the same id arrived no
more than the retention before it.  Whether a record is kept depends on the
previous kept one, a sequential rule no window function expresses, so each
id's records (a handful: insert, corrections, re-sends) are gathered in
arrival order and folded with the built-in ``aggregate`` higher-order
function, which stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_mask(micros: Iterable[int], retention_micros: int, last_kept: int | None = None) -> tuple[list[bool], int | None]:
    """The rule on plain values: keep flags for arrival times in order, and the last kept time."""
    flags = []
    for t in micros:
        keep = last_kept is None or last_kept < t - retention_micros
        flags.append(keep)
        if keep:
            last_kept = t
    return flags, last_kept


def bounded_dedup(rows: DataFrame, retention_seconds: int, prior: DataFrame | None = None) -> DataFrame:
    """Kept rows of ``(id, partition, offset, timestamp)`` under the retention rule.

    ``prior`` optionally gives ``(id, last_kept)`` -- epoch microseconds of
    the last record kept before these rows (from earlier micro-batches).
    """
    retention = F.lit(retention_seconds * 1_000_000)
    msgs = rows.select(
        "id",
        F.struct(
            F.unix_micros("timestamp").alias("t"), F.col("partition"), F.col("offset"), F.col("timestamp")
        ).alias("m"),
    )
    per_id = msgs.groupBy("id").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    if prior is not None:
        per_id = per_id.join(prior.select("id", "last_kept"), "id", "left")
    else:
        per_id = per_id.withColumn("last_kept", F.lit(None).cast("long"))
    start = F.struct(
        F.col("last_kept").alias("last"),
        F.array().cast(per_id.schema["ms"].dataType).alias("kept"),
    )

    def step(acc, m):
        keep = acc["last"].isNull() | (acc["last"] < m["t"] - retention)
        return F.when(keep, F.struct(m["t"].alias("last"), F.array_append(acc["kept"], m).alias("kept"))).otherwise(acc)

    folded = per_id.select("id", F.aggregate("ms", start, step)["kept"].alias("kept"))
    return folded.select("id", F.explode("kept").alias("m")).select(
        "id", "m.partition", "m.offset", "m.timestamp", F.col("m.t").alias("micros")
    )
