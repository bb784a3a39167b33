"""Erasing users from the engagement log and from every table built from it.

Files are never changed in place.  What remains is written to a new deployment folder
beside a report; once the jobs run on the new folder, the old one can be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import erasure, warehouse
from ..session import settings
from ..sources.tables import ENGAGEMENT_TOPIC
from . import keyed_table
from .warehouse import WarehousePaths

PLACE, EVENT_PLACE = ["partition", "offset"], ["ev_partition", "ev_offset"]


def _meet(rows: DataFrame, erased: DataFrame, place: list[str], how: str) -> DataFrame:
    return rows.join(erased.toDF(*place), place, how)


def erase_users(spark: SparkSession, log: DataFrame, source: DataFrame, old: WarehousePaths, new: WarehousePaths,
                users: Sequence[str]) -> DataFrame:
    """Write the log, the engagement table and the tables of ``old`` without the users' data under ``new``.

    ``log`` holds distinct engagement messages, ``source`` the engagement table.
    Returns the report, one row per table: table, removed.  An unknown user removes nothing.
    """

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{new.root}/erasure/{name}")
        return spark.read.parquet(f"{new.root}/erasure/{name}")

    found = saved(erasure.mentions(log, users), "mentions")
    events = saved(erasure.events_of(found, source, users), "events")
    erased = saved(erasure.to_erase(found, events), "messages")

    before = {name: keyed_table.read_all(spark, old.table(name)) for name in ("rejects", "landing_events", "transformed", "published")}
    published, rejects = before["published"], before["rejects"]
    refused = F.col("topic") == ENGAGEMENT_TOPIC
    after = {
        "rejects": _meet(rejects.filter(refused), erased, PLACE, "left_anti").unionByName(rejects.filter(~refused)),
        "landing_events": _meet(before["landing_events"], erased, PLACE, "left_anti"),
        "transformed": _meet(before["transformed"], erased, EVENT_PLACE, "left_anti"),
        "published": _meet(published, erased, EVENT_PLACE, "left_anti"),
    }
    # With the folders of several batches open at once, a task needn't sort its rows by batch, which takes memory for all of them.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"}):
        for name, rows in after.items():
            rows.write.partitionBy("batch_id").parquet(new.table(name))
    before |= {"topics/engagement": log, "engagement": source}
    _meet(log, erased, PLACE, "left_anti").write.parquet(new.table("topics/engagement"))
    source.join(events, "id", "left_anti").write.parquet(new.table("engagement"))

    # Events without a usable id share one document, which is made anew from the records that remain.
    touched = _meet(published, erased, EVENT_PLACE, "left_semi").select("key").distinct()
    left = spark.read.parquet(new.table("published")).join(touched, "key", "left_semi").select("key", "seq", "value")
    documents = old.serving.current(spark).drop("batch_id")
    others = documents.join(touched.select(F.concat(F.lit(warehouse.SERVING_PREFIX), "key").alias("doc_key")), "doc_key", "left_anti")
    new.serving.write(others.unionByName(warehouse.upsert(warehouse.documents(left))), 0)

    rows = lambda table, number: table.agg((number * F.count("*")).alias("removed"))
    counts = [rows(t, 1).unionByName(rows(spark.read.parquet(new.table(name)), -1)).select(F.lit(name).alias("table"), "removed") for name, t in before.items()]
    counts.append(rows(documents, 1).unionByName(rows(new.serving.current(spark), -1)).select(F.lit("serving").alias("table"), "removed"))
    return saved(reduce(DataFrame.unionByName, counts).groupBy("table").agg(F.sum("removed").alias("removed")), "report")
