"""Warehouse-path jobs: landing, insert-time join, publish, serving and the flagship ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing, warehouse
from ..sources.tables import content_log, distinct_messages, engagement_log


def classified_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.classify_content(distinct_messages(content_log(spark, data_dir)))


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.classify_events(distinct_messages(engagement_log(spark, data_dir)))


def landed_content(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_content(classified_content(spark, data_dir), keep)


def landed_events(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return landing.land_events(classified_events(spark, data_dir), keep)


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of either log that the landing refuses, with the first reason."""
    return landing.rejects(classified_content(spark, data_dir)).unionByName(
        landing.rejects(classified_events(spark, data_dir))
    )


def transformed(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                keep_event: tuple[str, ...] = ()) -> DataFrame:
    ev = landed_events(spark, data_dir, keep_event)
    out = warehouse.transform(ev, landed_content(spark, data_dir), now, keep=keep_event)
    return out


def warehouse_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed event joined to every landed version of its content, with metrics."""
    return transformed(spark, data_dir).select(*warehouse.TRANSFORMED_COLUMNS)


def warehouse_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed rows as JSON records keyed by engagement id, numbered newest last."""
    return warehouse.publish(transformed(spark, data_dir))


def serving_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    records = warehouse.publish(transformed(spark, data_dir))
    return warehouse.upsert(warehouse.documents(records))


def serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One serving document per engagement id: the record with the highest seq."""
    return serving_docs(spark, data_dir)


def serving_scan(spark: SparkSession, data_dir: str, prefix: str = warehouse.SERVING_PREFIX) -> DataFrame:
    """Serving documents selected by key prefix, with their five indexed fields."""
    return warehouse.scan(serving_docs(spark, data_dir), prefix).select(*warehouse.DOC_COLUMNS)


def unmatched_events_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events left unmatched on arrival and the time a later message of theirs matched."""
    ev = landed_events(spark, data_dir, ("timestamp",))
    ct = landed_content(spark, data_dir, ("timestamp",))
    first_ct = ct.groupBy(F.col("id").alias("_cid")).agg(F.min("timestamp").alias("_first_ct"))
    e = ev.join(first_ct, F.col("content_id") == F.col("_cid"), "left").withColumn(
        "unmatched", F.col("_first_ct").isNull() | (F.col("_first_ct") > F.col("timestamp"))
    )
    # The earliest row is unmatched, so every matched row of the id is a later one.
    order = F.struct("timestamp", "offset", "partition")
    g = e.groupBy("id").agg(
        F.min_by(F.struct("timestamp", "content_id", "unmatched"), order).alias("f"),
        F.min(F.when(~F.col("unmatched"), F.col("timestamp"))).alias("repaired_time"),
    )
    return g.filter(F.col("f.unmatched")).select(
        "id", F.col("f.content_id").alias("content_id"), F.col("f.timestamp").alias("first_time"),
        "repaired_time",
    )


