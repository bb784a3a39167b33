"""Jobs that run as Structured Streaming queries over topic log files.

Each job stages the given topic tables as log folders under a fresh run
folder in the shared checkpoint location, runs its streaming queries with
``availableNow`` (every file present, then stop) and returns the tables the
queries wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, landing, warehouse
from ..session import run_dir
from ..sources import capture
from ..sources.tables import content_log, distinct_messages, engagement_log, read_table
from ..streaming import backfill, jobs, keyed_table, logfiles
from ..streaming import stream_path as SP
from ..streaming import warehouse as WS
from ..streaming import erasure, state_jobs, windowed

UTC = dt.timezone.utc

log = logging.getLogger(__name__)


def table_logs(data_dir: str) -> tuple[str, str]:
    """The two topic tables, read directly as streams."""
    base = data_dir.rstrip("/")
    return f"{base}/content_topic.parquet", f"{base}/engagement_topic.parquet"


def stage_logs(spark: SparkSession, data_dir: str, root: str, cut_points: list | None = None) -> tuple[str, str]:
    """Copy both topic tables into log folders (optionally in arrival-time segments)."""
    cdir, edir = f"{root}/topics/content", f"{root}/topics/engagement"
    if cut_points:
        logfiles.append_log_segments(content_log(spark, data_dir), cdir, cut_points)
        logfiles.append_log_segments(engagement_log(spark, data_dir), edir, cut_points)
    else:
        logfiles.append_log(content_log(spark, data_dir), cdir)
        logfiles.append_log(engagement_log(spark, data_dir), edir)
    return cdir, edir


def land_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the content log into its typed landing table (rejects to their own table)."""
    root = run_dir(spark, "land_content")
    cdir, _ = table_logs(data_dir)
    paths = WS.WarehousePaths(root)
    WS.run_landing(spark, cdir, "content", paths)
    return WS.read_landed_content(spark, paths).select(*landing.CONTENT_LANDED)


def land_engagement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the engagement log into its typed landing table (rejects to their own table)."""
    root = run_dir(spark, "land_events")
    _, edir = table_logs(data_dir)
    paths = WS.WarehousePaths(root)
    WS.run_landing(spark, edir, "events", paths)
    return keyed_table.read_all(spark, paths.table("landing_events")).select(*landing.EVENTS_LANDED)


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement messages that landed only because they were mended; the others stay in the rejects table."""
    paths = WS.WarehousePaths(run_dir(spark, "repair_rejects"))
    WS.run_landing(spark, table_logs(data_dir)[1], "events", paths, mend=True)
    return keyed_table.read_all(spark, paths.table("landing_events")).filter("mended").select(*landing.EVENTS_LANDED)


def warehouse_stream(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Landing, transform, publish and serving as one continuous query; the published records."""
    root = run_dir(spark, "warehouse_stream")
    cdir, edir = table_logs(data_dir)
    paths = WS.WarehousePaths(root)
    WS.run_warehouse(spark, cdir, edir, paths, now)
    return WS.read_published(spark, paths).select("key", "seq", "value")


def _warehouse_batch(spark: SparkSession, data_dir: str, name: str, steps: tuple[str, ...],
                     now: dt.datetime | None = None) -> WS.WarehousePaths:
    """Run the warehouse chain over the whole logs as one batch, up to the named steps."""
    paths = WS.WarehousePaths(run_dir(spark, name))
    both = distinct_messages(content_log(spark, data_dir).unionByName(engagement_log(spark, data_dir)))
    WS.land_batch(spark, both, 0, paths)
    if "transform" in steps:
        WS.transform_step(spark, 0, paths, now)
    if "publish" in steps:
        WS.publish_step(spark, 0, paths)
    if "serve" in steps:
        WS.serving_step(spark, 0, paths)
    return paths


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the landing refuses, written to their own rejects table; read back."""
    paths = _warehouse_batch(spark, data_dir, "warehouse_rejects", ())
    return WS.read_rejects(spark, paths).select(*landing.REJECT_COLUMNS)


def warehouse_transform(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Landed events joined to every landed content version, appended to the transformed table."""
    paths = _warehouse_batch(spark, data_dir, "warehouse_transform", ("transform",), now)
    return WS.read_transformed(spark, paths)


def warehouse_topic_publish(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Transformed rows published to the transformed topic's log files; read back."""
    paths = _warehouse_batch(spark, data_dir, "warehouse_publish", ("transform", "publish"), now)
    return WS.read_published(spark, paths).select("key", "seq", "value")


def serving_upsert(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Serving documents written to the keyed serving table, one per engagement id; read back."""
    paths = _warehouse_batch(spark, data_dir, "serving_upsert", ("transform", "publish", "serve"), now)
    return WS.read_serving(spark, paths).select(*warehouse.DOC_COLUMNS)


def serving_document_history(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The sequence of documents each serving key held, to see which record overwrote which."""
    paths = _warehouse_batch(spark, data_dir, "document_history", ("transform", "publish"), now)
    return warehouse.document_history(WS.read_published(spark, paths))


def erase_users(spark: SparkSession, data_dir: str, users: tuple[str, ...] = ("0b7c9e21-3d5a-4f60-8e12-fffe00000001",)) -> DataFrame:
    """The engagement log without the users' messages; all tables built from it are written without them too."""
    old = _warehouse_batch(spark, data_dir, "erase_users", ("transform", "publish", "serve"))
    new = WS.WarehousePaths(f"{old.root}/erased")
    report = erasure.erase_users(spark, distinct_messages(engagement_log(spark, data_dir)), read_table(spark, data_dir, "engagement_source"), old, new, users)
    log.info("rows removed: %s", {r["table"]: r["removed"] for r in report.collect()})
    return spark.read.parquet(new.table("topics/engagement")).select("partition", "offset", "timestamp", "key", "value")


def engagement_leaderboard(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                           prefix: str = warehouse.SERVING_PREFIX) -> DataFrame:
    """Flagship: content types ranked by engaged seconds over all serving documents.

    Lands both logs, writes the transformed table, upserts the serving
    documents and reads them back by key prefix, in one batch over the whole
    logs.
    """
    paths = _warehouse_batch(spark, data_dir, "leaderboard", ("transform", "publish", "serve"), now)
    docs = WS.read_serving(spark, paths)
    return warehouse.leaderboard(warehouse.scan(docs, prefix))


def _enrich_run(spark: SparkSession, data_dir: str, name: str, cut_points: list | None = None):
    root = run_dir(spark, name)
    paths = SP.EnrichPaths(root)
    if not cut_points:
        cdir, edir = table_logs(data_dir)
        counts = SP.run_enrich(spark, cdir, edir, paths)
        return paths, [counts]
    # Stop after each segment and restart from the same checkpoint.
    cdir, edir = f"{root}/topics/content", f"{root}/topics/engagement"
    runs = []
    bounds = [None, *cut_points, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        for src, dst in ((content_log(spark, data_dir), cdir), (engagement_log(spark, data_dir), edir)):
            seg = src
            if lo is not None:
                seg = seg.filter(F.col("timestamp") >= F.lit(lo))
            if hi is not None:
                seg = seg.filter(F.col("timestamp") < F.lit(hi))
            logfiles.append_log(seg, dst)
        runs.append(SP.run_enrich(spark, cdir, edir, paths))
    return paths, runs


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream path run as a streaming query over both logs; the enriched rows written."""
    paths, _ = _enrich_run(spark, data_dir, "stream_enrich")
    return SP.read_enriched(spark, paths).select(*enrich.ENRICHED_COLUMNS)


def enriched_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-path rows written as JSON records to the enriched topic's log files; read back."""
    paths, _ = _enrich_run(spark, data_dir, "enriched_publish")
    topic_dir = f"{paths.root}/topics/enriched"
    enrich.publish_records(SP.read_enriched(spark, paths)).write.mode("overwrite").parquet(topic_dir)
    return spark.read.parquet(topic_dir).select("partition", "offset", "key", "value")


def enrich_late_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that came before their content item, enriched again once the item arrived."""
    paths = SP.EnrichPaths(run_dir(spark, "late_content"))
    SP.run_enrich(spark, *table_logs(data_dir), paths, late=True)
    return paths.late.completed(spark)


def resume_after_stop(spark: SparkSession, data_dir: str,
                      cut: dt.datetime = dt.datetime(2024, 5, 16, tzinfo=UTC)) -> DataFrame:
    """The stream path stopped mid-log and restarted from its checkpoint; all emitted rows."""
    paths, _ = _enrich_run(spark, data_dir, "resume", [cut])
    return SP.read_enriched(spark, paths).select("partition", "offset", "content_key")


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts at the stream path's observation points, as reported by the running query."""
    _, runs = _enrich_run(spark, data_dir, "stage_counts")
    rows = [
        ("events_read", sum(r.events_read for r in runs)),
        ("content_read", sum(r.content_read for r in runs)),
        ("enriched", sum(r.enriched for r in runs)),
    ]
    return spark.createDataFrame(rows, "stage string, rows long")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content key running totals, updated by each micro-batch of enriched insert rows."""
    paths, _ = _enrich_run(spark, data_dir, "running_totals")
    return state_jobs.run_running_totals(spark, paths.enriched, f"{paths.root}/totals")


def external_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows exported as JSON files partitioned by event date; read back."""
    paths, _ = _enrich_run(spark, data_dir, "export")
    export_dir = f"{paths.root}/export"
    state_jobs.run_export(spark, paths.enriched, export_dir)
    back = spark.read.schema("partition int, offset long, content_key string, event_date date").json(export_dir)
    return back.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        "content_key",
        F.col("event_date").cast("date").alias("event_date"),
    )


def content_changelog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current content table, kept as streaming state over the content log."""
    root = run_dir(spark, "content_table")
    cdir, _ = table_logs(data_dir)
    return state_jobs.run_content_table(spark, cdir, root)


def engagement_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement change log merged into a current-state table, batch by batch."""
    root = run_dir(spark, "engagement_merge")
    _, edir = table_logs(data_dir)
    return state_jobs.run_engagement_merge(spark, edir, root)


def serving_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving upserts applied in daily batches, then compacted to one document per key."""
    from .warehouse_path import transformed

    root = run_dir(spark, "serving_compaction")
    recs = warehouse.publish(transformed(spark, data_dir, keep_event=("timestamp",)), keep=("timestamp",))
    return state_jobs.daily_serving_batches(spark, recs, root)


def output_rows(spark: SparkSession, wpaths: WS.WarehousePaths, epaths: SP.EnrichPaths) -> DataFrame:
    """How many rows each output of the warehouse and the stream path holds: output, rows."""
    tables = {
        "landed_content": WS.read_landed_content(spark, wpaths),
        "landed_engagement": keyed_table.read_all(spark, wpaths.table("landing_events")),
        "transformed": WS.read_transformed(spark, wpaths),
        "published": WS.read_published(spark, wpaths),
        "documents": WS.read_serving(spark, wpaths),
        "enriched": SP.read_enriched(spark, epaths),
    }
    return reduce(DataFrame.unionByName, (t.agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows") for name, t in tables.items()))


def change_latency(spark: SparkSession, events_log_dir: str, paths: WS.WarehousePaths, goal_seconds: float = 5.0) -> DataFrame:
    """How long engagement messages took from reaching their log to being queryable as documents.

    A message arrives when its log file is complete and is queryable once the
    micro-batch that took it has written its serving documents; the files tell both
    times.  One row: messages, median, 95th percentile and maximum in seconds, and the
    share within ``goal_seconds``.
    """
    written = F.unix_millis("_metadata.file_modification_time")
    arrived = spark.read.parquet(events_log_dir).select("partition", "offset", written.alias("arrived")).groupBy("partition", "offset").agg(F.min("arrived").alias("arrived"))
    taken = keyed_table.read_all(spark, paths.table("landing_events")).select("partition", "offset", "batch_id")
    served = keyed_table.read_all(spark, paths.table("serving")).select("batch_id", written.alias("at")).groupBy("batch_id").agg(F.max("at").alias("served"))
    seconds = taken.join(arrived, ["partition", "offset"]).join(served, "batch_id").select(((F.col("served") - F.col("arrived")) / 1000).alias("s"))
    return seconds.agg(
        F.count("*").alias("messages"), F.percentile_approx("s", 0.5).alias("p50_seconds"), F.percentile_approx("s", 0.95).alias("p95_seconds"),
        F.max("s").alias("max_seconds"), F.avg((F.col("s") <= goal_seconds).cast("double")).alias("within_goal"),
    )


def start_streams(spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2024, 6, 5, tzinfo=UTC)) -> DataFrame:
    """Run every streaming job in dependency order, each with its own checkpoint; rows in each output.

    Capture serves the backfill requests of the signalling table.  The rows that it
    publishes ``at`` this time join the messages of both topics for all jobs after it.
    """
    root = run_dir(spark, "all_streams")
    wpaths, epaths = WS.WarehousePaths(f"{root}/warehouse"), SP.EnrichPaths(f"{root}/stream")
    snapshots = read_table(spark, data_dir, "content_snapshots")
    newest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    tables = {
        capture.CONTENT_TABLE: snapshots.join(newest, "snapshot_date", "left_semi").select(*capture.CONTENT_COLUMNS),
        capture.ENGAGEMENT_TABLE: read_table(spark, data_dir, "engagement_source").select(*capture.ENGAGEMENT_COLUMNS),
    }
    requests = backfill.read_requests(spark, f"{data_dir.rstrip('/')}/snapshot_signals.parquet")
    jobs.run_to_end(backfill.start_capture(spark, requests, tables, root, at))

    def topic(log_dir: str, table: str) -> DataFrame:
        return logfiles.read_log_stream(spark, log_dir).unionByName(backfill.read_captured(spark, root, table))

    cdir, edir = table_logs(data_dir)
    content, events = topic(cdir, capture.CONTENT_TABLE), topic(edir, capture.ENGAGEMENT_TABLE)
    for begin in WS.step_jobs(spark, content, events, wpaths).values():
        jobs.run_to_end(begin())
    jobs.run_to_end(SP.start_enrich(spark, content, events, epaths))
    totals = state_jobs.run_running_totals(spark, epaths.enriched, f"{root}/totals")
    captured = backfill.captured(spark, root).agg(F.count("*").alias("rows")).select(F.lit("captured").alias("output"), "rows")
    totals = totals.agg(F.count("*").alias("rows")).select(F.lit("running_totals").alias("output"), "rows")
    return captured.unionByName(output_rows(spark, wpaths, epaths)).unionByName(totals).withColumnRenamed("output", "stage")


def top_content_windowed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top items per 10-minute window sliding by 1 minute, emitted as windows close on the stream."""
    paths, _ = _enrich_run(spark, data_dir, "top_windowed")
    out = windowed.run_windowed(spark, paths.enriched, f"{paths.root}/windowed", "10 minutes", "1 minute", 600,
                                "content_key", k)
    return out.select("window_start", "window_end", "rank", "content_key", "events", "engagement_seconds")


def windowed_counts_by_type(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200) -> DataFrame:
    """Events and engaged seconds per content type and UTC hour, emitted as hours close on the stream."""
    paths, _ = _enrich_run(spark, data_dir, "hourly_by_type")
    out = windowed.run_windowed(spark, paths.enriched, f"{paths.root}/windowed", "1 hour", "1 hour",
                                lateness_seconds, "content_type")
    return out.select("window_start", "content_type", "events", "engagement_seconds")


def stream_event_dedup(spark: SparkSession, data_dir: str, retention_seconds: int = 86_400) -> DataFrame:
    """Engagement records on the stream with replays of an id within the retention dropped."""
    from ..streaming import dedup

    root = run_dir(spark, "event_dedup")
    _, edir = table_logs(data_dir)
    return dedup.run_dedup(spark, edir, root, retention_seconds)
