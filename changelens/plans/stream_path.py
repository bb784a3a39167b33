"""Stream-path jobs in batch form: records, rejects, changelog tables and enrichment.

The same operators run inside the streaming jobs of ``changelens.streaming``;
these batch forms read the whole logs at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import metrics as M
from ..operators import changelog, enrich, ranking, records
from ..sources.tables import content_log, distinct_messages, engagement_log


def _event_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(engagement_log(spark, data_dir))


def _content_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(content_log(spark, data_dir))


def stream_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement messages decoded as schemaless JSON, keyed by content id."""
    return records.event_records(_event_msgs(spark, data_dir))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement messages the stream path drops, with the reason."""
    return records.event_rejects(_event_msgs(spark, data_dir))


def content_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.content_states(_content_msgs(spark, data_dir))


def content_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current content table rebuilt from its change log (batch form)."""
    return changelog.changelog_table(content_states(spark, data_dir))


def engagement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current engagement table rebuilt from its change log (batch form)."""
    changes = changelog.engagement_changes(_event_msgs(spark, data_dir))
    return changelog.latest_engagement(changes)


def content_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity history of every content item, one row per distinct version."""
    return changelog.version_history(content_states(spark, data_dir))


def event_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events changed after insert: op sequence, first and last values."""
    changes = changelog.engagement_changes(_event_msgs(spark, data_dir))
    return changelog.corrections_audit(changes)


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-path rows with the message ``timestamp`` and envelope ``op`` kept."""
    recs = records.event_records(_event_msgs(spark, data_dir), keep_meta=True)
    return enrich.enrich_on_arrival(recs, content_states(spark, data_dir))


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engagement message with the content version current on its arrival, plus metrics."""
    return enriched(spark, data_dir).select(*enrich.ENRICHED_COLUMNS)


def asof_enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engagement message with the content version valid at its event time."""
    recs = records.event_records(_event_msgs(spark, data_dir))
    out = enrich.enrich_at_event_time(recs, content_states(spark, data_dir))
    return out.select("partition", "offset", "content_key", "content_type", "length_seconds", "engagement_pct")


def content_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose content type at event time differs from the item's current type."""
    hist = asof_enrich_history(spark, data_dir)
    now = content_table(spark, data_dir).select(F.col("id").alias("_id"), F.col("content_type").alias("type_now"))
    # The current table grows with the catalogue, so it isn't sent whole to every task.
    j = hist.join(now.hint("merge"), F.col("content_key") == F.col("_id"), "left")
    return j.filter(~F.col("content_type").eqNullSafe(F.col("type_now"))).select(
        "partition", "offset", "content_key", F.col("content_type").alias("type_at_event"), "type_now"
    )


def engagement_pct_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per content type and 10-point completion-percent bucket."""
    e = stream_enrich(spark, data_dir).filter(F.col("engagement_pct").isNotNull())
    bucket = (F.floor(F.col("engagement_pct") / 10) * 10).cast("int")
    return e.groupBy("content_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def enriched_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-path rows as JSON records keyed by content id, nulls written explicitly."""
    return enrich.publish_records(stream_enrich(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content key: events and engaged seconds over insert messages only."""
    e = enriched(spark, data_dir).filter(F.col("is_obj") & (F.col("op") == "c"))
    return e.groupBy("content_key").agg(
        F.count(F.lit(1)).alias("events"),
        M.exact_sum("engagement_seconds").alias("engagement_seconds"),
    )


def top_content_recent(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
                       span_seconds: int = 600, by: str = "content_key", k: int = 10) -> DataFrame:
    """The most engaged content items (or types) in the ``span`` before ``as_of``."""
    recs = records.event_records(_event_msgs(spark, data_dir), keep_meta=True)
    recs = recs.select("id", "partition", "offset", "timestamp", "event_ts", "content_key", "duration_ms")
    hits = ranking.recent_events(recs, as_of, span_seconds)
    return ranking.most_engaged(enrich.enrich_on_arrival(hits, content_states(spark, data_dir)), by, k)


def top_content_windowed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top items per 10-minute window sliding by 1 minute, with 10 minutes of lateness."""
    contrib = ranking.windowed_contributions(ranking.timed_events(enriched(spark, data_dir), "content_key"), "10 minutes", "1 minute", 600, "content_key")
    return ranking.top_per_window(ranking.window_totals(contrib, "content_key"), k)


def windowed_counts_by_type(spark: SparkSession, data_dir: str, lateness_seconds: int = 7200) -> DataFrame:
    """Events and engaged seconds per content type and UTC hour, with a lateness limit."""
    contrib = ranking.windowed_contributions(ranking.timed_events(enriched(spark, data_dir), "content_type"), "1 hour", "1 hour", lateness_seconds,
                                             "content_type")
    return ranking.window_totals(contrib, "content_type").select(
        "window_start", "content_type", "events", "engagement_seconds"
    )


def stream_event_dedup(spark: SparkSession, data_dir: str, retention_seconds: int = 86_400) -> DataFrame:
    """Records kept when no kept record of the same event id arrived within the retention."""
    from ..operators import dedup

    recs = records.event_records(_event_msgs(spark, data_dir), keep_meta=True).filter(F.col("id").isNotNull())
    return dedup.bounded_dedup(recs.select("id", "partition", "offset", "timestamp"), retention_seconds).select(
        "partition", "offset", "id"
    )


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at the stream path's observation points (batch form)."""
    ev = _event_msgs(spark, data_dir).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("events_read"))
    ct = _content_msgs(spark, data_dir).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("content_read"))
    en = stream_enrich(spark, data_dir).agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit("enriched"))
    return ev.unionByName(ct).unionByName(en).select("stage", "rows")


