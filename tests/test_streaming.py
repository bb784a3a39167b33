"""Streaming laws: a stream equals its batch form, restarts lose and repeat nothing,
replayed batches change nothing."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from changelens.plans import stream_path, streams, warehouse_path
from changelens.session import run_dir
from changelens.streaming import keyed_table

from .oracle import rows, _row_close


def same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    ra, rb = rows(a.toPandas(), a.columns), rows(b.toPandas(), b.columns)
    assert len(ra) == len(rb), (len(ra), len(rb))
    bad = [(x, y) for x, y in zip(ra, rb) if not _row_close(x, y)]
    assert not bad, bad[:3]


def test_resume_after_stop_equals_one_run(spark, small_dir):
    resumed = streams.resume_after_stop(spark, small_dir)
    once = stream_path.stream_enrich(spark, small_dir).select("partition", "offset", "content_key")
    same(resumed, once)


def test_stage_counts_match_distinct_messages(spark, small_dir):
    got = {r["stage"]: r["rows"] for r in streams.stream_stage_counts(spark, small_dir).collect()}
    want = {r["stage"]: r["rows"] for r in stream_path.stream_stage_counts(spark, small_dir).collect()}
    assert got == want


def test_running_totals_stream_equals_batch(spark, small_dir):
    same(streams.running_totals(spark, small_dir), stream_path.running_totals(spark, small_dir))


def test_windowed_stream_equals_batch(spark, small_dir):
    same(streams.top_content_windowed(spark, small_dir), stream_path.top_content_windowed(spark, small_dir))
    same(streams.windowed_counts_by_type(spark, small_dir), stream_path.windowed_counts_by_type(spark, small_dir))


def test_windows_are_emitted_once_and_only_when_closed(spark, small_dir):
    from changelens.streaming import windowed

    paths, _ = streams._enrich_run(spark, small_dir, "t_closed")
    enriched = keyed_table.read_all(spark, paths.enriched).drop("batch_id")
    partitions = enriched.select("partition").distinct().count()
    lagging = F.col("partition") == partitions - 1
    cut = F.lit("2024-05-14").cast("timestamp")
    split, root = f"{paths.root}/split", f"{paths.root}/w_split"
    run = lambda flush: windowed.run_windowed(spark, split, root, "1 hour", "1 hour", 7200, "content_type", flush=flush, partitions=partitions)

    # One partition is silent, then sends its first half; the job starts again each time.
    keyed_table.write_batch(enriched.filter(~lagging), split, 0)
    assert not keyed_table.exists(spark, f"{root}/windows") and _emitted(run, spark, root) == 0
    keyed_table.write_batch(enriched.filter(lagging & (F.col("timestamp") < cut)), split, 1)
    some = run(False)
    mark = enriched.filter(lagging & (F.col("timestamp") < cut)).agg(F.max("timestamp")).first()[0]
    assert some.count() > 0 and some.filter(F.col("window_end") + F.expr("INTERVAL 2 HOURS") >= F.lit(mark)).count() == 0
    keyed_table.write_batch(enriched.filter(lagging & (F.col("timestamp") >= cut)), split, 2)
    got = run(True)
    emissions = keyed_table.read_all(spark, f"{root}/windows").groupBy("window_end").agg(F.countDistinct("batch_id").alias("n"))
    assert emissions.filter("n > 1").count() == 0
    same(got, windowed.run_windowed(spark, paths.enriched, f"{paths.root}/w_whole", "1 hour", "1 hour", 7200, "content_type"))


def test_sliding_windows_keep_each_event_once(spark, tmp_path):
    from changelens.streaming import windowed

    # Made-up rows: "a" comes again in the same minute and, at another time, in windows of its own; null ids all count.
    rows = [("a", "12:00:30", 1, 5.0), ("a", "12:00:30", 2, 7.0), ("a", "12:05:30", 3, 9.0), ("b", "12:00:10", 4, 1.0), (None, "12:00:20", 5, 2.0), (None, "12:00:20", 6, 2.0)]
    rows = spark.createDataFrame(rows, "id string, time string, offset long, engagement_seconds double")
    at = F.concat(F.lit("2024-05-01T"), "time", F.lit("Z"))
    rows = rows.select("id", at.alias("event_ts"), at.cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), "offset", F.lit("x").alias("content_key"), "engagement_seconds")
    keyed_table.write_batch(rows, f"{tmp_path}/enriched", 0)
    out = windowed.run_windowed(spark, f"{tmp_path}/enriched", f"{tmp_path}/windows", "10 minutes", "1 minute", 600, "content_key", 3)
    got = {r["start"]: (r["events"], r["engagement_seconds"]) for r in out.withColumn("start", F.date_format("window_start", "HH:mm")).collect()}
    first = {f"11:{m}": (4, 10.0) for m in range(51, 60)} | {"12:00": (4, 10.0)}
    assert got == first | {f"12:0{m}": (1, 9.0) for m in range(1, 6)}
    kept = [d for d in (tmp_path / "windows").iterdir() if d.name not in ("checkpoint", "windows", "progress")]
    assert sum(spark.read.parquet(str(d)).count() for d in kept) == 6


def _emitted(run, spark, root):
    """Rows emitted by a run that closes no window, which has nothing to read back."""
    try:
        return run(False).count()
    except AnalysisException:
        return 0


def _parsed(df):
    return sorted((r["key"], r["seq"], json.dumps(json.loads(r["value"]), sort_keys=True)) for r in df.collect())


def test_warehouse_stream_equals_batch_publish(spark, small_dir):
    assert _parsed(streams.warehouse_stream(spark, small_dir)) == _parsed(
        warehouse_path.warehouse_topic_publish(spark, small_dir)
    )


def test_serving_compaction_equals_upsert(spark, small_dir):
    same(streams.serving_compaction(spark, small_dir), warehouse_path.serving_upsert(spark, small_dir))


def test_engagement_merge_stream_equals_batch(spark, small_dir):
    same(streams.engagement_table_merge(spark, small_dir), stream_path.engagement_table(spark, small_dir))


def test_keyed_table_rewrite_of_a_batch_is_idempotent(spark):
    root = run_dir(spark, "t_keyed")
    df = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, seq int, v string")
    keyed_table.write_batch(df, root, 0)
    keyed_table.write_batch(df, root, 0)
    assert keyed_table.read_all(spark, root).count() == 2


def test_dedup_across_many_batches_equals_batch_rule(spark, small_dir):
    import datetime as dt

    from changelens.streaming import dedup as stream_dedup

    utc = dt.timezone.utc
    root = run_dir(spark, "t_dedup")
    cuts = [dt.datetime(2024, 5, d, tzinfo=utc) for d in (8, 15, 22, 26)]
    _, edir = streams.stage_logs(spark, small_dir, root, cuts)
    got = stream_dedup.run_dedup(spark, edir, root, 86_400, max_files_per_trigger=2)
    same(got, stream_path.stream_event_dedup(spark, small_dir))


def test_published_topics_equal_batch_forms(spark, small_dir):
    assert _parsed(streams.warehouse_topic_publish(spark, small_dir)) == _parsed(
        warehouse_path.warehouse_topic_publish(spark, small_dir)
    )
    got = sorted((r["partition"], r["offset"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                 for r in streams.enriched_topic_publish(spark, small_dir).collect())
    want = sorted((r["partition"], r["offset"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                  for r in stream_path.enriched_topic_publish(spark, small_dir).collect())
    assert got == want


def test_enriched_values_hold_every_field(spark, small_dir):
    fields = {"id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload",
              "content_type", "length_seconds", "engagement_seconds", "engagement_pct"}
    for r in stream_path.enriched_topic_publish(spark, small_dir).collect():
        assert fields <= set(json.loads(r["value"]))
