"""Messages of a lagging partition, and values that once broke publishing and checks."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from changelens.functions.checks import is_uuid
from changelens.operators.enrich import publish_records
from changelens.streaming import jobs, keyed_table, ledger
from changelens.streaming.logfiles import append_log, read_log_stream

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"


def test_no_message_is_lost_when_later_files_are_older(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    start = dt.datetime(2024, 5, 10, 12)
    sent = 0
    for restart in range(2):
        for file in range(2):
            hours = 10 * (2 * restart + file)
            rows = [("t", file, 10 * restart + i, start - dt.timedelta(hours=hours), "k", "v") for i in range(5)]
            sent += len(rows)
            # The first message of the log is delivered again each time.
            append_log(spark.createDataFrame([*rows, ("t", 0, 0, start, "k", "v")], SCHEMA).coalesce(1), log)
        write = lambda batch, batch_id: keyed_table.write_batch(batch, out, batch_id)
        writer = read_log_stream(spark, log, 1).writeStream.foreachBatch(ledger.each_message_once(spark, f"{out}-read", write))
        jobs.run_to_end(jobs.start(writer, f"{out}-checkpoint", "late"))
    landed = keyed_table.read_all(spark, out)
    assert landed.count() == sent == landed.select("partition", "offset").distinct().count()


def test_a_computed_field_wins_over_one_in_the_message(spark):
    row = spark.range(1).select(
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit("k").alias("content_key"),
        *[F.lit(None).cast("string").alias(c) for c in ("id", "user_id", "event_type", "event_ts", "duration_ms", "device", "raw_payload", "content_type", "length_seconds")],
        F.lit(5.0).alias("engagement_seconds"), F.lit(50.0).alias("engagement_pct"),
        F.create_map(F.lit("engagement_pct"), F.lit("1"), F.lit("extra"), F.lit("2")).alias("other_fields"),
    )
    value = json.loads(publish_records(row).first()["value"])
    assert value["engagement_pct"] == 50 and value["extra"] == 2


def test_a_uuid_has_no_line_end(spark):
    text = "123e4567-e89b-12d3-a456-426614174000"
    rows = spark.createDataFrame([(text,), (text + "\n",), (None,)], "t string").select(is_uuid("t").alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, False, False]


def test_read_messages_are_remembered_as_few_intervals(spark, tmp_path):
    """Offsets come in any order, with gaps that are filled later and copies that come much later."""
    rng = random.Random(3)
    offsets = [*range(2000)]
    late = {*range(700, 720)}
    rng.shuffle(offsets)
    first = [o for o in offsets if o not in late]
    batches = [first[:500], first[500:1500] + first[:50], first[1500:], [*late, *first[:100]], offsets[:300]]
    rows = lambda some: spark.createDataFrame([("t", p, o, None, "k", "v") for o in some for p in (0, 1)], SCHEMA)
    path, got = str(tmp_path / "read"), []
    process = ledger.each_message_once(spark, path, lambda batch, _: got.append({(r["partition"], r["offset"]) for r in batch.collect()}))
    for batch_id, some in enumerate(batches):
        process(rows(some), batch_id)
    assert [len(g) for g in got] == [1000, 2000, 960, 40, 0] and len(set().union(*got)) == 4000
    kept = [keyed_table.read_all(spark, path).filter(F.col("batch_id") == i).count() for i in range(5)]
    assert kept[2:] == [4, 2, 2]
    # A batch that is tried again gets the same messages.
    process(rows(batches[3]), 3)
    assert got[-1] == got[3]


def test_topics_can_come_in_another_format(spark, tmp_path):
    rows = spark.createDataFrame([("t", 0, i, None, "k", "ü") for i in range(3)], SCHEMA)
    rows.write.json(str(tmp_path / "log"))
    out = str(tmp_path / "out")
    writer = read_log_stream(spark, str(tmp_path / "log"), source="json").writeStream.foreachBatch(lambda b, i: keyed_table.write_batch(b, out, i))
    jobs.run_to_end(jobs.start(writer, f"{out}-checkpoint", "json"))
    assert [r["value"] for r in keyed_table.read_all(spark, out).collect()] == ["ü"] * 3


def test_a_failed_job_starts_again_and_all_stop_on_request(spark, tmp_path):
    log, request = str(tmp_path / "log"), str(tmp_path / "stop")
    append_log(spark.createDataFrame([("t", 0, i, None, "k", "v") for i in range(3)], SCHEMA), log)
    starts = []

    def job():
        starts.append(1)

        def write(batch, batch_id):
            if len(starts) == 1:
                raise RuntimeError("made-up failure")
            keyed_table.write_batch(batch, str(tmp_path / "out"), batch_id)

        return jobs.start(read_log_stream(spark, log).writeStream.foreachBatch(write), str(tmp_path / "checkpoint"), "job", "1 second")

    asked = jobs.stop_requested(spark, request)

    def stop():
        if keyed_table.exists(spark, str(tmp_path / "out/batch_id=0/_SUCCESS")):
            spark.range(1).write.mode("overwrite").parquet(request)
        return asked()

    assert jobs.supervise({"job": job}, stop) == {"job": 1} and not spark.streams.active
    assert keyed_table.read_all(spark, str(tmp_path / "out")).count() == 3
