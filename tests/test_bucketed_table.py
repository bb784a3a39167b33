"""Tables that long-running jobs keep: small reads, and the same answers as from the whole history."""

import random

from pyspark.sql import functions as F

from changelens.operators.enrich import asof_join
from changelens.streaming.bucketed_table import BucketedTable


def test_an_upsert_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    table = BucketedTable(str(tmp_path / "t"), "k string, v int", "k", buckets=6, every=3)
    held = {}
    for batch in range(8):
        rows = [(f"key {i}", 100 * batch + i) for i in range(batch, 40, 3)]
        held |= dict(rows)
        table.write(spark.createDataFrame(rows, "k string, v int"), batch)
        table.write(spark.createDataFrame(rows, "k string, v int"), batch)  # the batch is tried again
        table.shorten(spark, batch)
    table.write(spark.createDataFrame([], "k string, v int"), 8)
    assert {r["k"]: r["v"] for r in table.current(spark).collect()} == held

    keys = spark.createDataFrame([("key 7",), ("new",)], "k string")
    buckets = {f"bucket={r[0]}" for r in keys.select(table._bucket()).collect()}
    others = [f for f in tmp_path.rglob("*.parquet") if f.parent.name.startswith("bucket=") and f.parent.name not in buckets]
    for file in others:
        file.write_bytes(b"made up for the test: reading this file fails")
    assert {r["k"]: r["v"] for r in table.current(spark, keys=keys).collect()} == {"key 7": held["key 7"]}


def test_versions_answer_as_the_whole_history_does(spark, tmp_path):
    """Also for events that come late; what a batch reads doesn't grow with the batches before."""
    rng = random.Random(5)
    schema = "id string, at timestamp, n int, content_type string, length_seconds int, deleted boolean"
    table = BucketedTable(str(tmp_path / "t"), schema, "id", ("at", "n"), time="at", buckets=3, every=4)
    history, read = [], []
    for batch in range(20):
        rows = [(f"i{rng.randrange(6)}", 1000 * batch + rng.randrange(1500), 10 * batch + j, f"type {batch}.{j}", j, rng.random() < 0.2) for j in range(8)]
        history += rows
        states = spark.createDataFrame(rows, schema.replace("timestamp", "long")).withColumn("at", F.timestamp_seconds("at"))
        table.write(states, batch)
        table.shorten(spark, batch, horizon=1000 * batch * 1_000_000)
        if batch in (7, 18):
            for since in (1000 * batch, 1000 * batch - 6500, 0):
                events = [(e, f"i{rng.randrange(7)}", since + rng.randrange(3000)) for e in range(30)]
                frame = spark.createDataFrame(events, "e int, item string, t long").withColumn("t", F.timestamp_seconds("t"))
                known = table.read(spark, batch, frame.select(F.col("item").alias("id")), since * 1_000_000)
                got = {r["e"]: r["content_type"] for r in asof_join(frame, known, "item", "t", "at", ["n"]).collect()}
                for e, item, t in events:
                    before = [h for h in history if h[0] == item and h[1] <= t]
                    state = max(before, key=lambda h: (h[1], h[2]), default=None)
                    assert got[e] == (None if state is None or state[5] else state[3])
            read.append(table.read(spark, batch, since=1000 * batch * 1_000_000).count())
    assert max(read) <= 6 + 8 * 6 and len(history) == 160
