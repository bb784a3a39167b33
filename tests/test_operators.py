"""Hand-built cases for the operators: record shapes, metric rounding, as-of ties,
bounded dedup, order statistics, sketches and version histories.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from changelens.functions import metrics as M
from changelens.operators import changelog, dedup, enrich, order_stats, records, sketches
from changelens.plans import stream_path

LOG = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def log(spark, values, topic="pg.public.engagement_events", key=None):
    return spark.createDataFrame(
        [(topic, 0, i, at(i), key, v) for i, v in enumerate(values)], LOG
    )


def test_record_shapes(spark):
    values = [
        '{"after":{"content_id":"A","contentId":"B"},"content_id":"C"}',
        '{"after":{"content_id":null,"contentId":"B"}}',
        '{"after":{"id":1},"content_id":"C"}',
        '{"contentId":7}',
        '{"before":{"id":1},"after":null,"op":"d"}',
        '{"after":"x","content_id":"A"}',
        '{"content_id":"A","duration_ms":"5000"}',
        '{"content_id":"A","extra":[1],"content_type":"x"}',
        None,
        '{bad',
    ]
    msgs = log(spark, values)
    kept = {r["offset"]: r for r in records.event_records(msgs).collect()}
    rejected = {r["offset"]: r["reason"] for r in records.event_rejects(msgs).collect()}
    assert kept[0]["content_key"] == "A"
    assert kept[1]["content_key"] == "B"
    assert kept[2]["content_key"] == "C" and kept[2]["id"] == 1
    assert kept[3]["content_key"] == "7"
    assert rejected[4] == "no_key"
    assert rejected[5] == "bad_image"
    assert kept[6]["duration_ms"] is None
    assert kept[7]["other_fields"] == {"extra": "[1]"}
    assert rejected[8] == "null_value"
    assert rejected[9] == "malformed"
    assert len(kept) + len(rejected) == len(values)


CASES = [
    # length, duration, stream seconds, stream pct, warehouse seconds, warehouse ratio
    (60, 30000, 30.0, 50.0, 30, 0.5),
    (60, None, None, None, 0, 0.0),
    (200, 1999, 1.999, 1.0, 1, 0.01),
    (200, 25000, 25.0, 12.5, 25, 0.12),
    (200, 250, 0.25, 0.13, 0, 0.0),
    (60, 120000, 120.0, 200.0, 120, 2.0),
    (60, 87, 0.087, 0.15, 0, 0.0),
    (80, 9200, 9.2, 11.5, 9, 0.12),
]


def test_metric_profiles(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "len int, dur int")
    out = df.select(
        M.engagement_seconds("dur").alias("s"),
        M.engagement_pct(M.engagement_seconds("dur"), "len").alias("pct"),
        M.whole_seconds(F.coalesce("dur", F.lit(0))).alias("ws"),
        M.engagement_ratio(F.coalesce("dur", F.lit(0)), "len", F.lit(True)).alias("ratio"),
    ).collect()
    for row, case in zip(out, CASES):
        assert row["s"] == case[2]
        assert row["pct"] == case[3]
        assert row["ws"] == case[4]
        assert row["ratio"] == pytest.approx(case[5])


def test_zero_and_missing_lengths(spark):
    df = spark.createDataFrame([(0, 5000, True), (0, 0, True), (0, -5, True), (None, 4000, False)],
                               "len int, dur int, m boolean")
    r = df.select(M.engagement_ratio("dur", "len", F.col("m")).alias("r"),
                  M.engagement_pct(M.engagement_seconds("dur"), "len").alias("p")).collect()
    assert r[0]["r"] == float("inf") and r[2]["r"] == float("-inf")
    assert r[1]["r"] != r[1]["r"]  # NaN
    assert r[3]["r"] is None
    assert all(x["p"] is None for x in r)


def content_msg(i, cid, ts, ctype, op="u", value=True):
    after = {"id": cid, "slug": "s", "title": "t", "content_type": ctype, "length_seconds": 100,
             "publish_ts": "2024-01-01T00:00:00Z"}
    env = json.dumps({"before": None, "after": after if op != "d" else None, "op": op, "ts_ms": 0})
    return ("pg.public.content", 0, i, at(ts), json.dumps({"id": cid}), env if value else None)


def test_asof_on_arrival_ties_and_deletes(spark):
    content = spark.createDataFrame([
        content_msg(0, "A", 10, "video", "r"),
        content_msg(1, "A", 20, "podcast"),
        content_msg(2, "A", 20, "newsletter"),  # same instant, later offset wins
        content_msg(3, "A", 30, None, "d"),
    ], LOG)
    states = changelog.content_states(content)
    ev = spark.createDataFrame([
        (0, 1, "A", at(5)), (0, 2, "A", at(10)), (0, 3, "A", at(20)), (0, 4, "A", at(25)), (0, 5, "A", at(31)),
        (0, 6, "B", at(40)),
    ], "partition int, offset long, content_key string, timestamp timestamp").withColumn(
        "duration_ms", F.lit(1000.0))
    out = {r["offset"]: r["content_type"] for r in enrich.enrich_on_arrival(ev, states).collect()}
    assert out == {1: None, 2: "video", 3: "newsletter", 4: "newsletter", 5: None, 6: None}


def test_bounded_dedup_matches_rule(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        eid = rng.randrange(40)
        rows.append((eid, rng.randrange(4), i, at(rng.randrange(0, 10 * 86400))))
    df = spark.createDataFrame(rows, "id long, partition int, offset long, timestamp timestamp")
    got = {(r["partition"], r["offset"]) for r in dedup.bounded_dedup(df, 86400).collect()}
    want = set()
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    for msgs in by_id.values():
        msgs.sort(key=lambda r: (r[3], r[1], r[2]))
        flags, _ = dedup.keep_mask([int(m[3].timestamp() * 1e6) for m in msgs], 86400 * 10**6)
        want |= {(m[1], m[2]) for m, f in zip(msgs, flags) if f}
    assert got == want


def test_nearest_rank_percentiles_brute_force(spark):
    rng = random.Random(3)
    data = [(g, round(rng.expovariate(0.3), 3)) for g in ("a", "b", "c") for _ in range(rng.randrange(1, 300))]
    data += [("d", 1.0)] * 50  # one value repeated
    df = spark.createDataFrame(data, "g string, x double")
    shares = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r["g"]: r for r in order_stats.nearest_rank_percentiles(df, "g", "x", shares, 0.5).collect()}
    for g in {d[0] for d in data}:
        xs = sorted(x for k, x in data if k == g)
        for name, p in shares.items():
            rank = max(1, -(-int(p * 100) * len(xs) // 100))
            assert got[g][name] == xs[rank - 1], (g, name)


def test_heavy_hitters_guarantees(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 400 + [f"k{rng.randrange(5000)}" for _ in range(20000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "content_id string").repartition(7)
    got = {r["content_id"]: r["estimated_events"] for r in sketches.heavy_hitters(df, "content_id").collect()}
    n = len(keys)
    true = {k: keys.count(k) for k in set(got) | {"hot", "warm"}}
    assert "hot" in got and "warm" in got
    for k, est in got.items():
        assert true[k] <= est <= true[k] + 0.001 * n
        assert true[k] >= 0.005 * n


def test_version_history_skips_rereads(spark):
    content = spark.createDataFrame([
        content_msg(0, "A", 10, "video", "r"),
        content_msg(1, "A", 20, "video", "r"),     # identical re-read: nothing new
        content_msg(2, "A", 30, "podcast"),        # new version
        content_msg(3, "A", 40, None, "d"),        # closes it
        content_msg(4, "A", 50, "podcast", "c"),   # re-created
    ], LOG)
    # Capture times follow the broker times here.
    content = content.withColumn(
        "value",
        F.when(F.col("value").isNotNull(),
               F.regexp_replace("value", '"ts_ms": 0', F.concat(F.lit('"ts_ms": '), (F.unix_millis("timestamp")).cast("string")))),
    )
    hist = changelog.version_history(changelog.content_states(content)).orderBy("valid_from").collect()
    assert [(h["content_type"], h["is_current"]) for h in hist] == [("video", False), ("podcast", False), ("podcast", True)]
    assert hist[0]["valid_to"] == hist[1]["valid_from"]


def test_asof_join_sends_no_versions_to_every_task(spark, tmp_path, capsys):
    """They number as many as the hours with events, however small the change log is."""
    states = spark.createDataFrame([("a", at(0), 1, False, "video", 60)], "id string, t timestamp, offset long, deleted boolean, content_type string, length_seconds int")
    events = spark.createDataFrame([("a", at(5)), ("a", at(7200)), ("b", at(5))], "item string, at timestamp")
    for name, rows in (("states", states), ("events", events)):
        rows.write.parquet(f"{tmp_path}/{name}")
    joined = enrich.asof_join(spark.read.parquet(f"{tmp_path}/events"), spark.read.parquet(f"{tmp_path}/states"), "item", "at", "t", ["offset"])
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r["content_type"] or "" for r in joined.collect()) == ["", "video", "video"]


@pytest.mark.parametrize("bucket_seconds", [1, 7, 100_000])
def test_asof_join_meets_the_last_version_whatever_the_buckets(spark, bucket_seconds):
    rng = random.Random(5)
    states = [(rng.choice("ABC"), i, at(rng.randrange(100, 400)), rng.random() < 0.2, f"type {i}", i) for i in range(60)]
    events = [(i, rng.choice(["A", "B", "C", "D", None]), at(rng.randrange(0, 500)) if i else None) for i in range(300)]
    table = spark.createDataFrame(states, "id string, offset long, t timestamp, deleted boolean, content_type string, length_seconds int")
    asked = spark.createDataFrame(events, "n int, item string, at timestamp")
    got = enrich.asof_join(asked, table, "item", "at", "t", ["offset"], bucket_seconds * 1_000_000)
    want = {}
    for n, item, when in events:
        before = [s for s in states if when and s[0] == item and s[2] <= when]
        last = max(before, key=lambda s: (s[2], s[1]), default=None)
        want[n] = (None, None) if last is None or last[3] else last[4:]
    rows = got.collect()
    assert len(rows) == len(events) and {r["n"]: (r["content_type"], r["length_seconds"]) for r in rows} == want


def test_version_history_independent_of_offset_buckets(spark, data_dir, monkeypatch):
    from changelens.plans import stream_path

    from .oracle import rows

    wide = stream_path.content_version_history(spark, data_dir)
    want = rows(wide.toPandas(), wide.columns)
    monkeypatch.setattr(changelog, "OFFSET_BUCKET", 3)
    narrow = stream_path.content_version_history(spark, data_dir)
    assert rows(narrow.toPandas(), narrow.columns) == want


def test_type_drift_sends_no_versions_to_every_task(spark, small_dir, capsys):
    stream_path.content_type_drift(spark, small_dir).explain()
    assert not re.search(r"BroadcastHashJoin \[[^]]*_bucket", capsys.readouterr().out)


def test_type_drift_sends_no_table_to_every_task(spark, small_dir, capsys):
    stream_path.content_type_drift(spark, small_dir).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
