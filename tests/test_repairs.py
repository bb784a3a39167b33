"""Mended and late events, erased users, the comparison of both paths, and recommendations."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changelens.operators import comparison, recommend
from changelens.plans import streams
from changelens.session import run_dir
from changelens.sources.tables import ENGAGEMENT_TOPIC
from changelens.streaming import logfiles

LOG = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
# Made-up ids for the tests.
ITEM, USER, OTHER = (f"00000000-0000-4000-8000-{n:012d}" for n in (1, 2, 3))
START = dt.datetime(2024, 5, 10)


def _append(spark, folder, topic, messages):
    rows = [(topic, 0, offset, START + dt.timedelta(minutes=minute), key, value if value is None or isinstance(value, str) else json.dumps(value)) for offset, minute, key, value in messages]
    logfiles.append_log(spark.createDataFrame(rows, LOG).coalesce(1), folder)


def test_a_second_erasure_and_an_unknown_user_remove_nothing(spark, small_dir):
    user = "0b7c9e21-3d5a-4f60-8e12-fffe00000001"
    all_messages = spark.read.parquet(f"{small_dir}/engagement_topic.parquet").select("partition", "offset").distinct().count()
    assert streams.erase_users(spark, small_dir, ("nobody",)).count() == all_messages
    left = streams.erase_users(spark, small_dir, (user.upper(),))
    assert 0 < left.count() < all_messages and not left.filter(f"lower(value) LIKE '%{user}%'").count()
    again = run_dir(spark, "again")
    for name in ("content_topic", "engagement_source"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").filter("true" if name == "content_topic" else f"user_id IS NULL OR lower(user_id) <> '{user}'").write.parquet(f"{again}/{name}.parquet")
    left.withColumn("topic", F.lit(ENGAGEMENT_TOPIC)).write.parquet(f"{again}/engagement_topic.parquet")
    assert streams.erase_users(spark, again, (user,)).count() == left.count()


def test_paths_differ_only_in_values(spark):
    docs = spark.createDataFrame([("p:1", "video", "play", 2.0), ("p:2", "video", "play", 0.0), ("p:0", "", "", 0.0)], "doc_key string, content_type string, event_type string, engagement_seconds double")
    rows = [(0, 1, 1, None, None, 9.0), (0, 2, 1, "video", "play", 2.9), (0, 3, 2, None, "play", -0.5), (0, 4, 3, "video", None, None), (0, 5, None, "video", "play", 1.0)]
    enriched = spark.createDataFrame(rows, "partition int, offset long, id long, content_type string, event_type string, engagement_seconds double")
    got = {r["id"]: (r["status"], r["diff_columns"], r["warehouse_seconds"], r["stream_seconds"]) for r in comparison.compare_paths(docs, enriched).collect()}
    assert got == {0: ("only_warehouse", [], 0.0, None), 2: ("different", ["content_type"], 0.0, 0.0), 3: ("only_stream", [], None, 0.0)}


def test_recommendations_follow_taste_and_keep_up_with_popularity(spark, data_dir):
    # Made up: two circles of users with items of their own; each user has yet to find one of them.
    rows, n = [], 0
    for user in range(40):
        for step in range(10):
            if step != user // 2 % 10:
                n += 1
                rows.append((n, f"u{user}", f"{'ab'[user % 2]}{step}", START + dt.timedelta(minutes=n)))
    rows += [(n + 1, None, "a1", START), (n + 2, "u0", None, START), (n + 3, "u0", "late", START + dt.timedelta(days=9))]
    events = spark.createDataFrame(rows, "id long, user_id string, content_id string, event_ts timestamp")
    got = recommend.recommend(events, START + dt.timedelta(days=5), k=3).toPandas()
    first = got[got["rank"] == 1].set_index("user_id").content_id.to_dict()
    assert first == {f"u{u}": f"{'ab'[u % 2]}{u // 2 % 10}" for u in range(40)} and len(got) == 120
    assert recommend.recommend(events.limit(0), START).count() == 0

    cutoff = dt.datetime(2024, 5, 25, tzinfo=dt.timezone.utc)
    events = spark.read.parquet(f"{data_dir}/engagement_source.parquet")
    table = events.filter("user_id IS NOT NULL AND content_id IS NOT NULL").selectExpr("user_id", "content_id", "unix_micros(event_ts) AS t").toPandas()
    old, new = table[table.t < cutoff.timestamp() * 1e6], table[table.t >= cutoff.timestamp() * 1e6]
    seen, popular = old.groupby("user_id").content_id.agg(set), old.content_id.value_counts().index
    turned = {u: (set(g) & set(popular)) - seen[u] for u, g in new.groupby("user_id").content_id if u in seen.index}
    lists = recommend.recommend(events, cutoff).toPandas().groupby("user_id").content_id.agg(set)
    assert set(lists.index) == set(seen.index) and not any(lists[u] & seen[u] for u in seen.index)
    hits = pd.DataFrame([(bool(lists[u] & g), bool({*[i for i in popular if i not in seen[u]][:10]} & g)) for u, g in turned.items() if g]).sum()
    assert hits[0] >= 0.9 * hits[1]


def _shuffled(plan):
    """Rows that each exchange of an executed plan has written."""
    name, metrics, below = plan.getClass().getSimpleName(), plan.metrics(), plan.children()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled(plan.plan())
    own = [metrics.apply("shuffleRecordsWritten").value()] if metrics.contains("shuffleRecordsWritten") else []
    return own + [n for i in range(below.size()) for n in _shuffled(below.apply(i))]


def test_relatives_of_known_items_are_not_shuffled_one_by_one(spark):
    # Made up: users who each know a few of many items, which so have many relatives.
    rows = [(u * 8 + i, f"u{u}", f"c{(u * (i + 3) * 7 + i * 31) % 400}", START + dt.timedelta(minutes=u * 8 + i)) for u in range(400) for i in range(8)]
    events = spark.createDataFrame(rows, "id long, user_id string, content_id string, event_ts timestamp")
    lists = recommend.recommend(events, START + dt.timedelta(days=9))
    assert len(lists.collect()) == 4000
    assert max(_shuffled(lists._jdf.queryExecution().executedPlan())) < 10 * len(rows)


def test_erasing_writes_batches_without_sorting_by_them(spark, small_dir, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if path.rsplit("/", 1)[-1] in ("transformed", "landing_events") and "/erased/" in path:
            open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    streams.erase_users(spark, small_dir)
    assert len(open_files) == 3 and min(open_files) > 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
