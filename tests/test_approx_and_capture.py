"""Guarantees of the approximate jobs against exact answers, and round trips of capture."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changelens.operators import audit
from changelens.plans import audits, engagement
from changelens.sources.tables import engagement_log, read_table


def _rank_ok(values, got, p, tol_share=0.01):
    xs = sorted(values)
    n = len(xs)
    exact = max(1, -(-int(round(p * 100)) * n // 100))
    lo = xs.index(got) + 1
    hi = n - xs[::-1].index(got)
    return min(abs(r - exact) for r in range(lo, hi + 1)) <= tol_share * n


def test_distinct_users_within_error(spark, data_dir):
    got = {r["content_id"]: r["users_estimate"]
           for r in engagement.distinct_users_per_content_approx(spark, data_dir).collect()}
    ev = read_table(spark, data_dir, "engagement_source").filter(F.col("content_id").isNotNull())
    exact = {r["content_id"]: r["n"] for r in
             ev.groupBy("content_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 50 else 0.03 * n), (k, got[k], n)


def test_lag_percentiles_approx_rank_error(spark, data_dir):
    lags = {}
    for r in audit.capture_lags(engagement_log(spark, data_dir)).collect():
        lags.setdefault(r["capture_date"], []).append(r["lag_seconds"])
    for r in audits.capture_lag_percentiles_approx(spark, data_dir).collect():
        xs = lags[r["capture_date"]]
        assert r["messages"] == len(xs)
        assert r["over_5s"] == sum(1 for x in xs if x > 5)
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(xs, r[name], p), (r["capture_date"], name)


def test_seconds_quantiles_approx_rank_error(spark, data_dir):
    from changelens.operators.engagement import with_items

    ev = read_table(spark, data_dir, "engagement_source").filter(F.col("duration_ms").isNotNull())
    items = with_items(ev, read_table(spark, data_dir, "content_snapshots"), ["content_type"])
    vals = {}
    for r in items.select("item_content_type", (F.col("duration_ms") / 1000.0).alias("s")).collect():
        vals.setdefault(r["item_content_type"], []).append(r["s"])
    for r in engagement.engagement_seconds_quantiles_approx(spark, data_dir).collect():
        xs = vals[r["content_type"]]
        assert r["values"] == len(xs)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_ok(xs, r[name], p), (r["content_type"], name)


def test_heavy_hitters_on_the_extract(spark, data_dir):
    ev = read_table(spark, data_dir, "engagement_source").filter(F.col("content_id").isNotNull())
    n = ev.count()
    exact = {r["content_id"]: r["count"] for r in ev.groupBy("content_id").count().collect()}
    got = {r["content_id"]: r["estimated_events"] for r in engagement.heavy_hitter_content_approx(spark, data_dir).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert exact[k] <= est <= exact[k] + 0.001 * n
