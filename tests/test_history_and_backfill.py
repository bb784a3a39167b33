"""Document history, backfill filters, schema profile and time helpers on hand-worked rows.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changelens.functions import metrics as M
from changelens.functions import time as T
from changelens.operators import journeys, schema_profile
from changelens.plans import streams
from changelens.session import settings
from changelens.sources.tables import LOG_SCHEMA

from .oracle import rows

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_schema_profile(spark):
    values = ['{"a":{"b":1,"c":[{"x":1}]},"d":null}', '{"a":{"b":2.5},"d":true,"D":"1"}', '{"a":"{}"}', "[1]", "{bad", None, '{"a":NaN}', "{}"]
    messages = [("t", 0, i, at(i), None, v) for i, v in enumerate(values)]
    log = spark.createDataFrame(messages + messages[:2], LOG_SCHEMA)
    got = {(r["path"], r["json_type"]): (r["messages"], r["first_seen"] == r["last_seen"]) for r in schema_profile.profile(log).collect()}
    assert got == {
        ("a", "object"): (2, False), ("a.b", "number"): (2, False), ("a.c", "array"): (1, True), ("d", "null"): (1, True),
        ("d", "boolean"): (1, True), ("D", "string"): (1, True), ("a", "string"): (1, True),
    }


def test_sessions_split_after_the_gap(spark):
    times = [0, 1800, 3601, 3601, 90000]  # the second gap is one second too long
    events = spark.createDataFrame([("u", f"c{i % 2}", at(t), None) for i, t in enumerate(times)],
                                   "user_id string, content_id string, event_ts timestamp, duration_ms int")
    got = sorted((r["events"], r["items"], r["engagement_seconds"]) for r in journeys.sessions(events).collect())
    assert got == [(1, 1, None), (2, 2, None), (2, 2, None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        texts = ["2024-05-01", "2024-05-01T10:00:00", "2024-05-01T10:00:00-04:00", "2024-05-01T10:00:00Z", "soon"]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
        got = [r["m"] for r in df.select("i", F.unix_seconds(T.parse_iso_utc("t")).alias("m")).orderBy("i").collect()]
        first = int(T0.timestamp())
        assert got == [first, first + 36000, first + 50400, first + 36000, None]
        # The hour before clocks change in New York, and a time before 1970.
        micros = spark.createDataFrame([(1710037800000001,), (-1,), (None,)], "m long")
        assert [r["t"] for r in micros.select(T.iso_utc_text(F.timestamp_micros("m")).alias("t")).collect()] == [
            "2024-03-10T02:30:00.000001Z", "1969-12-31T23:59:59.999999Z", None]


def test_sums_keep_very_large_values(spark):
    df = spark.createDataFrame([(1e30,), (0.1,), (0.2,), (None,)], "x double")
    assert df.agg(M.exact_sum("x")).collect()[0][0] == 1e30
    assert df.filter("x < 1").agg(M.exact_sum("x")).collect()[0][0] == 0.3
