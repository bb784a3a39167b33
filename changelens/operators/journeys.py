"""How users move through the catalogue: funnels, sessions, return weeks and next items.

One user or item may hold a large share of all events, so no job orders all
events of a user in one task.  Events are combined in short spans of time
first; only the list of a user's spans, bounded by the calendar, is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time as T
from .changelog import with_next
from .engagement import sum_seconds
from .ranking import top_k_per_group


def funnel(events: DataFrame) -> DataFrame:
    """Per item: users that played it, then paused it, then finished it.

    A pause counts after the user's first play of the item, a finish after the
    first pause that counts; events at the same time are in no order.
    """
    pair = ["content_id", "user_id"]
    known = events.filter(F.col("content_id").isNotNull())
    at = lambda step: F.when(F.col("event_type") == step, F.col("event_ts"))
    users = known.groupBy(*pair).agg(
        F.min(at("play")).alias("played_at"), F.max(at("finish")).alias("last_finish")
    )
    pauses = known.filter(F.col("event_type") == "pause").select(*pair, "event_ts")
    paused = (
        pauses.join(users.select(*pair, "played_at"), pair)
        .filter(F.col("event_ts") > F.col("played_at"))
        .groupBy(*pair)
        .agg(F.min("event_ts").alias("paused_at"))
    )
    return users.join(paused, pair, "left").groupBy("content_id").agg(
        F.count(F.when(F.col("user_id").isNotNull(), F.col("played_at"))).alias("played"),
        F.count("paused_at").alias("paused"),
        F.count(F.when(F.col("last_finish") > F.col("paused_at"), 1)).alias("finished"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks later: the users that came back."""
    weeks = (
        events.filter(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(T.utc_date("event_ts"), "week").alias("week"))
        .distinct()
    )
    joined = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    users = joined.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("users")))
    return users.withColumn("cohort_size", first.over(Window.partitionBy("cohort_week"))).withColumn(
        "retention", F.col("users") / F.col("cohort_size").cast("double")
    )


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's events split where the next one is more than ``gap_seconds`` later.

    Time is cut into spans as long as the gap.  Events of one span always share
    a session, so sessions follow from the first and last event of each span.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("event_ts")
    own = events.filter(F.col("user_id").isNotNull()).withColumn("_span", micros - F.pmod(micros, F.lit(gap)))
    spans = own.groupBy("user_id", "_span").agg(F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    by_user = Window.partitionBy("user_id").orderBy("_span")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_user))
    spans = spans.withColumn("_opens", F.when(pause.isNull() | (pause > gap), F.col("_first"))).select(
        "user_id", "_span", F.last("_opens", ignorenulls=True).over(by_user).alias("session_start")
    )
    return own.join(spans, ["user_id", "_span"]).groupBy("user_id", "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("content_id").alias("items"),
        sum_seconds().alias("engagement_seconds"),
    )


def watch_next(events: DataFrame, k: int = 5) -> DataFrame:
    """Per item, the ``k`` items that users turn to next most often, with their share of all moves."""
    own = events.filter(F.col("user_id").isNotNull() & F.col("content_id").isNotNull()).select(
        "user_id", "content_id", "event_ts", "id"
    )
    moves = with_next(own, "user_id", ["event_ts", "id"], F.col("content_id"), "_next", T.utc_date("event_ts"))
    pairs = (
        moves.select("content_id", F.col("_next.v").alias("next_content_id"))
        .filter(F.col("next_content_id") != F.col("content_id"))
        .groupBy("content_id", "next_content_id")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    totals = pairs.groupBy("content_id").agg(F.sum("transitions").alias("_all"))
    top = top_k_per_group(pairs, ["content_id"], k, [F.col("transitions").desc(), F.col("next_content_id").asc()])
    return top.join(totals, "content_id").select(
        "content_id", F.col("rank").cast("int").alias("rank"), "next_content_id", "transitions",
        (F.col("transitions") / F.col("_all").cast("double")).alias("share"),
    )
