"""Rankings: overall, recent, per day over a trailing window and per sliding window.

Per-group top-k uses ``row_number`` over a partitioned window filtered to
``rank <= k``; Spark plans this as a window group limit that keeps only the
top k rows per group in each task before the shuffle, so a group's rows never
gather in one task.  A global top-k uses ``orderBy().limit(k)``, a partial
take-ordered per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metrics as M
from ..functions import time as T


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` from 1 (ties broken by ``order``)."""
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def all_time(events: DataFrame, k: int = 10) -> DataFrame:
    total = events.agg(F.count(F.lit(1))).scalar()
    per = (
        events.filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = top_k(per, k, [F.col("events").desc(), F.col("content_id").asc()])
    return top.select("rank", "content_id", "events", (F.col("events") / total.cast("double")).alias("share"))


def latest_per_event(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per non-NULL event ``id`` (the last by ``order``); NULL-id rows all stay."""
    cols = [c for c in rows.columns if c != "id"]
    keyed = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("r")
    ).select("id", "r.*")
    return keyed.unionByName(rows.filter(F.col("id").isNull()))


def recent_events(records: DataFrame, as_of: dt.datetime, span_seconds: int = 600) -> DataFrame:
    """Events in ``(as_of - span, as_of]``, each id once by its latest message.

    ``records`` need the message ``timestamp`` but no content, so only the few rows
    that this returns have to be enriched.
    """
    one = latest_per_event(records, ["timestamp", "partition", "offset"])
    at_micros = int(as_of.timestamp() * 1_000_000)
    t = F.unix_micros(T.parse_iso_utc("event_ts"))
    return one.filter((t > F.lit(at_micros - span_seconds * 1_000_000)) & (t <= F.lit(at_micros)))


def most_engaged(enriched: DataFrame, by: str = "content_key", k: int = 10) -> DataFrame:
    """Top groups by engaged seconds."""
    g = enriched.groupBy(F.col(by).alias("group_value")).agg(
        F.count(F.lit(1)).alias("events"),
        M.exact_sum("engagement_seconds").alias("engagement_seconds"),
    )
    top = top_k(
        g, k,
        [F.col("engagement_seconds").desc(), F.col("events").desc(), F.col("group_value").asc_nulls_last()],
    )
    return top.select("rank", "group_value", "events", "engagement_seconds")


def trending_daily(events: DataFrame, days: int = 7, k: int = 5) -> DataFrame:
    """Per event date D: items ranked by events dated in ``[D - days + 1, D]``."""
    daily = (
        events.filter(F.col("content_id").isNotNull())
        .groupBy("content_id", T.utc_date("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each daily count contributes to the `days` windows that contain its day.
    spread = daily.select(
        "content_id", "n",
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("event_date"),
    )
    dates = events.select(T.utc_date("event_ts").alias("event_date")).distinct()
    windowed = spread.join(dates, "event_date", "left_semi").groupBy("event_date", "content_id").agg(
        F.sum("n").alias("events")
    )
    top = top_k_per_group(windowed, ["event_date"], k, [F.col("events").desc(), F.col("content_id").asc()])
    return top.select("event_date", F.col("rank").cast("int").alias("rank"), "content_id", "events")


def timed_events(enriched: DataFrame, group: str) -> DataFrame:
    """Rows with a readable event time ``at``; ``o`` orders them by arrival (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset").alias("o")
    return enriched.select("id", order, group, "engagement_seconds", T.parse_iso_utc("event_ts").alias("at")).filter(F.col("at").isNotNull())


def windowed_contributions(events: DataFrame, span: str, slide: str, lateness_seconds: int,
                           group: str) -> DataFrame:
    """:func:`timed_events` placed in their event-time windows, keeping only those on time.

    A row counts in a window when its arrival ``timestamp`` is at most the
    window end plus the lateness.  Copies of one event id within a window
    are reduced to the earliest by ``o``; NULL-id rows all count.  Only ids with
    copies are compared window by window; a row lies in many windows, and most ids
    come once.  Columns: window_start, window_end, id, o, group, engagement_seconds.
    """
    win = F.window("at", span, slide) if slide != span else F.window("at", span)

    def placed(rows: DataFrame) -> DataFrame:
        w = rows.withColumn("w", win).filter(
            F.unix_micros(F.col("o.timestamp"))
            <= F.unix_micros(F.col("w.end")) + F.lit(lateness_seconds * 1_000_000)
        )
        return w.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "id", "o", group, "engagement_seconds",
        )

    known = events.filter(F.col("id").isNotNull()).withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("id")))
    earliest = (
        placed(known.filter("copies > 1"))
        .groupBy("window_start", "window_end", "id")
        .agg(F.min_by(F.struct("o", group, "engagement_seconds"), F.col("o")).alias("r"))
        .select("window_start", "window_end", "id", "r.*")
    )
    return placed(known.filter("copies = 1")).unionByName(earliest).unionByName(placed(events.filter(F.col("id").isNull())))


def window_totals(contrib: DataFrame, group: str) -> DataFrame:
    return contrib.groupBy("window_start", "window_end", group).agg(
        F.count(F.lit(1)).alias("events"),
        M.exact_sum("engagement_seconds").alias("engagement_seconds"),
    )


def top_per_window(totals: DataFrame, k: int, group: str = "content_key") -> DataFrame:
    top = top_k_per_group(
        totals, ["window_start"], k,
        [F.col("engagement_seconds").desc(), F.col("events").desc(), F.col(group).asc()],
    )
    return top.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), group,
                      "events", "engagement_seconds")
