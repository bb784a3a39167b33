"""Engagement analytics jobs over the engagement extract and the content extracts.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import engagement as E
from ..operators import journeys, ranking, recommend, sketches
from ..sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engagement_source")


def _content(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "content_snapshots")


def engagement_by_content_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content item: events, users, finishes, engaged seconds and mean completion percent."""
    return E.by_content_item(_events(spark, data_dir), _content(spark, data_dir)).select(
        "content_id", "content_type", "events", "users", "finishes", "engagement_seconds", "avg_pct"
    )


def completion_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays that end in a finish, per content type."""
    return E.completion_by_type(_events(spark, data_dir), _content(spark, data_dir))


def daily_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users and engaged seconds per day, content type and device."""
    return E.daily_rollup(_events(spark, data_dir), _content(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users, events and finishing users per day."""
    return E.daily_active_users(_events(spark, data_dir))


def distinct_users_per_content_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per content item."""
    return E.distinct_users_approx(_events(spark, data_dir))


def time_to_first_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from each item's publication to its first engagement event."""
    return E.time_to_first(_events(spark, data_dir), _content(spark, data_dir))


def content_age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement by the content's age (in days) when the event happened."""
    return E.age_cohorts(_events(spark, data_dir), _content(spark, data_dir))


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, items, engaged seconds, first and last activity, devices."""
    return E.user_summary(_events(spark, data_dir))


def engagement_seconds_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and p90 of engaged seconds per content type."""
    return E.seconds_quantiles_approx(_events(spark, data_dir), _content(spark, data_dir))


def heavy_hitter_content_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content items drawing at least 1% of events, with their number of events."""
    return sketches.heavy_hitters(_events(spark, data_dir), "content_id")


def top_content_all_time(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top items by events over all history, with their share of all events."""
    return ranking.all_time(_events(spark, data_dir), k)


def trending_content_daily(spark: SparkSession, data_dir: str, days: int = 7, k: int = 5) -> DataFrame:
    """Per day, items ranked by events over the trailing ``days`` days."""
    return ranking.trending_daily(_events(spark, data_dir), days, k)


def content_engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per content item, the users that played, then paused, then finished it."""
    return journeys.funnel(_events(spark, data_dir))


def user_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users first seen in a week that come back in each later week."""
    return journeys.weekly_retention(_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's engagement split into sessions at pauses longer than ``gap_seconds``."""
    return journeys.sessions(_events(spark, data_dir), gap_seconds)


def watch_next_content(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each content item, the items users turn to next."""
    return journeys.watch_next(_events(spark, data_dir), k)


def recommend_content(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 5, 25, tzinfo=dt.timezone.utc), k: int = 10) -> DataFrame:
    """For each user active before ``cutoff``, the ``k`` new items most likely to interest them."""
    return recommend.recommend(_events(spark, data_dir), cutoff, k)
