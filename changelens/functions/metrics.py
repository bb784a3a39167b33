"""Engagement metrics in the two profiles.

``stream`` profile: seconds as a double, completion in percent rounded half
up, NULL whenever an input is missing.  ``warehouse`` profile: whole seconds,
a ratio rounded half to even, and pipeline lag in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def engagement_seconds(duration_ms) -> Column:
    """Stream profile: ``duration_ms / 1000.0`` as a double; NULL stays NULL."""
    return _c(duration_ms).cast("double") / F.lit(1000.0)


def engagement_pct(seconds, length_seconds) -> Column:
    """Stream profile: ``seconds / length * 100`` to two places, half up.

    Spark's ``round`` on a double rounds the shortest decimal text half up.
    NULL unless ``length > 0`` and seconds are known; not capped at 100.
    """
    s, n = _c(seconds), _c(length_seconds)
    return F.when((n > 0) & s.isNotNull(), F.round(s / n.cast("double") * F.lit(100.0), 2))


def whole_seconds(duration_ms) -> Column:
    """Warehouse profile: ``duration_ms / 1000`` truncated toward zero."""
    d = _c(duration_ms).cast("long")
    return F.when(d >= 0, F.floor(d / 1000)).otherwise(-F.floor(-d / 1000)).cast("long")


def engagement_ratio(duration_ms, length_seconds, matched) -> Column:
    """Warehouse profile: ``duration_ms / 1000.0 / length`` to two places, half to even.

    Rounding uses ``rint`` on the scaled double.  A matched zero length gives
    +Infinity, -Infinity or NaN by the sign of the duration; unmatched rows
    give NULL.  Stored as float.
    """
    d = _c(duration_ms).cast("double")
    n = _c(length_seconds).cast("double")
    ratio = F.rint(d / F.lit(1000.0) / n * F.lit(100.0)) / F.lit(100.0)
    zero_len = (
        F.when(d > 0, F.lit(float("inf")))
        .when(d < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(~_c(matched), F.lit(None)).when(n == 0, zero_len).otherwise(ratio).cast("float")


def ingest_time(ts_ms) -> Column:
    """Capture time cut to whole seconds (epoch 0 when absent)."""
    ms = F.coalesce(_c(ts_ms), F.lit(0).cast("long"))
    return F.timestamp_seconds(F.floor(ms / 1000).cast("long"))


def pipeline_lag(ingest_ts, now) -> Column:
    """Whole seconds from ingest to ``now``, truncated toward zero."""
    diff = F.unix_micros(_c(now)) - F.unix_micros(_c(ingest_ts))
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast("long")


def exact_sum(col, scale: int = 6) -> Column:
    """Sum of a double column through decimals, NULL counted as 0.

    Each value is rounded to ``scale`` places (exact for millisecond-based
    seconds) and summed as a decimal, so the total does not depend on how rows
    are split over tasks or micro-batches.
    """
    value = F.coalesce(_c(col), F.lit(0.0))
    d = value.try_cast(f"decimal(30,{scale})")
    # Values too large for the decimal are added as they are.
    return F.coalesce(F.sum(d).cast("double"), F.lit(0.0)) + F.sum(F.when(d.isNull(), value).otherwise(0.0))
