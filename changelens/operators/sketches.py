"""Keys that hold a large share of all rows.

Counts are combined in each task before they are shuffled, so a key with most
of the rows costs one row per task.  The counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, report_share: float = 0.01) -> DataFrame:
    """Keys with at least ``report_share`` of the rows whose key is not NULL, and their number of rows."""
    known = df.agg(F.count(key)).scalar()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("estimated_events"))
    return counts.filter(F.col("estimated_events") >= F.lit(report_share) * known)
