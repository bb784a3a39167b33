"""What the warehouse path and the stream path deliver for the same event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["content_type", "event_type", "engagement_seconds"]


def _whole(seconds: str) -> Column:
    """Seconds cut toward zero; doubles from 2^53 on are whole already."""
    s = F.coalesce(seconds, F.lit(0.0))
    return F.when(F.abs(s) < F.lit(float(1 << 53)), s.cast("long").cast("double")).otherwise(s)


def _compared() -> Column:
    text = [F.coalesce(c, F.lit("")).alias(c) for c in FIELDS[:2]]
    return F.struct(*text, _whole("engagement_seconds").alias("engagement_seconds"))


def compare_paths(docs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Event ids that only one path has, or whose values differ between the paths.

    ``docs`` are serving documents, one per event; of the ``enriched`` rows, an id's
    last by (partition, offset) counts.  NULL text is '', NULL seconds are 0 and seconds
    are whole, so another notation of the same value is no difference.  Rows
    without an id are left out.  ``diff_columns`` is empty where one path lacks the event.
    """
    warehouse = docs.select(F.regexp_extract("doc_key", r":(-?\d+)$", 1).try_cast("long").alias("id"), _compared().alias("w")).filter("id IS NOT NULL")
    last = F.max_by(_compared(), F.struct("partition", "offset"))
    stream = enriched.filter("id IS NOT NULL").groupBy("id").agg(last.alias("s"))
    both = warehouse.join(stream, "id", "full")
    differs = F.filter(F.array(*[F.when(F.col(f"w.{c}") != F.col(f"s.{c}"), F.lit(c)) for c in FIELDS]), lambda c: c.isNotNull())
    status = F.when(F.col("s").isNull(), "only_warehouse").when(F.col("w").isNull(), "only_stream").when(F.size(differs) > 0, "different")
    value = lambda path, column: F.col(f"{path[0]}.{column}").alias(f"{path}_{column.removeprefix('engagement_')}")
    return both.select(
        "id", status.alias("status"), differs.alias("diff_columns"),
        value("warehouse", "content_type"), value("stream", "content_type"),
        value("warehouse", "engagement_seconds"), value("stream", "engagement_seconds"),
    ).filter("status IS NOT NULL")
