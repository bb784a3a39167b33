"""Exact nearest-rank percentiles per group, built from aggregates only.

``percentile_disc`` keeps every value of a group in one aggregation buffer,
which a busy group at scale cannot afford.  Here the values are first counted
per fixed-width bucket (a partial aggregate, so no group gathers in one task);
a running sum over each group's bucket counts -- a table bounded by the value
range, not by the data -- locates the bucket holding each requested rank.
Only rows of those few buckets are then counted per distinct value to read
the exact value at the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Percentile shares are applied in units of 1/SCALE so ranks are exact integers.
_SCALE = 1_000_000


def nearest_rank_percentiles(df: DataFrame, group: str, value: str,
                             percentiles: dict[str, float], bucket_width: float = 1.0) -> DataFrame:
    """Per ``group``: for each named share ``p``, the smallest ``value`` with at
    least ``p`` of the group's values at or below it.  NULL values are ignored.
    """
    vals = df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("long"))

    buckets = vals.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_b")
    buckets = buckets.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = buckets.withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))

    # One pass over the bucket table finds, per requested share, the bucket
    # holding its rank and the rank within that bucket.
    wanted = F.array(*[
        F.struct(
            F.lit(name).alias("name"),
            F.greatest(F.lit(1).cast("long"),
                       F.expr(f"(_total * {int(round(p * _SCALE))} + {_SCALE - 1}) div {_SCALE}")).alias("rank"),
        )
        for name, p in percentiles.items()
    ])
    targets = (
        buckets.select(group, "_b", "_n", "_cum", F.explode(wanted).alias("_t"))
        .filter((F.col("_cum") >= F.col("_t.rank")) & (F.col("_cum") - F.col("_n") < F.col("_t.rank")))
        .select(group, "_b", F.col("_t.name").alias("_name"),
                (F.col("_t.rank") - (F.col("_cum") - F.col("_n"))).alias("_r"))
    )

    in_targets = vals.join(targets.select(group, "_b").distinct(), [group, "_b"], "left_semi")
    counts = in_targets.groupBy(group, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(group, "_b").orderBy("_v")
    counts = counts.withColumn("_vcum", F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (
        counts.join(targets, [group, "_b"])
        .filter((F.col("_vcum") >= F.col("_r")) & (F.col("_vcum") - F.col("_c") < F.col("_r")))
        .groupBy(group)
        .pivot("_name", list(percentiles))
        .agg(F.first("_v"))
    )
    return picked
