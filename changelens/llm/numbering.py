"""Row numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality of ``keys``, an equi-join condition."""
    return reduce(lambda a, b: a & b, (left[k].eqNullSafe(right[k]) for k in keys))


def number_rows(df: DataFrame, group: list[str], cells: dict[str, Column], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the rows of each ``group``, without gaps.

    ``cells`` (name -> expression) cut every group into ordered cells; rows are
    numbered inside a cell and shifted by the number of rows in the group's
    earlier cells.  So a task never holds more than one cell, however large the
    group, and rows come in the order of the cells, then of ``order``.  The
    last cell expression should be a hash that spreads equal keys.  Null keys
    form a group of their own.
    """
    keys = [*group, *cells]
    df = df.withColumns(cells)
    earlier = Window.partitionBy(*group).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.coalesce(F.sum("_n").over(
            earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    match = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys))
    return (
        df.withColumn("_inside", inside)
        .join(starts, match)
        .withColumn(name, F.col("_inside") + F.col("_start"))
        .drop("_inside", "_start", *cells, *[f"_s_{k}" for k in keys])
    )
