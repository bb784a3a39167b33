"""A keyed table maintained by micro-batches without rewriting it.

Each batch writes only its own rows to ``<path>/batch_id=<n>`` with
overwrite, so a retried or replayed batch replaces itself and changes
nothing.  Readers take, per key, the row with the highest ordering value
(by default the batch id, then a per-batch sequence), a partial aggregate.
:func:`compact` writes one row per key to a new location; readers can switch
to it and old batch folders can then be retired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether any batch has been written under ``path`` (checked on the cluster file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly under ``path``; none if it doesn't exist."""
    if not exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def newest_written(spark: SparkSession, path: str) -> int | None:
    """The newest batch whose rows are all there; None before the first one.

    Whoever looks at the table of a running job may find a batch half written.
    """
    batches = (int(n.removeprefix("batch_id=")) for n in folders(spark, path) if n.startswith("batch_id="))
    return next((n for n in sorted(batches, reverse=True) if exists(spark, f"{path}/batch_id={n}/_SUCCESS")), None)


def write_batch(df: DataFrame, path: str, batch_id: int, sort_by: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{path}/batch_id={batch_id}")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all batches, with the ``batch_id`` column."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def read_latest(spark: SparkSession, path: str, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key, the row with the highest ``order`` (default: ``batch_id`` then ``seq``)."""
    rows = read_all(spark, path)
    order = order or ["batch_id", *(["seq"] if "seq" in rows.columns else [])]
    others = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return latest.select(*key, "_r.*")


def compact(spark: SparkSession, path: str, dest: str, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Write one row per key to ``dest`` and return it read back."""
    read_latest(spark, path, key, order).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
