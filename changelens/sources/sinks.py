"""Appending validated rows to a relational table.

With a JDBC URL the rows go through ``DataFrameWriter.jdbc`` in append mode,
one connection per task, and are read in ranges of the key, each by a task with its
own connection; without a URL they are appended to a Parquet table
at ``path``.  Either way, rows whose key is already in the target are left
out first, so rerunning a load adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def key_ranges(key: str, first: int, last: int, parts: int) -> list[str]:
    """Conditions that split the keys from ``first`` to ``last`` into up to ``parts`` ranges of one width."""
    width = -(-(last - first + 1) // parts)
    return [f"{key} BETWEEN {low} AND {min(low + width - 1, last)}" for low in range(first, last + 1, width)]


@dataclass
class TableTarget:
    """Where :func:`append_new_rows` writes: a JDBC table, or a Parquet folder."""

    path: str | None = None
    jdbc_url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, key: str) -> DataFrame | None:
        """The table's rows; from a database in ranges of ``key``, its whole-numbered primary key."""
        if self.jdbc_url:
            ends = f"(SELECT MIN({key}) AS first_key, MAX({key}) AS last_key FROM {self.table}) AS ends"
            first, last = spark.read.jdbc(self.jdbc_url, ends, properties=self.properties).first()
            ranges = None if first is None else key_ranges(key, int(first), int(last), self.connections)
            return spark.read.jdbc(self.jdbc_url, self.table, predicates=ranges, properties=self.properties)
        from ..streaming.keyed_table import exists

        if not exists(spark, self.path):
            return None
        return spark.read.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        if self.jdbc_url:
            df.write.jdbc(self.jdbc_url, self.table, mode="append", properties=self.properties)
        else:
            df.write.mode("append").parquet(self.path)


def append_new_rows(spark: SparkSession, rows: DataFrame, target: TableTarget, key: str) -> None:
    """Append the rows whose ``key`` the target does not hold yet."""
    existing = target.read(spark, key)
    new = rows if existing is None else rows.join(existing.select(key), key, "left_anti")
    target.append(new)
