"""A keyed table for long-running jobs, of which each micro-batch reads only a small part.

Rows lie in folders by a hash of their key, so whoever asks for some keys opens only
the buckets of these.  Each batch writes its own rows; a retried batch replaces itself.
Every few batches the table is also written in short form, with what is still needed
of each key.  Readers start from the newest short form and add the batches after it, so
what they read follows the number of keys, not the length of the history.

With ``time`` the table holds versions that are asked for as of some time.  Its short
form then keeps each key's last version up to a horizon and all later ones.  Questions
about earlier times, as of a partition that lags, go to an older short form or to the
whole history, so they get the same answer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import keyed_table


@dataclass(frozen=True)
class BucketedTable:
    """``schema`` names the columns as DDL; of a key's rows, the last by ``order`` is the current one.

    ``buckets`` must stay as it is once the table has rows.  ``every`` so many batches
    the short form is written.
    """

    path: str
    schema: str
    key: str
    order: tuple[str, ...] = ("batch_id",)
    time: str | None = None
    buckets: int = 32
    every: int = 10

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch, in place of those of an earlier attempt."""
        self._write(rows, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, upto: int | None = None, keys: DataFrame | None = None,
             since: int | None = None) -> DataFrame:
        """Rows of the batches up to ``upto`` (default: all), with their ``batch_id``.

        They hold the current row of each key, and maybe older ones.  ``keys`` is a table
        whose column ``key`` names the keys wanted (default: all).  From a table of
        versions, they answer all questions about ``since`` (microseconds) and later.
        """
        last = self._newest(spark) if upto is None else upto
        start = self._short_form(spark, last, since)
        folders = [f"{self.path}/batch_id={n}" for n in range(start + 1, last + 1)]
        rows = self._load(spark, self.path, [f for f in folders if keyed_table.exists(spark, f)])
        if start >= 0:
            rows = rows.unionByName(self._load(spark, self._short, [f"{self._short}/batch_id={start}"]))
        if keys is not None:
            named = keys.select(self.key).distinct()
            # At most as many numbers as there are buckets.
            asked = [r[0] for r in named.select(self._bucket()).distinct().collect()]
            rows = rows.filter(F.col("bucket").isin(asked)).join(named, self.key, "left_semi")
        return rows.drop("bucket")

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that batch ``batch_id`` wrote."""
        return self._load(spark, self.path, [f"{self.path}/batch_id={batch_id}"]).drop("bucket", "batch_id")

    def current(self, spark: SparkSession, upto: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The current row of each key."""
        return self._last(self.read(spark, upto, keys))

    def shorten(self, spark: SparkSession, batch_id: int, horizon: int | None = None,
                needed: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """After batch ``batch_id``: write the short form if it is due.

        A table of versions needs a ``horizon`` in microseconds.  Where a key may have
        several rows, ``needed`` says which of all rows are still needed.
        """
        if (batch_id + 1) % self.every or (self.time and horizon is None):
            return
        rows = self.read(spark, batch_id, since=horizon)
        if self.time:
            later = F.coalesce(F.unix_micros(self.time) > horizon, F.lit(False))
            short = self._last(rows.filter(~later)).unionByName(rows.filter(later))
        else:
            short = (needed or self._last)(rows)
        self._write(short.drop("batch_id"), f"{self._short}/batch_id={batch_id}")
        # Written last: a short form without its horizon is unfinished and not used.
        spark.createDataFrame([(horizon,)], "horizon long").write.mode("overwrite").parquet(self._horizon(batch_id))

    @property
    def _short(self) -> str:
        return f"{self.path}/short"

    def _horizon(self, batch_id: int) -> str:
        return f"{self.path}/horizons/batch_id={batch_id}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Few files for each bucket, but a bucket with very many rows is split.
        dealt = rows.select("*", self._bucket()).hint("rebalance", F.col("bucket"))
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(folder)

    def _load(self, spark: SparkSession, base: str, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch_id int, bucket int"
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*folders)

    def _last(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != self.key]
        last = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.struct(*self.order)).alias("_row"))
        return last.select(self.key, "_row.*")

    def _newest(self, spark: SparkSession) -> int:
        names = keyed_table.folders(spark, self.path)
        return max((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), default=-1)

    def _short_form(self, spark: SparkSession, upto: int, since: int | None) -> int:
        """The newest batch up to ``upto`` whose short form answers for ``since``, or -1."""
        batch_id = (upto + 1) // self.every * self.every - 1
        while batch_id >= 0:
            if keyed_table.exists(spark, f"{self._horizon(batch_id)}/_SUCCESS"):
                if not self.time or since is None:
                    return batch_id
                if spark.read.schema("horizon long").parquet(self._horizon(batch_id)).first()["horizon"] <= since:
                    return batch_id
            batch_id -= self.every
        return -1
