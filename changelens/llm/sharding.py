"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of
shards alone, with no ring table to keep.  Going from n to n + 1 shards moves
about one row in n + 1, all of them into the new shard (Lamping and Veach,
"A Fast, Minimal Memory, Consistent Hash Algorithm", 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm.numbering import number_rows


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / step)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each row; rows with equal keys share one, null keys too."""

    @F.pandas_udf("int")
    def placed(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return placed(F.xxhash64(key))


def shard_rows(df: DataFrame, key: str, shards: int, spread: int = 256) -> DataFrame:
    """Add ``shard``, its ``slot`` (0, 1, ... without gaps within the shard) and ``grown_shard``.

    ``grown_shard`` is the shard if there were one more.  A key that repeats
    puts all its rows in one shard, under different slots; a null key counts as
    one key.  An empty table gives an empty result.  Columns of ``df`` named
    like the three new ones are replaced.  Slots are numbered in ``spread``
    cells per shard, so no task holds a whole shard.
    """
    df = df.drop("shard", "slot", "grown_shard")
    others = [c for c, kind in df.dtypes if not kind.startswith("map")]
    placed = df.withColumn("shard", shard_of(F.col(key), shards)).withColumn("grown_shard", shard_of(F.col(key), shards + 1))
    cell = {"_cell": F.pmod(F.xxhash64(F.lit("slot"), *others), F.lit(spread))}
    return number_rows(placed, ["shard"], cell, [key, *[c for c in others if c != key]], "slot")


def text_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard documents by ``doc_id``: their stored size, text checksum and place.

    A document's size is the UTF-8 length of its text (null: 0) plus 16 bytes
    of framing.  Only these few columns are shuffled, never the texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
