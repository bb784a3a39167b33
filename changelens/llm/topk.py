"""Exact top-k search by inner product with a three-phase uniform threshold.

The dimensions are cut into segments, each of which ranks the candidates by its
own part of the score.  (1) Every block of vectors names the best few of each
segment; their whole scores give, per query, a cutoff that the k-th best can't
be below.  (2) The cutoff is sent to all blocks.  Parts that add up to it can't
all be below its share, so only candidates with one part of at least
``cutoff / segments`` can matter.  (3) Those are scored exactly (Cao and Wang,
"Efficient Top-K Query Calculation in Distributed Networks", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.session import run_dir

SEGMENTS = 4
#: Vectors in a block of candidates, and in a block of queries.
BLOCK, QUERIES = 4096, 512
BLOCKS = "block long, dims int, ids binary, parts binary"


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if one is null or not finite."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _blocks(rows: DataFrame, size: int, first: str) -> DataFrame:
    """Rows of (id, vector) gathered into blocks of at most ``size`` with equally long vectors."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, some in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(some), size):
                    part = some.iloc[at : at + size]
                    data = np.array(part["vector"].tolist(), np.int64).reshape(len(part), dims)
                    ids = part["id"].to_numpy(np.int64)
                    yield pd.DataFrame({"block": [int(ids[0])], "dims": [dims], "ids": [ids.tobytes()], "parts": [data.tobytes()]})

    named = rows.mapInPandas(gather, BLOCKS)
    return named.select(*[F.col(c).alias(first + c) for c in named.columns])


def _scores(q: np.ndarray, v: np.ndarray) -> list[np.ndarray]:
    """The parts of all inner products, one matrix per segment, exact."""
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(1, q.shape[1])
    kind = np.float64 if bound < 2**53 else np.int64  # floats are exact that far, and faster
    q, v = q.astype(kind), v.astype(kind)
    cuts = np.linspace(0, q.shape[1], min(SEGMENTS, max(1, q.shape[1])) + 1).astype(int)
    return [(q[:, a:b] @ v[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])]


def _matrices(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    dims = int(row.q_dims)
    ids, others = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.v_ids, np.int64)
    parts = _scores(np.frombuffer(row.q_parts, np.int64).reshape(len(ids), dims), np.frombuffer(row.v_parts, np.int64).reshape(len(others), dims))
    return ids, others, ids[:, None] != others[None, :], parts


def top_k(spark: SparkSession, vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` best other rows for each row that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the
    vectors' components times ``scale``, rounded down.  Equal scores rank by the
    smaller id; a query with fewer candidates gets all of them.  Rows whose id
    or vector is null, or whose vector holds a null or non-finite component,
    take no part; vectors of different length aren't compared; of rows that
    repeat an id, each is a candidate, but only one of
    them, that with the smallest vector, is a query.  Queries and candidates meet in blocks,
    dealt out over a grid, so no task holds more than two blocks at a time.
    """
    path = run_dir(spark, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("vector"), queries.alias("asks")).where("id is not null and vector is not null")
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asking.count()
    lanes = max(1, -(-asked // QUERIES))
    _blocks(asking.repartition(lanes, F.xxhash64("id")), QUERIES, "q_").write.parquet(f"{path}/queries")
    _blocks(rows, BLOCK, "v_").write.parquet(f"{path}/blocks")
    q = spark.read.parquet(f"{path}/queries")
    v = spark.read.parquet(f"{path}/blocks")

    salts = max(1, v.count() // 16)
    lane = F.pmod(F.xxhash64("q_block"), F.lit(lanes))
    salt = F.pmod(F.xxhash64("v_block", "v_ids"), F.lit(salts))
    v = v.withColumn("salt", salt).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))

    def met(q: DataFrame) -> DataFrame:
        q = q.withColumn("lane", lane).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        return q.join(v, [q["lane"] == v["lane"], q["salt"] == v["salt"], q["q_dims"] == v["v_dims"]]).drop("lane", "salt")

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, others, allowed, parts = _matrices(row)
                whole = sum(parts)
                keep = np.zeros_like(allowed)
                for part in parts:
                    best = np.argpartition(np.where(allowed, -part, np.iinfo(np.int64).max), min(k, len(others)) - 1, axis=1)[:, :k]
                    np.put_along_axis(keep, best, True, 1)
                at, to = np.nonzero(keep & allowed)
                scores = pd.DataFrame({"q_block": row.q_block, "query_id": ids[at], "score": whole[at, to]})
                yield scores.sort_values("score", ascending=False).groupby("query_id").head(k)

    by_query = Window.partitionBy("query_id").orderBy(F.col("score").desc())
    cutoffs = (
        met(q)
        .mapInPandas(seen, "q_block long, query_id long, score long")
        .withColumn("place", F.row_number().over(by_query))
        .where(F.col("place") == k)
        .groupBy("q_block")
        .agg(F.map_from_entries(F.collect_set(F.struct("query_id", "score"))).alias("cutoffs"))
    )

    def enough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, others, allowed, parts = _matrices(row)
                known = dict(row.cutoffs or {})
                cutoff = np.array([known.get(int(i), np.iinfo(np.int64).min) for i in ids], np.int64)[:, None]
                share = cutoff // len(parts)
                at, to = np.nonzero(np.logical_or.reduce([part >= share for part in parts]) & allowed)
                scores = sum(part[at, to] for part in parts)
                found = pd.DataFrame({"query_id": ids[at], "vec_id": others[to], "score": scores})[scores >= cutoff[at, 0]]
                yield found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    final = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        met(q.join(cutoffs, "q_block", "left"))
        .mapInPandas(enough, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
