"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.session import run_dir


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The component ``root`` of every ``node`` of the edges (a, b); nodes without edges are not listed.

    Each round maps every node to the smallest of itself and its neighbours and
    draws the edges between what is left, so a star is gone after one round and
    a path of random ids shrinks by a constant factor.  Edges and maps are
    written to the shared folder; nothing is collected.  Minima are taken before
    the shuffle, so a node with very many edges is no burden.
    """
    folder = run_dir(spark, "components")
    tidy = lambda e: e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    tidy(edges).write.parquet(f"{folder}/edges0")
    rounds = 0
    while not (left := spark.read.parquet(f"{folder}/edges{rounds}")).isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("a").alias("to")).union(left.select("b", "a"))
        ends.groupBy("node").agg(F.min("to").alias("to")).write.parquet(f"{folder}/map{rounds}")
        to = spark.read.parquet(f"{folder}/map{rounds}")
        moved = left.join(to.toDF("a", "a2"), "a").join(to.toDF("b", "b2"), "b").select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        rounds += 1
        tidy(moved).write.parquet(f"{folder}/edges{rounds}")
    if not rounds:
        return spark.createDataFrame([], "node long, root long")
    roots = spark.read.parquet(f"{folder}/map{rounds - 1}").toDF("node", "root")
    for i in range(rounds - 2, -1, -1):
        step = spark.read.parquet(f"{folder}/map{i}")
        roots = step.join(roots.toDF("to", "root"), "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots
