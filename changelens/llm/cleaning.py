"""The stages that turn raw documents into training sequences, each one operator."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import jaccard, language, mixing, packing, pseudonyms
from changelens.session import run_dir


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from the session's configuration.

    Where it is unset, each run draws its own, so nobody can undo the pseudonyms,
    and those of different runs don't match.
    """
    return spark.conf.get("spark.changelens.pseudonymKey", None) or secrets.token_hex(32)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no language: null, empty, or without any letter."""
    return language.with_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by 80% common 5-word n-grams.

    Rows that repeat an id and its text are kept once.  If rows with one id have
    different texts, they go only if all are linked with smaller ids.  Rows
    without an id stay.
    """
    folder = run_dir(spark, "duplicates")
    linked = jaccard.link_documents(spark, docs).where("doc_id is not null")
    by_id = linked.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
    by_id.where("not stays or rows > 1").write.parquet(f"{folder}/ids")
    spark.read.parquet(f"{folder}/ids").where("not stays").select("doc_id").write.parquet(f"{folder}/gone")
    spark.read.parquet(f"{folder}/ids").where("stays").select("doc_id").write.parquet(f"{folder}/repeated")
    gone, repeated = (jaccard.few(spark, f"{folder}/{name}") for name in ("gone", "repeated"))
    kept = docs.join(gone, "doc_id", "left_anti")
    if spark.read.parquet(f"{folder}/repeated").isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def pseudonymised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the changed texts."""
    changed = pseudonyms.pseudonymise(docs, pseudonym_key(spark), count="_replaced")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_replaced") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return changed.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source gives its share of the words."""
    return mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 1024 tokens."""
    return packing.pack(spark, docs)
