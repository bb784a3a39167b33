"""The corpus operators with their production settings, over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import alignment, cleaning, extraction, fingerprints, jaccard, language, mixing, packing, phrases, pieces, pseudonyms, sharding, topk, warc
from changelens.sources.tables import read_table


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after archiving: payload size and digest, and whether it revisits another."""
    return warc.page_records(spark, read_table(spark, data_dir, "pages"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85% of their 4-word n-grams, as components."""
    return jaccard.link_documents(spark, read_table(spark, data_dir, "documents"), width=4, share=(85, 100))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data in its text replaced by pseudonyms."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonyms.pseudonymise(docs.select("doc_id", "text"), cleaning.pseudonym_key(spark))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack(spark, read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with 40 shards."""
    return sharding.text_shards(read_table(spark, data_dir, "documents"), 40)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    return topk.top_k(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how like they are."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.page_texts(read_table(spark, data_dir, "pages"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment.aligned_texts(spark, read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return phrases.collocations(spark, read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids and what they decode to, as digests."""
    made = pieces.round_trip(read_table(spark, data_dir, "documents"))
    ids = F.sha2(F.array_join("ids", ","), 256)
    return made.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
