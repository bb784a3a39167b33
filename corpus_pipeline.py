"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that the next
one gets; they are written as Parquet in between, so a lost executor never costs
more than the stage at hand.  The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelens.llm import cleaning
from changelens.session import run_dir
from changelens.sources.tables import read_table

STAGES = [
    ("language", cleaning.known_language),
    ("near duplicates", cleaning.one_of_each),
    ("personal data", cleaning.pseudonymised),
    ("source mix", cleaning.mixed_sources),
    ("packing", cleaning.packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` on."""
    folder = run_dir(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
