"""Mixing sources to target weights by systematic sampling.

Each source should give a certain share of the words.  A document of a source
is expected ``target / source size`` times in the mix.  With the source's
documents laid in a row, ordered by size, their expected copies are summed from
the left, one random offset is added, and a document is taken once for every
whole number that the running sum crosses at it.  So a source's taken words
differ from its target by about one document, and a rerun takes the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Per row of ``sizes`` (source, source_size): ``target``, the words it should give.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by them.  A target stops at ``most`` times the
    source's size; what is above goes to the others by weight, until none is
    above.  That is the level ``t`` at which ``sum(min(most * size, t * weight))``
    equals the total; it is found in one pass over the sources ordered by the
    level at which each is full.  There is one row per source, so the windows
    without a key stay as small as the list of sources.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights))).cast("int") + 1)
    everything = Window.partitionBy()
    full = F.col("source_size") * float(most)
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_full_at", full / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.col("_open"))
        .withColumn("_t", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"])
        .select("source", "source_size", F.least(full, F.coalesce(F.col("_t") * F.col("_weight"), full)).alias("target"))
    )


def mix_copies(docs: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs``, which has ``source`` and ``size``.

    ``copies`` is how often the mix takes the row, never over ``most``.  Rows of
    a source are numbered in cells of similar size, spread by a hash, so a
    source with most of the rows is split over many tasks.  A null source is a
    source; rows of size 0 (null) count nothing; a source without words has the
    target 0 and is not taken.  An empty table gives an empty result.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, list(weights), most).withColumnRenamed("source", "_source")
    cells = {"_class": F.floor(F.log2(F.col("size") + 1.0) * 8), "_part": F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(64))}
    rows = number_rows(docs, ["source"], cells, ["size", key], "_rank")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 30)) / float(1 << 30)
    crossed = F.floor(share * (F.col("_rank") + 1) + offset) - F.floor(share * F.col("_rank") + offset)
    return (
        rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.least(crossed, F.lit(most)).cast("int"))
        .drop("_rank", "_source")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_copies(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    # Together in one column, the documents' own names can't clash with those used here.
    id_ = F.col("doc_id") if "doc_id" in docs.columns else F.xxhash64("text")
    sized = docs.select(F.struct(*docs.columns).alias("own"), id_.alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    taken = mix_copies(sized).where("copies > 0")
    return taken.select("own", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("own.*")
