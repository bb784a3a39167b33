"""Alignment of the tokens that two tokenizers make of the same text.

Tokens of both that overlap, over any steps, form a group; a group ends where
tokens of both end at the same byte.  Every token points to the token furthest to
the right that it overlaps, and successor doubling (each token takes over what its
successor points to) leads all tokens of a group to its last one within a few turns.

A link is a pair of overlapping tokens, one of each kind.  How often two ids are
linked in all texts tells which tokens stand for each other.  The most frequent pairs,
a bounded number that makes up most links, are looked up where the texts are; only
rarer ones are joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import pieces, tokens
from changelens.llm.slices import slices
from changelens.session import run_dir

ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
#: The most id pairs whose counts are sent to all tasks.
FREQUENT = 1 << 20


def successors(nexts: np.ndarray) -> np.ndarray:
    """Where the chain of successors of each element ends; an end points to itself."""
    while not np.array_equal(further := nexts[nexts], nexts):
        nexts = further
    return nexts


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, tokenizer_file: str, model_file: str):
        self._a, self._b = tokens.encoder(tokenizer_file, plain=True), pieces.encoder(model_file)
        # The byte-level vocabulary writes visible bytes as themselves, the others as code points from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}
        spelled = lambda token: bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        a = [spelled(self._a.tokenizer.id_to_token(i) or "") for i in range(self._a.tokenizer.get_vocab_size())]
        library = self._b.library
        piece = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace(pieces.BLANK, " ").encode()
        b = [piece(i) for i in range(self._b.size)]
        self._lengths = np.array([*map(len, a)]), np.array([*map(len, b)])
        # An id with what may follow it: another of its side, the other side, or the next group.
        most = max(len(a), len(b))
        self._written = np.array([[f"{i}{mark}" for i in range(most)] for mark in ",|;"], dtype=object)

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """Per text: token numbers, groups as text, and each linked id pair with its number of links."""
        # Blanks written as such in a text come back as spaces from the pieces.
        usable = [t if t and pieces.BLANK not in t else None for t in texts]
        found = self._a([f" {t}" if t else "" for t in usable]), self._b(usable)
        a, b = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in found)
        n_a, n_b = (np.array([len(ids) // 4 for ids in side]) for side in found)
        # Both sides of a text have the same bytes, so all texts can lie in one row.
        a_ends, b_ends = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
        last_a, last_b = b_ends[to_b] == a_ends, a_ends[to_a] == b_ends
        ends = successors(np.concatenate([np.where(last_a, np.arange(len(a)), len(a) + to_b), to_a]))
        group = np.cumsum(last_a)[ends] - 1

        order = np.argsort(2 * group + np.repeat([0, 1], [len(a), len(b)]), kind="stable")
        mark = np.concatenate([last_a * 1, last_b * 2])
        written = self._written[mark[order], np.concatenate([a, b])[order]].tolist()
        bounds = np.append(0, np.cumsum(n_a + n_b)).tolist()
        groups = ["".join(written[x:y])[:-1] for x, y in zip(bounds, bounds[1:])]

        # Each token is linked with the one of the other side in which it ends; common ends count once.
        alone = np.flatnonzero(~last_b)
        pair = np.concatenate([a * self._b.size + b[to_b], a[to_a[alone]] * self._b.size + b[alone]])
        span = np.int64(len(self._lengths[0]) * self._b.size)
        doc = np.arange(len(texts))
        pair += np.concatenate([np.repeat(doc, n_a), np.repeat(doc, n_b)[alone]]) * span
        pair.sort()
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else pair
        times = np.diff(np.append(first, len(pair))).astype(np.int32)
        split = pa.array(np.searchsorted(pair[first], np.arange(len(texts) + 1) * span).astype(np.int32))
        n_groups = np.diff(np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(n_a))])
        lists = (pa.ListArray.from_arrays(split, x) for x in (pair[first] % span, times))
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), *lists]


@lru_cache(maxsize=1)
def aligner(tokenizer_file: str, model_file: str) -> Aligner:
    return Aligner(tokenizer_file, model_file)


def align(docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Per document ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``times``.

    Side a is the byte-level tokenizer's, given a space and the whole text; side b is
    the piece model's.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids in order.  A pair
    (a, b) of linked ids is a * (number of b ids) + b.  A text that is null or empty,
    or that the pieces don't give back, has no tokens.
    """
    files = tokenizer_file or tokens.default_file(), model_file or pieces.default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files)
        for some in slices(batches):
            yield pa.RecordBatch.from_arrays([some["doc_id"], *own(some["text"].to_pylist())], names=["doc_id", *names])

    names = [column.split()[0] for column in ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {ALIGNED}")


def link_counts(spark: SparkSession, aligned: DataFrame, ids: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with ``pairs`` and ``times``, which go.

    An id pair's count is its number of links in all rows.  ``count_sum`` adds up
    the counts of a row's links; ``n_best`` counts the links whose count is the
    highest of their b id, ties included.  ``ids`` is the number of b ids.
    Repeated rows count each; an empty table gives an empty result.
    """
    folder = run_dir(spark, "alignment")
    aligned.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    counts = texts.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy("x.pairs").agg(F.sum("x.times").alias("count"))
    counts.withColumnRenamed("pairs", "pair").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # One row per b id at most.
    highest = counts.groupBy((F.col("pair") % ids).alias("b")).agg(F.max("count").alias("highest"))
    judged = counts.join(F.broadcast(highest), F.col("pair") % ids == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))

    # The counts of at most FREQUENT pairs, all above a power of two: 64 rows tell which.
    sizes = {r["size"]: r["n"] for r in counts.groupBy(F.floor(F.log2("count")).cast("int").alias("size")).agg(F.count("*").alias("n")).collect()}
    least = next((s for s in range(64) if sum(n for size, n in sizes.items() if size >= s) <= FREQUENT), 64)
    known = judged.where(F.floor(F.log2("count")) >= least).toPandas().sort_values("pair")
    sent = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["count"].to_numpy(np.int64), known["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = sent.value
        for batch in batches:
            pairs, times = batch["pairs"], batch["times"]
            wanted, n = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            bounds = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
            at = np.minimum(np.searchsorted(pair, wanted), max(0, len(pair) - 1))
            here = pair[at] == wanted if len(pair) else np.zeros(len(wanted), bool)
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
            n_best, count_sum = (total(np.where(here, n * x[at], 0)) if len(pair) else total(n * 0) for x in (best, count))
            left = np.append(0, np.cumsum(~here))[bounds].astype(np.int32)
            rest = [pa.ListArray.from_arrays(left, x[~here]) for x in (wanted, n)]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(n_best), pa.array(count_sum), *rest], names=["row", "n_best", "count_sum", "pairs", "times"])

    # The written files stay as they are, so a row keeps its number when a task is repeated.
    row = F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    numbered = texts.withColumn("row", row)
    schema = "row string, n_best long, count_sum long, pairs array<long>, times array<long>"
    numbered.select("row", "pairs", "times").mapInArrow(look_up, schema).write.parquet(f"{folder}/known")
    part = spark.read.parquet(f"{folder}/known")
    rare = part.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))
    joined = rare.join(judged, "pair").select("row", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    sums = part.select("row", "n_best", "count_sum").union(joined).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return numbered.drop("pairs", "times").join(sums, "row").drop("row")


def aligned_texts(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Per document how the tokens of both tokenizers align, and how well by the counts of all texts.

    ``groups_sha256`` is the digest of the groups written out, '' for a text without tokens.
    """
    model_file = model_file or pieces.default_model()
    rows = align(docs, tokenizer_file, model_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    rows = rows.select("doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"), digest.alias("groups_sha256"), "pairs", "times")
    return link_counts(spark, rows, pieces.encoder(model_file).size)
