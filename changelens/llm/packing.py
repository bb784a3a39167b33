"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the lengths matter for which pieces share a sequence, and there are no more
different lengths than tokens in a sequence.  So Spark counts the pieces of each
length, a bin completion search packs that short histogram, and Spark then deals
the pieces out by their rank among those of equal length.
"""

from __future__ import annotations

import logging
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import tokens
from changelens.llm.numbering import number_rows
from changelens.llm.slices import slices
from changelens.session import run_dir

log = logging.getLogger(__name__)

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Each document's tokens and the ``end`` id, in pieces of at most ``capacity``.

    Longer documents are cut into full pieces, of which the first may be
    shorter.  A null text counts as empty and gives one piece of one token.
    """
    closing = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_file)
        for some in slices(batches):
            rows = []
            for doc, ids in zip(some["doc_id"].to_pylist(), encoder([t or "" for t in some["text"].to_pylist()])):
                ids += closing
                first = (len(ids) // 4 - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) // 4 + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)], schema=PIECES)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def _fillings(left: np.ndarray, gap: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``gap``, the fullest first.

    ``left`` counts the free pieces by length.  A filling dominates another
    whose pieces fit into its own; one piece that fills the gap dominates all.
    Otherwise one, two or three pieces are tried, each time with the longest
    last piece, and what is still open is filled by best fit.
    """
    fit = np.maximum.accumulate(np.where(left[: gap + 1] > 0, np.arange(gap + 1), 0))
    one = int(fit[gap])
    if one == gap or one == 0:
        return [(one,)] if one else [()]
    sizes = np.flatnonzero(left[: gap + 1])
    found = {(one,)}
    second = fit[gap - sizes]
    paired = (second > 0) & (second <= sizes) & ((second < sizes) | (left[sizes] > 1))
    full = sizes[paired] + second[paired]
    order = np.argsort(-full, kind="stable")[:8]
    found |= {(int(a), int(b)) for a, b in zip(sizes[paired][order], second[paired][order])}
    if not len(full) or full.max() < gap:
        a, b = np.meshgrid(sizes[-128:], sizes, indexing="ij")
        rest = gap - a - b
        c = np.where(rest > 0, fit[np.maximum(rest, 0)], 0)
        ok = (b <= a) & (c > 0) & (c <= b)
        for i in np.argsort(np.where(ok, rest - c, gap), axis=None, kind="stable")[:8]:
            if ok.flat[i]:
                found.add((int(a.flat[i]), int(b.flat[i]), int(c.flat[i])))
    out = set()
    for filling in found:
        used = Counter(filling)
        if any(n > left[size] for size, n in used.items()):
            continue
        open_ = gap - sum(filling)
        while open_ and (size := next((int(s) for s in sizes[np.searchsorted(sizes, open_, "right") - 1 :: -1] if s <= open_ and left[s] > used[int(s)]), 0)):
            used[size] += 1
            open_ -= size
        out.add(tuple(sorted(used.elements(), reverse=True)))
    return sorted(out, key=lambda f: (-sum(f), len(f), f))


def _holds(pieces: tuple[int, ...], others: tuple[int, ...]) -> bool:
    """Whether ``others`` fit into ``pieces``, each of them into one."""
    if not others:
        return True
    return any(others[0] <= p and _holds((*pieces[:i], p - others[0], *pieces[i + 1 :]), others[1:]) for i, p in enumerate(pieces))


def all_fillings(left: np.ndarray, gap: int) -> list[tuple[int, ...]]:
    """Every undominated way to fill ``gap``, the fullest first; for few pieces, as there can be very many."""
    found = []

    def extend(filling: tuple[int, ...], free: int) -> None:
        own = Counter(filling)
        fits = [int(s) for s in np.flatnonzero(left[: free + 1]) if left[s] > own[int(s)]]
        if not fits:
            found.append(filling)
        for size in fits:
            if not filling or size <= filling[-1]:
                extend((*filling, size), free - size)

    extend((), gap)
    found.sort(key=lambda f: (-sum(f), len(f), f))
    kept: list[tuple[int, ...]] = []
    for filling in found:
        if not any(_holds(other, filling) for other in kept):
            kept.append(filling)
    return kept


def fewest_bins(left: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``left`` (pieces by length), after Martello and Toth.

    For every ``a`` up to half the capacity: pieces over half of it need a bin
    each; those of at least ``a`` but not over half can only go into what is
    left beside pieces of at most ``capacity - a``, or into further bins.
    """
    sizes = np.arange(capacity + 1)
    number, tokens, half = np.cumsum(left), np.cumsum(left * sizes), capacity // 2
    a = np.arange(1, half + 1)
    beside = (number[capacity - a] - number[half]) * capacity - (tokens[capacity - a] - tokens[half])
    more = np.maximum(0, tokens[half] - tokens[a - 1] - beside)
    return int((number[-1] - number[half] + -(-more // capacity)).max(initial=0))


def complete_bins(lengths: dict[int, int], capacity: int, effort: int | None = 2_000) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``lengths`` (length -> pieces) into bins; returns (lengths in a bin, number of such bins).

    Bin completion: the longest free piece opens a bin, and the search branches
    over the undominated fillings beside it, each used for as many bins as the
    counts allow.  The first descent takes the best fit everywhere and is the
    first incumbent.  A branch ends when its waste leaves no room for a better
    packing; the search ends at the lower bound or, once there is an incumbent,
    after ``effort`` kinds of bins.  Every piece is packed.  With ``effort`` None
    the search looks at every undominated filling of one bin after the other until it
    has proved the fewest bins, which takes exponential time.
    """
    limited, effort = effort is not None, np.inf if effort is None else effort
    start = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        start[length] = n
    tokens = int((start * np.arange(capacity + 1)).sum())
    least = fewest_bins(start, capacity)
    best, fewest = None, np.inf
    stack = [(start, None, 0)]
    while stack and fewest > least and (effort > 0 or best is None):
        left, made, wasted = stack.pop()
        if wasted > (fewest - 1) * capacity - tokens:
            continue
        if not left.any():
            bins = (tokens + wasted) // capacity
            if bins < fewest:
                best, fewest = made, bins
            continue
        effort -= 1
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        branches = (_fillings if limited else all_fillings)(rest, capacity - longest)
        for filling in reversed(branches if effort > 0 else branches[:1]):
            kind = (longest, *filling)
            times = min(int(left[size]) // n for size, n in Counter(kind).items()) if limited else 1
            after = left.copy()
            np.subtract.at(after, list(kind), times)
            stack.append((after, (kind, times, made), wasted + times * (capacity - sum(kind))))
    kinds = []
    while best:
        kind, times, best = best
        kinds.append((kind, times))
    log.info("%s sequences; no packing has fewer than %s", sum(times for _, times in kinds), least)
    return kinds[::-1]


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024, effort: int | None = 2_000) -> DataFrame:
    """Place every document's pieces: ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``tokenizer_file`` is by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names; ``effort`` limits the search, as in ``complete_bins``.  Texts are encoded once; the narrow
    piece table is written to the shared folder, so a lost executor costs no
    second encoding.  Repeated documents are packed each; an empty table gives
    an empty result.
    """
    path = run_dir(spark, "pieces")
    token_pieces(docs, tokenizer_file or tokens.default_file(), capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    # At most ``capacity`` rows, whatever the size of the corpus.
    lengths = {int(r["length"]): int(r["n"]) for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots: dict[int, list[tuple[int, int, int]]] = {length: [] for length in lengths}
    taken, sequence = Counter(), 0
    for kind, times in complete_bins(lengths, capacity, effort):
        offset = 0
        for length in kind:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = {length: np.array(rows, np.int64).reshape(-1, 3).T for length, rows in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            first, sequences, offsets = places[int(size)]
            at = np.searchsorted(first, ranks[rows], "right") - 1
            out[rows, 0] = sequences[at] + ranks[rows] - first[at]
            out[rows, 1] = offsets[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    cell = {"_cell": F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(256))}
    ranked = number_rows(pieces, ["length"], cell, ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select("doc_id", "piece", "start", "length", "ids_crc32", "_place.*")
