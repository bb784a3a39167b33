"""Document fingerprints that tell which paragraphs differ between versions.

A text is cut into paragraphs of a few words where its own words say so, thus a
change moves only the cuts beside it.  The paragraphs' digests go into an invertible
Bloom lookup table: a digest is added to one cell in each of three parts, and a cell
keeps the number, the exclusive-or of its digests and that of their checks.  Taking one
version's cells from another's leaves the digests in which they differ; cells that hold
a single one are peeled off until none is left (Eppstein, Goodrich, Uyeda and Varghese,
"What's the Difference?", 2011).  A fingerprint is small, enough for versions with few
changes.  Where too much differs to peel it all, larger tables are made until it can be
told.  Texts are cut by Spark SQL; the cells of many texts lie in flat arrays.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.jaccard import mix

PARTS = 3
#: Cells in each part of a small fingerprint, and paragraphs up to twice which it stays so.
CELLS, SMALL = 8, 128
#: How many times larger each further attempt is.
LARGER = 8
#: Words in a typical paragraph, a power of two.
WORDS = 8
#: Documents compared at a time.
TOGETHER = 500
LONG_MIN = -(1 << 63)
CELL = np.dtype([("n", "<i4"), ("x", "<u8"), ("c", "<u4")])


def let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def word_hashes(text: Column) -> Column:
    """A hash for each word; an empty array for a text without any."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    return F.when(F.length(trimmed) > 0, words).otherwise(F.array().cast("array<long>"))


def cuts(hashes: Column) -> Column:
    """Ends of the runs of about WORDS words: where two neighbours' hashes say so."""
    places = F.when(F.size(hashes) > 1, F.sequence(F.lit(1), F.size(hashes) - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(places, lambda i: hashes[i - 1].bitwiseXOR(hashes[i]).bitwiseAND(F.lit(WORDS - 1)) == 0)


def paragraphs(hashes: Column, ends: Column) -> Column:
    """Distinct digests of the runs of words between the cuts."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(ends, i - 1))
    digest = lambda end, i: let(start(i), lambda first: F.xxhash64(F.slice(hashes, first + 1, end - first)))
    made = F.array_distinct(F.transform(F.concat(ends, F.array(F.size(hashes))), digest))
    return F.when(F.size(hashes) > 0, made).otherwise(F.array().cast("array<long>"))


class Digests:
    """The paragraphs' digests of several texts in one row."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values.view(np.uint64), sizes

    def of(self, chosen: np.ndarray) -> Digests:
        """Those of some texts, given as a mask."""
        return Digests(self.values[np.repeat(chosen, self.sizes)], self.sizes[chosen])

    def cells(self) -> np.ndarray:
        """Cells per part in each text's fingerprint: more for longer texts."""
        return CELLS << np.log2(np.maximum(self.sizes / SMALL, 1)).astype(np.int64)


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests + np.uint64(77)).astype(np.uint32)


def _places(digests: np.ndarray, text: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The cell of each digest in each part, where the tables of all texts lie in a row."""
    starts, own = (np.cumsum(cells) - cells) * PARTS, cells[text]
    return np.stack([starts[text] + t * own + (mix(digests + np.uint64(t)) % own.astype(np.uint64)).astype(np.int64) for t in range(PARTS)])


def _add(table: np.ndarray, places: np.ndarray, digests: np.ndarray, n: np.ndarray | int) -> None:
    """Put digests into their cells ``n`` times; -1 takes them off."""
    for part in places:
        np.add.at(table["n"], part, n)
        np.bitwise_xor.at(table["x"], part, digests)
        np.bitwise_xor.at(table["c"], part, _check(digests))


def sketch(digests: Digests, cells: np.ndarray) -> np.ndarray:
    """The tables of all texts, with so many ``cells`` in each part."""
    table = np.zeros(int(cells.sum()) * PARTS, CELL)
    text = np.repeat(np.arange(len(cells)), digests.sizes)
    _add(table, _places(digests.values, text, cells), digests.values, 1)
    return table


def subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a.copy()
    out["n"] -= b["n"]
    out["x"] ^= b["x"]
    out["c"] ^= b["c"]
    return out


def peel(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many digests each text's table still holds, of either version; -1 if it can't be told."""
    owner = np.repeat(np.arange(len(cells)), cells * PARTS)
    found = np.zeros(len(cells), np.int64)
    left = np.flatnonzero(np.abs(table["n"]) == 1)
    while len(left := left[(np.abs(table["n"][left]) == 1) & (_check(table["x"][left]) == table["c"][left])]):
        # One that is alone in several cells comes off once.
        _, first = np.unique(np.stack([owner[left].astype(np.uint64), table["x"][left]]), axis=1, return_index=True)
        some = left[first]
        digests, n, text = table["x"][some], table["n"][some], owner[some]
        places = _places(digests, text, cells)
        _add(table, places, digests, -n)
        found += np.bincount(text, minlength=len(cells))
        left = np.unique(places)
    stuck = np.unique(owner[(table["n"] != 0) | (table["x"] != 0) | (table["c"] != 0)])
    found[stuck] = -1
    return found


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Share of common paragraphs among all of each two texts, 0 to 1, by their fingerprints.

    Where something stays unpeeled, both tables are made anew, larger each time.
    """
    apart = np.full(len(a.sizes), -1)
    cells = np.maximum(a.cells(), b.cells())
    while (open_ := apart < 0).any():
        some, others, size = a.of(open_), b.of(open_), cells[open_]
        apart[open_] = peel(subtract(sketch(some, size), sketch(others, size)), size)
        cells = cells * LARGER
    total = a.sizes + b.sizes
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)


def written(digests: Digests) -> list[str]:
    """Each text's fingerprint: its cells as text.  Equal texts have equal ones."""
    cells = digests.cells()
    table, ends = sketch(digests, cells), np.cumsum(cells) * PARTS
    return [b64encode(table[end - PARTS * n : end].tobytes()).decode() for end, n in zip(ends.tolist(), cells.tolist())]


def compared(rows: DataFrame) -> DataFrame:
    """Fingerprints and likenesses for rows with the digests ``own``, ``changed`` and ``next``; other columns stay."""
    kept = [c for c in rows.columns if c not in ("own", "changed", "next")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                some = batch.slice(start, TOGETHER)
                own, changed, next_ = (Digests(some[c].flatten().to_numpy(), some[c].value_lengths().to_numpy().astype(np.int64)) for c in ("own", "changed", "next"))
                made = [written(own), written(changed), likeness(own, changed), likeness(own, next_)]
                names = [*kept, "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
                yield pa.RecordBatch.from_arrays([*(some[c] for c in kept), *map(pa.array, made)], names=names)

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    return rows.mapInArrow(run, f"{types}, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, none for null or a text without words."""
    return let(word_hashes(F.coalesce(text, F.lit(""))), lambda h: let(cuts(h), lambda ends: paragraphs(h, ends)))


def with_next(docs: DataFrame, rows_together: int = 4000, most: int = 4096) -> DataFrame:
    """Add to (doc_id, text) ``bucket``, ``place`` and ``extra`` rows so that each row's next lies in its bucket.

    The next document is that of the next smaller id; after the smallest comes
    the largest.  Ids are cut into at most ``most`` ranges of about equal
    number; the first row of the next range is added to a range as an extra.
    Null ids count as the smallest.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(LONG_MIN)))
    ranges = int(min(most, docs.count() // rows_together + 1))
    cuts = docs.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    borders = F.array(*[F.lit(int(c)).cast("long") for c in sorted(set(cuts))])
    docs = docs.withColumn("bucket", F.size(F.filter(borders, lambda c: c < F.col("place"))))
    # One row per range.
    heads = [(r["bucket"], r["head"]) for r in docs.groupBy("bucket").agg(F.max("place").alias("head")).orderBy("bucket").collect()]
    follows = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    firsts = F.broadcast(spark.createDataFrame(follows, "place long, before int"))
    both = F.array(F.struct("bucket", F.lit(False).alias("extra")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("extra")))
    return docs.join(firsts, "place", "left").withColumn("_at", F.explode(F.filter(both, lambda x: x["bucket"].isNotNull()))).select("doc_id", "text", "place", "_at.*")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how like they and the next document are.

    The edited text has its last third replaced by the beginning of the next
    document.  A null text is empty.  Repeated rows are documents of their own; an
    empty table gives an empty result.  Texts are shuffled once.
    """
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("bucket").orderBy("extra", F.col("place").desc())
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    prints = (
        rows.withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", n.cast("long"))
        .withColumn("edited", F.concat(F.substr("text", F.lit(1), n - third), F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), third)))
        .withColumn("own", digests(F.col("text")))
        .withColumn("changed", F.when(~F.col("extra"), digests(F.col("edited"))))
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
        .drop("text", "next_text", "edited")
        .withColumn("next", F.coalesce(F.lead("own").over(order), F.array().cast("array<long>")))
        .where(~F.col("extra"))
    )
    return compared(prints.select("doc_id", "n_chars", "edited_sha256", "own", "changed", "next"))
