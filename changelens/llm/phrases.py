"""Phrases whose words stand together more often than their parts suggest.

Frequent phrases are counted size by size (Agrawal and Srikant, "Fast Algorithms for
Mining Association Rules", 1994).  A phrase can only be frequent if what is left
without its first or last word is frequent too, so of each size only such phrases are
counted, exactly and over all texts.  Each task adds up its own places first.  What
lies on disk therefore grows with the texts, however many tasks share them.

Counts know phrases by their hashes.  Only in the end are the frequent ones spelled out,
each from the few texts that share the number of one in which it was found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.jaccard import mix
from changelens.llm.slices import slices
from changelens.session import run_dir

#: Characters of the texts whose phrases a task adds up at a time, and of those it reads at a time.
SHARD, SLICE = 24_000_000, 500_000
#: Bits of a map that tells which phrases are frequent.
BITS = 1 << 26
#: Texts are dealt into this many groups by their content; a phrase is spelled by one of them.
GROUPS = 256
#: What ends a run of words that can form a phrase, and what else lies between words.
ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = mix(np.arange(501, 533, dtype=np.uint64)) | np.uint64(1)
_END, _INSIDE = np.isin(np.arange(256), [*ENDS]), ~np.isin(np.arange(256), [*ENDS + BLANKS])


class Words:
    """The words of some texts in a row, A-Z lower-cased."""

    def __init__(self, rows: pa.RecordBatch):
        texts = rows["text"].to_pylist()
        self.text = "\n".join(texts).encode().lower()  # on bytes, lower() knows A-Z only
        raw = np.frombuffer(self.text, np.uint8)
        inside = np.concatenate([[False], _INSIDE[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = self.ends - self.starts
        at = np.flatnonzero(inside[1:-1])
        place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        powers = np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        letters = _BYTES[raw[at]] * powers.cumprod(dtype=np.uint64)[place]
        self.hashes = mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths)) if len(at) else np.zeros(0, np.uint64)
        # Words from each one to the end of its run, as far as a phrase can reach.
        run = np.cumsum(_END[raw])[self.starts] if len(at) else self.starts
        last = np.flatnonzero(np.append(run[1:] != run[:-1], True)) if len(run) else run
        self.left = np.minimum(np.repeat(last, np.diff(np.append(-1, last))) - np.arange(len(run)) + 1, 255).astype(np.uint8)
        sizes = np.array([len(t.encode()) + 1 for t in texts], np.int64)
        owner = np.searchsorted(np.cumsum(sizes), self.starts, "right")
        self.langs, self.groups = (rows[name].to_numpy()[owner] for name in ("lang_hash", "group"))
        self.rows, self.owner = rows, owner

    def names(self, size: int) -> np.ndarray:
        """A hash of the language and the next ``size`` words, for each word with so many after it in all texts."""
        count = max(0, len(self.hashes) - size + 1)
        sums = self.langs[:count].view(np.uint64) + np.uint64(size)
        for i in range(size):
            sums = sums + self.hashes[i : i + count] * _PLACES[i]
        return mix(sums)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for some in slices(batches, size=SLICE):
        yield Words(some)


def _frequent_map(spark: SparkSession, found: DataFrame, key: Column) -> Broadcast:
    """A map of BITS bits, however many phrases there are; those that share a bit only cost time."""
    bit = F.pmod(key, F.lit(BITS)) + 1
    parts = found.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((BITS // 32768, 4096), np.uint8)
    for r in parts:
        bits[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return spark.sparkContext.broadcast(bits.ravel())


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = (keys & np.uint64(BITS - 1)).view(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The places of each phrase, and the group of a text that has it."""
    names, groups = (np.concatenate(x) for x in zip(*held))
    held.clear()
    order = np.argsort(names)
    names = names[order]
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else order
    n, names, groups = np.diff(np.append(starts, len(names))), names[starts].view(np.int64), groups[order[starts]]
    for i in range(0, len(n), 500_000):
        cut = slice(i, i + 500_000)
        yield pa.RecordBatch.from_pydict({"lang": pa.nulls(len(n[cut]), pa.string()), "name": names[cut], "group": groups[cut], "n": n[cut]})


def _counter(size: int, shorter: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of ``size`` words whose parts of a word less are frequent; of single words, also all in a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length, totals = [], 0, Counter()
        for words in _words(batches):
            possible = words.left >= size
            if shorter is None:
                for lang, n in zip(words.rows["lang"].to_pylist(), np.bincount(words.owner, minlength=len(words.rows)).tolist()):
                    totals[lang] += n
            else:
                frequent = _marked(shorter.value, words.names(size - 1))
                possible = possible[: max(0, len(frequent) - 1)] & frequent[:-1] & frequent[1:]
            at = np.flatnonzero(possible)
            held.append((words.names(size)[at], words.groups[at]))
            length += len(words.text)
            if length > SHARD:
                yield from _added_up(held)
                length = 0
        if held:
            yield from _added_up(held)
        if totals:
            none = pa.nulls(len(totals), pa.int64())
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "name": none, "group": none, "n": list(totals.values())})

    return count


def _speller(frequent: list[Broadcast], wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spells the phrases that are to be taken from a text's group."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            for size, known in enumerate(frequent, 1):
                names = words.names(size)
                at = np.flatnonzero((words.left[: len(names)] >= size) & _marked(known.value, names))
                at = at[_marked(wanted.value, names[at] >> np.uint64(32) ^ words.groups[at].astype(np.uint64) << np.uint64(18))]
                found, first = np.unique(names[at], return_index=True)
                first = at[first]
                begin, end = words.starts[first].tolist(), words.ends[first + size - 1].tolist()
                spelled = [b" ".join(w for w in words.text[a:b].replace(b"\t", b" ").split(b" ") if w).decode() for a, b in zip(begin, end)]
                yield pa.RecordBatch.from_pydict({"name": found.view(np.int64), "lang": words.rows["lang"].take(pa.array(words.owner[first])), "phrase": pa.array(spelled, pa.string())})

    return spell


def frequent_phrases(spark: SparkSession, docs: DataFrame, support: int = 100, longest: int = 5) -> DataFrame:
    """Phrases of 1 to ``longest`` words with at least ``support`` places in the texts of their language.

    ``docs`` has ``text`` and ``lang``; null is ``und``.  It is read once per size and once more.
    Words are what blanks and tabs separate; a phrase doesn't reach over a
    punctuation mark or line end.  Returns lang, phrase (its words joined by a
    space), size, places and ``words``, the number of all words in the language.
    Every row counts, repeated ones too; a null text has no words.  Phrases are told
    apart by 64-bit hashes.
    """
    folder = run_dir(spark, "phrases")
    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit(""))
    rows = docs.select(lang.alias("lang"), text.alias("text"), F.xxhash64(lang).alias("lang_hash"), F.pmod(F.xxhash64(text), F.lit(GROUPS)).alias("group"))
    frequent = []
    for size in range(1, longest + 1):
        counted = rows.mapInArrow(_counter(size, frequent[-1] if frequent else None), "lang string, name long, group long, n long")
        counted = counted.groupBy("lang", "name").agg(F.min("group").alias("group"), F.sum("n").alias("places"))
        counted.where((F.col("places") >= support) | F.col("name").isNull()).write.parquet(f"{folder}/counted/size={size}")
        frequent.append(_frequent_map(spark, spark.read.parquet(f"{folder}/counted/size={size}").where("name is not null"), F.col("name")))
        if not frequent[-1].value.any():
            break
    counted = spark.read.parquet(f"{folder}/counted")
    totals = counted.where("name is null").select("lang", F.col("places").alias("words"))
    places = counted.where("name is not null").select("name", "group", "size", "places")
    wanted = _frequent_map(spark, places, F.shiftrightunsigned("name", 32).bitwiseXOR(F.shiftleft("group", 18)))
    spelled = rows.mapInArrow(_speller(frequent, wanted), "name long, lang string, phrase string").groupBy("name").agg(F.first("lang").alias("lang"), F.first("phrase").alias("phrase"))
    spelled.join(places, "name").join(F.broadcast(totals), "lang").select("lang", "phrase", "size", "places", "words").write.parquet(f"{folder}/spelled")
    return spark.read.parquet(f"{folder}/spelled")


def collocations(spark: SparkSession, docs: DataFrame, support: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """Per language the ``most`` phrases that stand together more often than by chance.

    With a, l and r places of a phrase, its first part and its rest, and n words in
    all, a cut scores floor(1000 * a * n / (l * r)).  The lowest-scoring cut counts, of
    equal ones that after the fewest words.  A phrase goes if a longer one, of which it is a part,
    has as many places.  Equal scores rank by places, then by the phrase's bytes.
    An empty table gives an empty result.
    """
    found = frequent_phrases(spark, docs, support, longest)
    several = found.where("size > 1")
    cut = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    part = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("places").cast("decimal(19,0)").alias(n))
    score = F.expr("(1000 * cast(places as decimal(19,0)) * cast(words as decimal(19,0))) div (l * r)")
    lowest = (
        cut.join(part("head", "l"), ["lang", "head"])
        .join(part("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "places", "words")).alias("cut"))
    )
    # With all places of a phrase inside a longer one, they also are inside one that is a word longer.
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("places").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) < F.col("cut.places"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.places").desc(), "phrase")
    number = lambda name: F.col(f"cut.{name}").cast("long")
    return (
        kept.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("lang", "rank", "phrase", number("places").alias("a"), number("l").alias("l"), number("r").alias("r"), number("words").alias("n"), number("score").alias("score"))
    )
