"""Exact similarity join of documents on their word n-grams.

Two documents link when their sets of n-grams overlap enough: 100 * shared >=
85 * all, say.  The join treats sets by size (Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees", 2018):

* Small sets that link share a subset of a fixed size, the overlap their sizes
  ask for.  All subsets of that size are enumerated and matched by hash.
* For large sets that would be too many.  Their n-grams are put in one common
  order, rare ones first, and the lists of an inverted index are scanned for as
  many of the first as linked sets need to have one in common.  A phrase that
  many documents share comes last, so it makes no long lists, and the places at
  which two sets meet bound how much they can share.

The size at which the second way gets cheaper is computed from the set sizes.
A list of n near copies gives n candidate pairs, not n * n / 2: each with the
list's head, the member with the fewest n-grams of its own, thus the closest to
what they were copied from.  Only where a list still holds several components after
these are checked are its other pairs looked at, so no link is lost.  There, a short
bitmap of each set bounds what two sets can share (Sandes, Teodoro and Melo, "Bitmap
Filter", 2020), so that near copies below the threshold are told apart in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.llm.components import connected
from changelens.llm.slices import frames
from changelens.session import run_dir

#: Largest set size for which subsets may be enumerated.
SMALL = 24
#: Entries in the table of n-gram frequencies, a power of two.
COUNTERS = 1 << 22
#: 64-bit words in a set's bitmap.
WORDS = 8
#: Of a set's lists, the first ones by which pairs that meet in several are told.
FIRST = 8
#: Rows up to which a list of ids (8 or 16 bytes each) is broadcast.
SENT = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Texts to sorted arrays of distinct 64-bit n-gram hashes."""

    def __init__(self, width: int):
        self.width = width
        self._space = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
        self._bytes, self._order = mix(np.arange(1, 257, dtype=np.uint64)), mix(np.arange(1001, 1001 + width, dtype=np.uint64)) | np.uint64(1)
        self._powers = np.ones(1, np.uint64)

    def words(self, text: str) -> np.ndarray:
        """A hash for each word: a polynomial of its bytes, scrambled."""
        raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)  # on bytes, lower() knows A-Z only
        at = np.flatnonzero(~self._space[raw])
        if not len(at):
            return np.zeros(0, np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
        lengths = np.diff(np.append(starts, len(at)))
        if lengths.max() > len(self._powers):
            self._powers = np.full(2 * lengths.max(), 0x9E3779B97F4A7C15, np.uint64)
            self._powers[0] = 1
            self._powers = self._powers.cumprod(dtype=np.uint64)
        place = np.arange(len(at)) - np.repeat(starts, lengths)
        return mix(np.add.reduceat(self._bytes[raw[at]] * self._powers[place], starts))

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words(text or "")
        if not len(words):
            return words
        width = min(self.width, len(words))
        n = len(words) - width + 1
        grams = np.full(n, width, np.uint64)
        for i in range(width):
            grams += words[i : i + n] * self._order[i]
        return distinct(mix(grams))


def distinct(x: np.ndarray) -> np.ndarray:
    """``x`` in order, each value once; np.unique takes several times as long."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set, the same for equal sets."""
    return int(np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).astype(np.int64))


def parity(grams: np.ndarray) -> np.ndarray:
    """A bitmap whose bits tell if an odd number of the n-grams fall on them.

    Shared n-grams cancel out between two sets, so their bitmaps differ in no
    more bits than the sets do in n-grams.
    """
    odd = np.bincount((grams >> np.uint64(32)).astype(np.int64) % (64 * WORDS), minlength=64 * WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class Signatures:
    """What two linked sets must have in common, as 64-bit hashes."""

    def __init__(self, share: tuple[int, int], boundary: int):
        self.part, self.whole = share
        self.boundary = boundary

    def overlap(self, a: int, b: int) -> int:
        """The least number of shared n-grams with which sets of sizes a and b link."""
        return -(-self.part * (a + b) // (self.part + self.whole))

    def partners(self, size: int) -> list[int]:
        """The sizes with which ``size`` can link and of which the smaller isn't over the boundary."""
        sizes = range(-(-self.part * size // self.whole), self.whole * size // self.part + 1)
        return [s for s in sizes if min(s, size) <= self.boundary and self.overlap(s, size) <= min(s, size)]

    @lru_cache(maxsize=None)
    def subsets(self, size: int, n: int) -> np.ndarray:
        return np.array([*combinations(range(size), n)], np.int64).reshape(-1, n)

    def leading(self, size: int) -> int:
        """How many of a set's first n-grams two linked sets must have one in common of."""
        return size - -(-self.part * size // self.whole) + 1

    def __call__(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures and the places of their n-grams in the common order (0 for subsets)."""
        size, values, out = len(grams), mix(grams), []
        for other in self.partners(size) if size * self.part <= self.boundary * self.whole else ():
            low, high = sorted((size, other))
            sums = values[self.subsets(size, self.overlap(size, other))].sum(1, dtype=np.uint64)
            out.append(mix(sums ^ np.uint64(low << 20 | high)))
        found = distinct(np.concatenate(out)) if out else np.zeros(0, np.uint64)
        places = np.zeros(len(found), np.int64)
        if size > self.boundary:
            # Sorted by hash already, so a stable sort by frequency gives the same order everywhere.
            first = np.argsort(counts[grams & np.uint64(len(counts) - 1)], kind="stable")[: self.leading(size)]
            found, places = np.concatenate([found, values[first]]), np.concatenate([places, np.arange(len(first))])
        return found, places


def choose_boundary(sizes: dict[int, int], share: tuple[int, int]) -> int:
    """The size up to which enumerating subsets costs less than index entries for n-grams.

    ``sizes`` counts the sets of each size up to SMALL.  The cost of a boundary
    is the number of signatures that all these sets get with it.
    """

    def cost(boundary: int) -> int:
        kind = Signatures(share, boundary)
        subsets = lambda s: sum(comb(s, kind.overlap(s, other)) for other in kind.partners(s))
        return sum(n * (subsets(s) + (kind.leading(s) if s > boundary else 0)) for s, n in sizes.items())

    return min(range(1, SMALL * share[0] // share[1]), key=lambda b: (cost(b), b))


def few(spark: SparkSession, path: str) -> DataFrame:
    """A written list of ids, to be broadcast if it has at most SENT rows, else joined by shuffle."""
    rows = spark.read.parquet(path)
    return F.broadcast(rows) if rows.count() <= SENT else rows


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(width)
        for batch in frames(batches):
            grams = [shingle(t) for t in batch["text"]]
            keys = [set_key(g) if len(g) else None for g in grams]
            bits = [parity(g) if len(g) else None for g in grams]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(g) for g in grams], "key": pd.array(keys, "Int64"), "bits": bits})

    return docs.mapInPandas(run, "doc_id long, n long, key long, bits array<long>")


def frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """About how many texts each n-gram is in, on a logarithmic scale, by the low bits of its hash.

    The table has COUNTERS entries of one byte at any size of the corpus.  Where
    n-grams share an entry, rare ones look more frequent, which costs time but
    never a link: any order that is the same for all sets will do.
    """
    part = COUNTERS // 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, total = Shingler(width), np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle(text) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        own = np.minimum(total, 255).astype(np.uint8)
        yield pd.DataFrame({"part": range(64), "counts": [own[i * part : (i + 1) * part].tobytes() for i in range(64)]})

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in parts:
            for i, counts in zip(batch["part"], batch["counts"]):
                totals[i] = totals.get(i, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        for i, total in totals.items():
            yield pd.DataFrame({"part": [i], "counts": [(np.log2(total + 1.0) * 6).astype(np.uint8).tobytes()]})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).repartition(64, "part").mapInPandas(add, schema).collect()
    table = np.zeros(COUNTERS, np.uint8)
    for r in rows:
        table[r["part"] * part : (r["part"] + 1) * part] = np.frombuffer(r["counts"], np.uint8)
    return table


def _postings(docs: DataFrame, width: int, signatures: Signatures, counts: np.ndarray) -> DataFrame:
    """Index entries (sig, key, n, place, first).

    Within a slice of the texts, the entries of a list refer to the first of them, so
    that of a very long list only one entry per slice has to meet the others.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, seen = Shingler(width), set()
        for batch in frames(batches, 1000):
            sigs, keys, sizes, places = [], [], [], []
            for text in batch["text"]:
                grams = shingle(text)
                if not len(grams) or (key := set_key(grams)) in seen:
                    continue
                seen.add(key)
                own, at = signatures(grams, counts)
                sigs.append(own)
                places.append(at)
                keys.append(np.full(len(own), key))
                sizes.append(np.full(len(own), len(grams)))
            if len(seen) > 200_000:  # copies are dropped to save work; those missed do no harm
                seen.clear()
            if not sigs:
                continue
            sig, key, n = np.concatenate(sigs).view(np.int64), np.concatenate(keys), np.concatenate(sizes)
            place = np.concatenate(places)
            order = np.lexsort((key, place, sig))
            sig, key = sig[order], key[order]
            starts = np.flatnonzero(np.concatenate([[True], sig[1:] != sig[:-1]]))
            lengths = np.diff(np.append(starts, len(sig)))
            first = pd.array(np.repeat(key[starts], lengths), "Int64")
            first[np.repeat(lengths == 1, lengths)] = pd.NA
            # Back in the order of the documents, whose equal keys then lie together and shuffle as fewer bytes.
            back = np.argsort(order)
            sig, key, first = sig[back], key[back], first[back]
            for at in range(0, len(sig), 200_000):
                cut = slice(at, at + 200_000)
                yield pd.DataFrame({"sig": sig[cut], "key": key[cut], "n": n[cut], "place": place[cut], "first": first[cut]})

    return docs.select("text").mapInPandas(run, "sig long, key long, n long, place long, first long")


def _shared(spark: SparkSession, docs: DataFrame, sets: DataFrame, width: int, pairs_path: str) -> DataFrame:
    """The pairs (a, b) of set keys with the number of n-grams they share.

    Only the documents that stand for a set in a pair are read again.
    """
    pairs = spark.read.parquet(pairs_path)
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    # Copies are combined before the shuffle, so a large group of them doesn't meet in one task.
    sets.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(wanted, "key", "left_semi").select("doc_id").write.parquet(f"{pairs_path}-docs")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler(width)
        for batch in frames(batches):
            grams = [shingle(t) for t in batch["text"]]
            yield pd.DataFrame({"key": [set_key(g) for g in grams], "grams": [g.view(np.int64) for g in grams]})

    chosen = docs.join(few(spark, f"{pairs_path}-docs"), "doc_id", "left_semi").select("text")
    grams = chosen.mapInPandas(run, "key long, grams array<long>")
    left = grams.toDF("a", "a_grams").join(few(spark, pairs_path), "a")
    return left.join(grams.join(F.broadcast(hubs) if (hubs := pairs.select(F.col("b").alias("key")).distinct()).count() <= SENT else hubs, "key", "left_semi").toDF("b", "b_grams"), "b").select(
        "a", "b", F.size("a_grams").alias("a_n"), F.size("b_grams").alias("b_n"), F.size(F.array_intersect("a_grams", "b_grams")).alias("both")
    )


def link_documents(spark: SparkSession, docs: DataFrame, width: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id it is linked with over any steps.

    Documents link when ``share[1] * shared >= share[0] * all`` of their
    ``width``-word n-grams.  Words are what ASCII white space separates, A-Z are
    lower-cased.  A text with fewer words is one n-gram; one without words, or
    null, links with nothing.  Rows that repeat an id are each treated as a
    document; rows without an id have no component.  An empty table gives an
    empty result.  Set and n-gram hashes have 64 bits.
    """
    folder = run_dir(spark, "links")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _sets(docs, width).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    named = docs.where("doc_id is not null")

    # At most SMALL rows.
    sizes = {r["n"]: r["count"] for r in sets.where(f"n between 1 and {SMALL}").groupBy("n").count().collect()}
    signatures = Signatures(share, choose_boundary(sizes, share))

    # Entries that refer to an earlier one of their batch are spread by their own key.
    met = Window.partitionBy("sig", "apart")
    lists = (
        _postings(named, width, signatures, frequencies(named, width))
        .withColumn("apart", F.when(F.col("key") != F.col("first"), F.col("key")))
        .withColumn("low", F.min("key").over(met))
        .withColumn("high", F.max("key").over(met))
        .withColumn("head", F.min(F.struct("place", "key")).over(met)["key"])
        .where("first is not null or low != high")
        .select("sig", "key", "n", "place", F.when(F.col("key") != F.col("first"), F.col("first")).otherwise(F.col("head")).alias("hub"))
    )
    lists.write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    # Each set is first compared with the list head that it shares most lists with.
    by_hub = lists.where("key != hub").groupBy("key", "hub").agg(F.count("*").alias("times"))
    by_hub.groupBy(F.col("key").alias("a")).agg(F.max(F.struct("times", "hub"))["hub"].alias("b")).write.parquet(f"{folder}/heads")
    _shared(spark, named, sets, width, f"{folder}/heads").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    linked = F.col("both") * (share[0] + share[1]) >= (F.col("a_n") + F.col("b_n")) * share[0]
    edges = compared.where(linked).select("a", "b")
    connected(spark, edges).write.parquet(f"{folder}/roots")

    # Lists that hold several components: their other pairs, unless the distances to a common head rule them out.
    distance = 1 - F.col("both") / (F.col("a_n") + F.col("b_n") - F.col("both"))
    known = compared.groupBy(F.col("a").alias("key")).agg(F.first("b").alias("head"), F.first(distance).alias("far"))
    members = (
        lists.withColumn("before", F.row_number().over(Window.partitionBy("key").orderBy("place", "sig")) - 1)
        .withColumn("behind", F.count("*").over(Window.partitionBy("key")) - F.col("before") - 1)
        .select("sig", "key", "n", "place", "before", "behind")
        .join(spark.read.parquet(f"{folder}/roots").withColumnRenamed("node", "key"), "key", "left")
        .join(known, "key", "left")
        .select("sig", "key", "n", "place", "before", "behind", F.coalesce("root", "key").alias("root"), F.coalesce("head", "key").alias("head"), F.coalesce("far", F.lit(0.0)).alias("far"))
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    several = members.groupBy("sig").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("sig")
    several.write.parquet(f"{folder}/several")
    open_ = members.join(spark.read.parquet(f"{folder}/several"), "sig", "left_semi")
    open_.select("key").distinct().write.parquet(f"{folder}/open")
    bitmaps = sets.groupBy("key").agg(F.first("bits").alias("bits")).join(few(spark, f"{folder}/open"), "key", "left_semi")
    firsts = members.where(F.col("before") < FIRST).join(few(spark, f"{folder}/open"), "key", "left_semi").groupBy("key").agg(F.collect_set("sig").alias("firsts"))
    open_ = open_.join(bitmaps.join(firsts, "key"), "key")
    x, y = (open_.select("sig", *[F.col(c).alias(f"{side}_{c}") for c in ("key", "n", "place", "before", "behind", "root", "head", "far", "bits", "firsts")]) for side in "xy")
    near = 1 - share[0] / share[1] + 1e-9
    # Where two sets meet, they share no more than what lies after, and before only n-grams that are in a list.
    most = F.least("x_before", "y_before") + F.least(F.col("x_n") - F.col("x_place"), F.col("y_n") - F.col("y_place"))
    # Of their first n-grams they share only listed ones; the others are what one of them has beyond its first.
    later = lambda n: F.ceil(n * share[0] / share[1] - 1e-9) - 1
    first = F.least("x_before", "y_before") + 1 + F.least("x_behind", "y_behind") + F.greatest(later(F.col("x_n")), later(F.col("y_n")))
    enough = lambda shared: shared * (share[0] + share[1]) >= (F.col("x_n") + F.col("y_n")) * share[0]
    apart = sum(F.bit_count(F.col("x_bits")[i].bitwiseXOR(F.col("y_bits")[i])) for i in range(WORDS))
    fits = enough(most) & (enough(first) | (F.least("x_n", "y_n") <= signatures.boundary)) & enough((F.col("x_n") + F.col("y_n") - apart) / 2)
    ruled_out = (F.col("x_head") == F.col("y_head")) & (F.abs(F.col("x_far") - F.col("y_far")) > near)
    # Two sets that meet in many lists are paired in one of them: the least of those that both have among their first.
    least = F.array_min(F.array_intersect("x_firsts", "y_firsts"))
    here = least.isNull() | (least == F.col("sig"))
    rest = x.join(y, "sig").where((F.col("x_root") < F.col("y_root")) & fits & ~ruled_out & here).select(F.col("x_key").alias("a"), F.col("y_key").alias("b")).distinct()
    rest.write.parquet(f"{folder}/rest")
    _shared(spark, named, sets, width, f"{folder}/rest").where(linked).select("a", "b").union(edges).write.parquet(f"{folder}/edges")
    roots = connected(spark, spark.read.parquet(f"{folder}/edges"))

    rows = sets.join(roots.withColumnRenamed("node", "key"), "key", "left").select("doc_id", "n", F.coalesce("root", "key").alias("root"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1").drop("rows").write.parquet(f"{folder}/smallest")
    return rows.join(spark.read.parquet(f"{folder}/smallest"), "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id")
    )
