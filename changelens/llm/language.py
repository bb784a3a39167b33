"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector by shifting each by its place and multiplying; a text's profile
is the sum of the vectors of its letter triples, a language's the sum of its
documents' profiles.  A text gets the language whose profile has the smallest
angle to its own (Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 1024
#: Letters share this many vectors; those below U+0400 have their own.
SYMBOLS = 1024
#: Texts bundled in one matrix product.
TOGETHER = 128
#: Texts whose profiles a task holds at a time.
HELD = 8 * TOGETHER
#: Letter triples bound into vectors at a time.
BOUND = 2048

_TABLE: list[np.ndarray] = []


def _symbols() -> np.ndarray:
    """Symbol of each code point up to U+FFFF: 0 for what is no letter."""
    if not _TABLE:
        _TABLE.append(np.array([(c % (SYMBOLS - 1)) + 1 if chr(c).isalpha() else 0 for c in range(1 << 16)], np.int64))
    return _TABLE[0]


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's letter triples; what lies between words counts as one space."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letters = _symbols()[np.minimum(points, 0xFFFF)]
    beyond = np.flatnonzero(points > 0xFFFF)
    if len(beyond):
        letters[beyond] = [p % (SYMBOLS - 1) + 1 if chr(p).isalpha() else 0 for p in points[beyond].tolist()]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    return np.unique((letters[:-2] * SYMBOLS + letters[1:-1]) * SYMBOLS + letters[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile of unit length per text; zeros for texts without letters."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, WIDTH))
    shifted = [np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters]
    out = np.zeros((len(texts), WIDTH), np.float32)
    for at in range(0, len(texts), TOGETHER):
        found = [triples(t) for t in texts[at : at + TOGETHER]]
        codes = np.unique(np.concatenate([c for c, _ in found]))
        counts = np.zeros((len(found), len(codes)), np.float32)
        for row, (own, n) in enumerate(found):
            counts[row, np.searchsorted(codes, own)] = n
        for a in range(0, len(codes), BOUND):  # bounded memory, however many triples the texts have
            c = codes[a : a + BOUND]
            bound = shifted[0][c // SYMBOLS**2] * shifted[1][c // SYMBOLS % SYMBOLS] * shifted[2][c % SYMBOLS]
            out[at : at + len(found)] += counts[:, a : a + BOUND] @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn(labelled: DataFrame, most: int = 4000) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (doc_id, text, lang).

    About ``most`` documents of each language are used, chosen by a hash of the
    id; rows with a null text or language are not.  Sums are made in the tasks
    and added up by Spark, so only languages x WIDTH numbers are collected.
    """
    rows = labelled.where("text is not null and lang is not null")
    shares = {r["lang"]: min(1.0, most / r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), HELD):
                held = batch.iloc[start : start + HELD]
                made = profiles(held["text"].tolist())
                for lang, at in held.groupby("lang").indices.items():
                    sums[lang] = sums.get(lang, 0) + made[at].sum(0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(WIDTH, dtype=np.int32), "value": total})

    parts = chosen.select("text", "lang").mapInPandas(bundle, "lang string, at int, value double")
    learned = {lang: np.zeros(WIDTH) for lang in shares}
    for r in parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).collect():
        learned[r["lang"]][r["at"]] = r["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(learned.items()) if v.any()}


def identify(text: Column, learned: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    What all languages have in common is taken out of the profiles before they
    are compared.  The score is the cosine, 0 if negative.  A text that is null
    or has no letter is ``und`` with the score 0, as is every text if nothing
    was learned; of equal scores the first language by name counts.
    """
    names = np.array([*learned, "und"], dtype=object)
    known = np.array([*learned.values()]) if learned else np.zeros((0, WIDTH))
    common = known.mean(0) if len(known) > 1 else np.zeros(WIDTH)
    own = known - common
    own = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def compare(texts: list[str | None]) -> pd.DataFrame:
        made = profiles(texts)
        empty = ~made.any(axis=1)
        if not len(own):
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
        left = made - common.astype(np.float32)
        cosines = (left / np.maximum(np.linalg.norm(left, axis=1, keepdims=True), 1e-9)) @ own.T
        best = np.where(empty, len(own), cosines.argmax(1))
        return pd.DataFrame({"lang": names[best], "score": np.where(empty, 0.0, np.clip(cosines.max(1), 0, 1)).astype(float)})

    @F.pandas_udf("lang string, score double")
    def name(texts: pd.Series) -> pd.DataFrame:
        starts = range(0, max(1, len(texts)), HELD)
        return pd.concat([compare(texts.iloc[at : at + HELD].tolist()) for at in starts], ignore_index=True)

    return name(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, from which nothing is learned."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def document_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out.

    Each row is treated alone, repeated ones too; an empty table gives an empty result.
    """
    learned = learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), learned).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def with_language(docs: DataFrame) -> DataFrame:
    """The documents whose text has a language; those without any letter (null, empty, figures only) go."""
    learned = learn(docs.where(~held_out(F.col("doc_id"))))
    # Together in one column, the documents' own names can't clash with another.
    found = docs.select(F.struct(*docs.columns).alias("own"), identify(F.col("text"), learned).alias("found"))
    return found.where("found.lang != 'und'").select("own.*")
