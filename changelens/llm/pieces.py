"""SentencePiece encoding of whole texts, many words at a time.

A byte-pair model merges neighbouring symbols, the pair with the best score first
and of equal ones the leftmost, until no pair makes a piece.  Here all distinct new
words of many texts lie in flat arrays, and every round merges in each word all
places of its best pair.  Between two letters that follow each other in no piece no
merge can happen, so words are cut there first, which keeps the rounds few for texts
without blanks too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.slices import slices

BLANK = "▁"
#: The rank of two symbols that make no piece.
NONE = np.int64(1 << 40)
#: Characters merged at a time.
CHARACTERS = 400_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Texts to piece ids (little-endian 32-bit numbers), as the sentencepiece library gives them.

    It takes byte-pair models with byte fallback that leave texts as they are but
    for the blank put in front, and in whose pieces blanks come first.
    """

    def __init__(self, model_file: str, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_file)
        self.size = size = library.get_piece_size()
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        pieces = {library.id_to_piece(i): i for i in range(size) if not special(i)}
        self._bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = library.normalize("  a\tB ") == f"{BLANK}{BLANK}{BLANK}a\tB{BLANK}"
        if not plain or any(map(library.is_unused, range(size))) or any(BLANK in p.lstrip(BLANK) for p in pieces) or not all(map(library.is_byte, self._bytes.tolist())):
            raise ValueError(f"{model_file} is no byte-pair model of the kind that can be encoded here")

        scores = {p: library.get_score(i) for p, i in pieces.items()}
        ranks = {s: r for r, s in enumerate(sorted({*scores.values()}, reverse=True))}
        # A character that is no piece has its code point, from ``size`` on, as its symbol.
        self._first = np.arange(size, size + 0x110000)
        made, near = {}, set()
        for p, i in pieces.items():
            if len(p) == 1:
                self._first[ord(p)] = i
            near.update(ord(a) << 32 | ord(b) for a, b in zip(p, p[1:]))
            for cut in range(1, len(p)):
                a, b = (pieces.get(part, size + ord(part) if len(part) == 1 else None) for part in (p[:cut], p[cut:]))
                if a is not None and b is not None:
                    made[a << 32 | b] = ranks[scores[p]], i
        self._near, self._pairs = pd.Index(near, dtype=np.int64), pd.Index(made, dtype=np.int64)
        # The last entry is for pairs that aren't found.
        self._ranks, self._made = np.array([*made.values(), (NONE, 0)], np.int64).T.copy()
        # Pieces of blanks alone have the same, worst score: a long run gives the longest ones from the left.
        blanks = [p for p in pieces if not p.strip(BLANK)]
        longest = max(map(len, blanks), default=1)
        self._run = longest if {scores[p] for p in blanks if len(p) > 1} == {min(scores.values())} else 0
        self._known: dict[str, bytes] = {}
        self._most = most
        if self._run and len(self.merge([BLANK * longest])[0]) != 4:
            self._run = 0

    def _look(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of pairs (NONE where they make no piece or aren't ``joined``) and the pieces made."""
        at = self._pairs.get_indexer(left << 32 | right)
        return np.where(joined, self._ranks[at], NONE), self._made[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, in which blanks are written as ``BLANK``."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        joined = self._near.get_indexer(points[:-1] << 32 | points[1:]) >= 0
        joined[ends[:-1] - 1] = False
        part = np.concatenate([[0], np.cumsum(~joined)])
        place, symbol, out = np.arange(len(points)), self._first[points], np.full(len(points), -1)
        rank = np.append(self._look(symbol[:-1], symbol[1:], joined)[0], NONE)
        while len(symbol):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(part))))
            live = least < NONE
            if not live.all():
                out[place[~live]] = symbol[~live]
                place, symbol, part, rank, least = (x[live] for x in (place, symbol, part, rank, least))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == least)
            # Of places that overlap, every second one from the left.
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), number, 0))) % 2 == 0]
            _, new = self._look(symbol[at], symbol[at + 1], True)
            # Where a new symbol makes an equal or better pair with a neighbour, later places of the word wait.
            before = np.where(np.append(False, np.diff(at) == 2), np.roll(new, 1), symbol[at - 1])
            after = np.minimum(at + 2, len(symbol) - 1)
            left, _ = self._look(before, new, (at > 0) & (part[at - 1] == part[at]))
            right, _ = self._look(new, symbol[after], (at + 2 < len(symbol)) & (part[after] == part[at]))
            sooner = np.cumsum(np.minimum(left, right) <= least[at])
            earlier = np.append(0, sooner[:-1])
            firsts = np.flatnonzero(np.append(True, np.diff(part[at]) > 0))
            go = earlier == np.repeat(earlier[firsts], np.diff(np.append(firsts, len(at))))
            at, new = at[go], new[go]

            symbol[at] = new
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            place, symbol, part, rank = (x[stay] for x in (place, symbol, part, rank))
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            other = np.minimum(changed + 1, len(symbol) - 1)
            rank[changed], _ = self._look(symbol[changed], symbol[other], (changed + 1 < len(symbol)) & (part[changed] == part[other]))

        kept = out >= 0
        bounds, ids = np.append(0, np.cumsum(kept)[ends - 1]), out[kept]
        lost = np.flatnonzero(ids >= self.size)
        if len(lost):  # characters without a piece become their bytes
            spelled = [chr(c).encode() for c in (ids[lost] - self.size).tolist()]
            times = np.ones(len(ids), np.int64)
            times[lost] = [len(s) for s in spelled]
            bounds = np.append(0, np.cumsum(times))[bounds]
            spread = np.repeat(ids >= self.size, times)
            ids = np.repeat(ids, times)
            ids[spread] = self._bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        data = ids.astype("<i4").tobytes()
        return [data[4 * a : 4 * b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def _words(self, text: str) -> list[str]:
        """The text's words, each without the blank before it; further blanks stay in front."""
        text = text.replace(BLANK, " ")
        return (re.findall(" ( *[^ ]*)", f" {text}") if "  " in text or text[0] == " " else text.split(" ")) if text else []

    def _learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.merge([BLANK + w.replace(" ", BLANK) for w in words])):
            self._known[word] = ids

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null or empty one has none."""
        if len(self._known) > self._most:
            self._known.clear()
        split = [self._words(t or "") for t in texts]
        if self._run:
            full = self.merge([BLANK * self._run])[0]
            for words in (w for w, t in zip(split, texts) if " " * self._run in (t or "").replace(BLANK, " ")):
                for w in words:
                    if w.startswith(" " * self._run):
                        runs = (len(w) - len(w.lstrip(" "))) // self._run
                        self._known[w] = full * runs + self.merge([BLANK + w[runs * self._run :].replace(" ", BLANK)])[0]
        new, length = [], 0
        for word in set().union(*split).difference(self._known):
            new.append(word)
            length += len(word) + 1
            if length > CHARACTERS:
                self._learn(new)
                new, length = [], 0
        if new:
            self._learn(new)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model, made once in each Python process."""
    return PieceEncoder(model_file)


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document its piece ``ids`` and the text ``decoded`` from them by the library.

    Whole texts are encoded, without ids for their begin or end.  A null text counts
    as empty and has no ids.  Each row is treated alone: repeated ones are repeated in
    the result, an empty table gives an empty one, and further columns of ``docs``
    play no part.
    """
    model_file = model_file or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model_file)
        for some in slices(batches):
            found = encode(some["text"].to_pylist())
            ids = np.frombuffer(b"".join(found), "<i4")
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            decoded = encode.library.decode([ids[a:b].tolist() for a, b in zip(ends, ends[1:])])
            columns = [some["doc_id"], pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
