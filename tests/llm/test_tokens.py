"""Encoding and aligning texts, against the tokenizers' own libraries and plain loops."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from changelens.llm import alignment, pieces, tokens

LETTERS = "abcdefghinorstu    ,.\n\t'09äß▁日🙂\0"
ODD = [None, "", " ", "   ", "a  b ", "x" * 3 + " " * 40 + "日", "<s> <|endoftext|> <0x41>", "▁", "a▁b", "\n\n", "Ünï🙂 cödé"]


def made_up(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(LETTERS, k=rng.randrange(1, 90))) for _ in range(n)]


def test_piece_ids_equal_the_library_s():
    encoder = pieces.PieceEncoder(pieces.default_model())
    texts = made_up(3000) + [" " * n + end for n in range(40) for end in ("", "x", "日")] + ODD[1:]
    assert [np.frombuffer(x, "<i4").tolist() for x in encoder(texts)] == encoder.library.encode(texts)


@pytest.mark.parametrize("text", [" " * 1_000_000, "7" * 1_000_000, "the" * 300_000, "12 " * 300_000])
def test_very_long_texts_are_encoded_whole(text):
    encoder = pieces.encoder(pieces.default_model())
    assert np.frombuffer(encoder([text])[0], "<i4").tolist() == encoder.library.encode(text)
    words = tokens.encoder(tokens.default_file())
    assert np.frombuffer(words([text])[0], "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("plain", [True, False])
def test_token_ids_equal_the_tokenizer_s(plain):
    encoder = tokens.WordEncoder(tokens.default_file(), plain)
    texts = made_up(3000) + ODD[1:]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == [w.ids for w in want]


def test_pieces_round_trip(spark):
    rows = spark.createDataFrame([*enumerate(ODD), (3, "again")], "doc_id long, text string")
    got = [(r["doc_id"], r["ids"], r["decoded"]) for r in pieces.round_trip(rows).collect()]
    library = pieces.encoder(pieces.default_model()).library
    assert got == [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in [*enumerate(ODD), (3, "again")]]
    assert pieces.round_trip(rows.limit(0)).count() == 0


def by_hand(texts):
    """The same report with loops over bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(tokens.default_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=pieces.default_model())
    rows, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append(None)
            continue
        whole = f" {text}"
        at_char = np.cumsum([0, *(len(c.encode()) for c in whole)])
        # Ends of the first side from single tokens' bytes: its vocabulary writes each byte as one character.
        a_ids = a.encode(whole, add_special_tokens=False).ids
        a_ends = np.cumsum([len(a.id_to_token(i)) for i in a_ids]).tolist()
        b_ids = b.encode(text)
        b_ends = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids]).tolist()
        assert a_ends[-1] == b_ends[-1] == at_char[-1]
        links, x, y, group, groups = [], 0, 0, ([], []), []
        while x < len(a_ids):
            links.append((a_ids[x], b_ids[y]))
            end = min(a_ends[x], b_ends[y])
            done = a_ends[x] == end, b_ends[y] == end
            if done[0]:
                group[0].append(a_ids[x])
                x += 1
            if done[1]:
                group[1].append(b_ids[y])
                y += 1
            if all(done):
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = [], []
        counts.update(links)
        rows.append((len(a_ids), len(b_ids), groups, links))
    highest = {}
    for (_, b_id), n in counts.items():
        highest[b_id] = max(n, highest.get(b_id, 0))
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else
        (r[0], r[1], len(r[2]), len(r[3]), sum(counts[l] == highest[l[1]] for l in r[3]), sum(counts[l] for l in r[3]), hashlib.sha256(";".join(r[2]).encode()).hexdigest())
        for r in rows
    ]


@pytest.mark.parametrize("frequent", [1 << 20, 30, 0])
def test_alignment_equals_plain_loops(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = made_up(300) + ODD + ["Straßen, naïve tokenizers"] * 3
    rows = spark.createDataFrame([(7, t, "x") for t in texts], "doc_id long, text string, row string").repartition(3)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = alignment.aligned_texts(spark, rows).select(*names).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(texts))
    assert alignment.aligned_texts(spark, rows.limit(0)).count() == 0
