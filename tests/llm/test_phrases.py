"""Collocations against a count of every phrase with plain loops."""

import random
import re
from collections import Counter

import pytest

from changelens.llm import phrases


def by_hand(rows, support, longest, most):
    places, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            places.update((lang, *run[i : i + k]) for k in range(1, longest + 1) for i in range(len(run) - k + 1))
    found = {}
    for (lang, *p), a in places.items():
        if len(p) == 1 or a < support:
            continue
        cuts = [(1000 * a * words[lang] // (places[lang, *p[:k]] * places[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found[lang, *p] = (a, places[lang, *p[:k]], places[lang, *p[k:]], words[lang], score)
    inside = {(lang, *p[i:j]) for (lang, *p), (a, *_) in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and (lang, *p[i:j]) in found and a >= found[lang, *p[i:j]][0]}
    out = []
    for lang in {lang for lang, *_ in found}:
        own = sorted((-v[4], -v[0], " ".join(p).encode(), v) for (l, *p), v in found.items() if l == lang and (l, *p) not in inside)
        out += [(lang, rank, phrase.decode(), *v) for rank, (_, _, phrase, v) in enumerate(own[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("support,most,shard", [(12, 2000, 48_000_000), (12, 20, 3000), (3, 2000, 1000), (1, 50, 3000)])
def test_collocations_equal_a_count_of_all_phrases(spark, monkeypatch, support, most, shard):
    monkeypatch.setattr(phrases, "SHARD", shard)
    monkeypatch.setattr(phrases, "SLICE", 700)
    rng = random.Random(4)
    known = "a A b é New York city of the x\ty \x0b of the city".split(" ")
    texts = ["".join(rng.choice(known) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\xa0"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts] + [(None, "en"), ("", None), (" .\n", "fr"), ("one two", "fr"), ("a " * 3000, "de")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, places int").repartition(5)
    got = phrases.collocations(spark, table, support, 5, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, got.collect())) == by_hand(rows, support, 5, most)


def test_texts_without_words_have_no_phrases(spark):
    table = spark.createDataFrame([(None, "en"), (" ", None)], "text string, lang string")
    assert phrases.collocations(spark, table).count() == 0 == phrases.collocations(spark, table.limit(0)).count()


def test_rare_phrases_are_not_kept(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrases, "run_dir", lambda spark, name: str(tmp_path))
    monkeypatch.setattr(phrases, "SHARD", 1000)
    # Made-up words: only "of the" is frequent, all others stand once.
    texts = [(" ".join(f"w{i}x{j} of the" for j in range(20)), "en") for i in range(100)]
    found = phrases.frequent_phrases(spark, spark.createDataFrame(texts, "text string, lang string").repartition(8), 20)
    assert {r.phrase: r.places for r in found.collect()} == {"of": 2000, "the": 2000, "of the": 2000}
    assert sum(spark.read.parquet(str(f)).count() for f in tmp_path.iterdir()) < 10
