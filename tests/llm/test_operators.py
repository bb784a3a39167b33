"""The corpus operators on small rows made up for these tests, odd ones included."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changelens.llm import cleaning, extraction, fingerprints, jaccard, language, mixing, packing, pseudonyms, sharding, tokens, topk, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_archives_keep_payloads_once_and_round_trip(spark):
    same = "<p>é</p>" * 300
    rows = spark.createDataFrame([(1, "u", same), (7, None, same), (7, "u", same), (3, "u\r\nx: y", "short"), (4, "u", "short"), (5, "u", None)], "key long, uri string, payload string")
    archives, folder = warc.archive_pages(spark, rows)
    got = warc.read_archives(archives, folder).toPandas()
    whole = got[got.payload_bytes == len(same.encode())]
    assert sorted(whole.record_type) == ["response", "revisit", "revisit"]
    assert whole[whole.record_type == "response"].payload.iloc[0].decode() == same
    assert set(whole[whole.record_type == "revisit"].refers_to) == {7} and whole.payload_digest.nunique() == 1
    assert set(got[got.payload_bytes < 1000].record_type) == {"response"} and len(got) == 6
    assert warc.page_records(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("width,share", [(4, (85, 100)), (5, (80, 100)), (1, (60, 100))])
def test_links_equal_a_comparison_of_all_pairs(spark, width, share):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three"]
    for size in (7, 12, 40, 120):
        for edits in (0, 0, 1, 1, 1, 2, 3, 5):
            words = base[:size]
            for at in random.integers(0, size, edits):
                words = [*words[:at], f"x{random.integers(50)}", *words[at + 1 :]]
            texts.append(" ".join(words))
    got = {r["doc_id"]: r for r in jaccard.link_documents(spark, docs(spark, texts), width, share).collect()}
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = [*range(len(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = docs(spark, [text, text + " end", "another text", None])
    kept = cleaning.one_of_each(spark, rows.union(rows.where("doc_id = 2")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3] and kept.columns == rows.columns


def test_pseudonyms_keep_format_and_links(spark):
    text = "card 4111 1111 1111 1111, not 4111111111111112, from 10.20.30.40 on 1984-02-29, not 1983-02-29; DE89370400440532013000 a.b@example.org"
    rows = docs(spark, [text, "again 4111111111111111", None, "", "no data 12 34"])
    got = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(rows.withColumn("n_replaced", F.lit("old")), "key").orderBy("doc_id").collect()]
    assert got[2:] == [(None, 0), ("", 0), ("no data 12 34", 0)] and got[0][1] == 5
    assert "4111111111111112" in got[0][0] and "not 1983-02-29" in got[0][0] and "@example.org" in got[0][0]
    for private in ("4111 1111 1111 1111", "10.20.30.40", "1984-02-29", "DE8937", "a.b@"):
        assert private not in got[0][0]
    card = got[1][0].split()[1]
    assert card in got[0][0].replace(" ", "")  # the same number, however it is written
    digits = [int(d) for d in card[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_feistel_is_a_permutation(spark):
    moved = spark.range(1000).select(pseudonyms.permute_digits("key", "t", F.lpad(F.col("id").cast("string"), 3, "0")).alias("d"))
    assert sorted(r["d"] for r in moved.collect()) == [f"{i:03}" for i in range(1000)]


def test_packing_is_gapless_and_complete(spark):
    rows = docs(spark, [None, "", "word " * 3000, "a\n b  c", *["some words here " * n for n in range(1, 60)]])
    got = packing.pack(spark, rows, capacity=128).toPandas()
    assert got.groupby("doc_id").length.sum()[0] == 1 and set(got.doc_id) == set(range(63))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 128
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 128) + 1


def test_packed_ids_are_the_tokenizer_s(spark):
    whole = Tokenizer.from_file(tokens.default_file())
    texts = [None, "It's  two\n\n spaces ", "an <|endoftext|> inside", " " * 50_000, "word " * 700]
    for r in packing.pack(spark, docs(spark, texts), capacity=512).collect():
        ids = [*whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2][r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def fewest(pieces, capacity, bins=()):
    """The fewest bins, by trying every place for every piece."""
    if not pieces:
        return len(bins)
    here = [fewest(pieces[1:], capacity, (*bins[:i], b + pieces[0], *bins[i + 1 :])) for i, b in enumerate(bins) if b + pieces[0] <= capacity and b not in bins[:i]]
    return min([*here, fewest(pieces[1:], capacity, (*bins, pieces[0]))])


def test_bins_equal_the_best_of_all_packings():
    random = np.random.default_rng(8)
    for _ in range(60):
        pieces = random.integers(1, 20, 8).tolist()
        kinds = packing.complete_bins(dict(Counter(pieces)), 20, effort=None)
        assert sorted(size for kind, times in kinds for size in kind * times) == sorted(pieces)
        assert sum(times for _, times in kinds) == fewest(pieces, 20) <= sum(times for _, times in packing.complete_bins(dict(Counter(pieces)), 20))


def test_bins_are_optimal_for_small_cases():
    assert sum(n for _, n in packing.complete_bins({6: 2, 4: 2, 5: 2}, 10)) == 3
    assert packing.complete_bins({}, 10) == []


def test_shards_move_only_into_a_new_one(spark):
    got = sharding.text_shards(docs(spark, [None, "", *map(str, range(2000))]), 10).toPandas()
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {10} and 100 < len(moved) < 280
    assert all(sorted(g) == [*range(len(g))] for _, g in got.groupby("shard").slot)


def test_top_k_equals_all_scores(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 8)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 8), (1000, [1.0])]
    got = topk.top_k(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5)
    scores = np.floor(256 * vectors).astype(int) @ np.floor(256 * vectors).astype(int).T
    want = [(q, n + 1, i, scores[q, i]) for q in range(0, 300, 50) for n, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:5])]
    assert sorted(map(tuple, got.collect())) == want


def test_languages_of_held_out_texts(spark):
    words = {"en": "the house and that which with there", "de": "das haus und nicht durch über zwischen"}
    random = np.random.default_rng(2)
    rows = [(i, " ".join(random.permutation(words[lang].split())), lang) for i in range(100) for lang in [("en", "de")[i % 2]]]
    rows += [(200, None, "en"), (201, "12 + 3", "en"), (202, "the house", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.document_languages(table).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:100]) and got[200] == got[201] == "und" and got[202] == "en"
    assert language.with_language(table).count() == 101


def test_mix_meets_targets(spark):
    rows = docs(spark, ["w " * (1 + i % 7) for i in range(3000)], "a").union(docs(spark, ["w"] * 1000, "b")).union(docs(spark, [None, "w"], None))
    got = mixing.mix_report(rows).toPandas()
    for _, part in got.groupby("source_size"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 8
    assert (got.taken <= 3 * got["size"]).all() and (got.target <= 3 * got.source_size + 1e-6).all()
    assert mixing.mixed(rows).columns == rows.columns


def test_fingerprints_tell_versions_from_others(spark):
    texts = [" ".join(f"w{i}-{j}" for j in range(200)) for i in range(5)]
    got = fingerprints.edited_fingerprints(docs(spark, [*texts, texts[4], None])).toPandas().set_index("doc_id")
    assert (got.near_edited[:4] > 0.2).all() and (got.near_next[1:4] < 0.1).all() and got.near_next[5] == 1
    assert got.fingerprint[4] == got.fingerprint[5] and got.n_chars[6] == 0


def test_main_text_follows_the_host(spark):
    page = '<html><body><nav><a href="/">Home</a></nav><div class="post-{i}"><h1>T &amp; t</h1><p><b>One\n two<br>three<p>Four</div><div class="comments"><p>{noise}</p></div><script>x="</p>"</script></body>'
    rows = [(i, "http://h.example/x", page.format(i=i, noise="noise " * 50)) for i in range(3)] + [(3, None, None), (4, "", "plain")]
    got = {r["page_id"]: r["text"] for r in extraction.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "T & t\n\nOne two three\n\nFour"), 3: "", 4: "plain"}


@pytest.mark.parametrize(
    "page",
    [
        '<div class="has-sidebar"><article>{text}</article><div class="sidebar"><p>Other</div></div>',
        '<div class="content-sidebar-wrap"><div class="content">{text}</div><div class="sidebar"><p>Other</div></div>',
        '<div class="widget"><main>{text}</main><p>Other</div>',
        '<form id="search-form"><div>{text}</div></form><div class="comments"><p>{noise}</div>',
        '<article>{text}</article><div id="comments"><article class="comment-body"><p>{noise}</article></div>',
    ],
)
def test_names_around_an_article_do_not_hide_it(page):
    text = '<h1>Title</h1><p>Some text of the article<h2 id="side-effects">Side effects</h2><p>None'
    want = "Title\n\nSome text of the article\n\nSide effects\n\nNone"
    assert extraction.main_text(page.format(text=text, noise="noise " * 50), None) == want


def test_sections_of_an_article_are_not_judged_by_their_titles():
    page = '<article><p>Text<section id="related-work"><h2>Related work</h2><p>Much</section><section id="comments"><p>Other</section></article>'
    assert [text for _, text, *_ in extraction.blocks(page)] == ["Text", "Related work", "Much"]


@pytest.mark.parametrize(
    "page",
    [
        '<article><h1>Title</h1><p>{lead}</p><div class="body"><p>{long}</div></article><div><a href="/">More</a></div>',
        '<main><h1>Title</h1><article><p>{lead}</p><div class="w-1/2"><p>{long}</div></article></main><p>Imprint',
        '<div class="page"><h1>Title</h1><div class="intro"><p>{lead}</div><div class="body"><p>{long}</div></div><div><a href="/">More</a></div>',
    ],
)
def test_main_text_is_the_whole_article(spark, page):
    lead, long = "lead " * 20, "long " * 200
    rows = [(i, "http://h.example/x", page.format(lead=lead, long=long)) for i in range(2)]
    got = extraction.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in got] == [f"Title\n\n{lead.strip()}\n\n{long.strip()}"] * 2


def test_scattered_edits_leave_long_texts_alike(spark):
    words = [f"w{i}" for i in range(1600)]
    edited = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]
    rows = docs(spark, [" ".join(t) for t in (words[:127], words[:256], edited, words)])
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(rows).collect()}
    assert got[3]["near_next"] > 0.4 and got[1]["near_next"] > 0.35 and got[2]["near_next"] < 0.2


def test_likeness_equals_a_comparison_of_the_sets():
    random = np.random.default_rng(6)
    sides, want = ([], []), []
    for size, new in [(0, 0), (0, 3), (5, 0), (40, 3), (100, 12), (100, 100), (300, 2), (300, 600), (1500, 40), (20_000, 20_000)] * 5:
        own = random.integers(-(2**62), 2**62, size)
        other = np.concatenate([own[: max(0, size - new)], random.integers(-(2**62), 2**62, new)])
        for side, values in zip(sides, (own, other)):
            side.append(values)
        want.append(len({*own} & {*other}) / len({*own} | {*other}) if size or new else 1.0)
    a, b = (fingerprints.Digests(np.concatenate(side), np.array([*map(len, side)])) for side in sides)
    assert fingerprints.likeness(a, b).tolist() == pytest.approx(want)


def test_fingerprints_are_smaller_than_long_texts(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    long, short = (len(r["fingerprint"]) for r in fingerprints.edited_fingerprints(docs(spark, [text, "short"])).orderBy("doc_id").collect())
    assert 2 * short < long < len(text) / 5
    assert fingerprints.edited_fingerprints(docs(spark, ["x"]).limit(0)).count() == 0


def test_cards_beside_other_numbers_are_replaced(spark):
    # Well-known test numbers, no real cards.
    texts = ["4111 1111 1111 1111 123", "4111111111111111 12/27", "12 4111111111111111", "12 34 56 4111-1111-1111-1111", "4111 1111 1111 1111 5500 0000 0000 0004", "4111 1111 1111 1112 123"]
    got = [(r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert [n for _, n in got] == [1, 1, 1, 1, 2, 0] and got[5][0] == texts[5]
    assert not any("1111111111" in text.replace(" ", "").replace("-", "") for text, _ in got[:5])
    assert got[0][0].endswith(" 123") and got[1][0].endswith(" 12/27") and got[2][0].startswith("12 ") and got[3][0].startswith("12 34 56 ")


def test_archives_are_rewritten_in_several_tasks(spark):
    rows = spark.range(80).repartition(8).select(F.col("id").alias("key"), F.lit("u").alias("uri"), F.col("id").cast("string").alias("payload"))
    archives, _ = warc.archive_pages(spark, rows)
    assert archives.count() == 8 and len(archives.inputFiles()) > 1


def test_clashing_columns_keep_their_values(spark):
    rows = docs(spark, ["the house 4111111111111111"] * 3).select("*", *[F.lit("own").alias(c) for c in ("found", "_found", "new", "size", "target", "copies", "source_size", "own")])
    stages = (cleaning.known_language, cleaning.one_of_each, cleaning.pseudonymised, cleaning.mixed_sources)
    for stage in stages:
        got = stage(spark, rows, "").collect()
        assert got and all(r[rows.columns.index(c)] == "own" for r in got for c in rows.columns[5:]) and list(got[0].asDict()) == rows.columns


def test_pseudonyms_in_documents_follow_their_texts(spark):
    rows = docs(spark, ["card 4111 1111 1111 1111", "none", None]).withColumn("n_chars", F.lit(7).cast("long"))
    got = {r["doc_id"]: r for r in cleaning.pseudonymised(spark, rows, "").collect()}
    assert got[0]["n_chars"] == len(got[0]["text"]) and "4111 1111 1111 1111" not in got[0]["text"]
    assert (got[1]["text"], got[1]["n_chars"], got[2]["text"]) == ("none", 7, None)


LONG = {"digits": "7" * 1_000_000, "spaces": " " * 1_000_000, "letters": "ab" * 500_000, "numbers": "12 " * 333_000, "domains": "a@b" + ".c" * 300_000}


@pytest.mark.parametrize("name", LONG)
def test_very_long_texts(spark, name):
    rows = docs(spark, [LONG[name], "the house"])
    assert jaccard.link_documents(spark, rows).count() == 2
    assert language.document_languages(rows).count() == 2
    assert packing.pack(spark, rows).where("doc_id = 0").agg(F.sum("length")).first()[0] > 1000
    assert mixing.mix_report(rows).count() == 2
    got = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert len(got[0]) > 1000 and got[1] == "the house"


def test_a_card_before_a_number_and_a_hyphen_is_replaced(spark):
    # A well-known test number, no real card.
    got = pseudonyms.pseudonymise(docs(spark, ["4111 1111 1111 1111 12-x", "4111111111111111-"]), "key").collect()
    assert [r["n_replaced"] for r in got] == [1, 1]


def test_marks_beyond_the_basic_plane_are_no_letters(spark):
    rows = docs(spark, ["the house", "🙂🙂 🙂", "𐐨𐐩𐐪"])
    assert [r["lang_pred"] for r in language.document_languages(rows).orderBy("doc_id").collect()][1] == "und"
    assert len(language.triples("𐐨𐐩𐐪")[0]) > 0


def test_a_repeated_query_is_asked_once(spark):
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [0.1, 1.0])]
    got = topk.top_k(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5)
    assert [(r["rank"], r["vec_id"]) for r in got.orderBy("rank").collect()] == [(1, 1), (2, 2)]
