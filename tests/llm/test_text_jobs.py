"""Operators on documents, against brute force on small rows made up for the tests."""

import json
import os
import random
import re
import zlib
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import (
    decontamination,
    html_extraction,
    language_id,
    license_scan,
    nearest_neighbours,
    ngram_join,
    packing,
    quality_classifier,
    secret_scan,
    text,
    token_counts,
    wrappers,
)
from shoplake.llm.tokenizer import WordTokenizer, default_tokenizer, read_definition

DOCUMENTS = "doc_id long, text string, source string, n int, k string"
#: Null, empty, blank, odd characters, a repeated row and a missing key.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "Don't 's <|endoftext|> é,—. K\x00x", "b"),
    (5, "one two", "b"), (5, "one two", "b"), (None, "no key here at all", "c"), (6, "a" * 5000, "c"),
    (7, "ONE TWO", "d"), (8, "<|ENDOFTEXT|> 日本語。12", "d"),
]


def frame(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], schema)


def words_of(n, seed, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def lower(t):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")


def test_token_counts_match_the_library(spark):
    rows = [*ODD, (9, " ".join(words_of(3000, 1)), "e")]
    tokenizer = WordTokenizer(read_definition(default_tokenizer()))
    got = token_counts.count_tokens(frame(spark, rows), default_tokenizer()).collect()
    want = [
        (k, len((t or "").encode()), len(tokenizer.encode([t or ""])[0])) for k, t, _ in rows
    ]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:3]) for r in got)
    assert [r.doc_id for r in got if r.over_limit] == [r.doc_id for r in got if r.n_tokens > 2048]


def test_packed_sequences_give_back_the_documents(spark):
    rows = [*ODD, *((10 + i, " ".join(words_of(50 + 37 * i, i)), "e") for i in range(30))]
    got = packing.pack_documents(frame(spark, rows), default_tokenizer(), size=256, ids=True).collect()
    tokenizer = WordTokenizer(read_definition(default_tokenizer()))
    want = sorted(str((k, [*tokenizer.encode([t or ""])[0], 1])) for k, t, _ in set(rows))
    documents = {}
    for r in got:
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length <= 256 and r.ids_crc32 == zlib.crc32(bytes(r.ids))
        documents.setdefault(r.doc_id, {})[r.start] = ids
    assert want == sorted(str((k, sum((v[s] for s in sorted(v)), []))) for k, v in documents.items())
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 256 + 1


def test_best_fit_closes_the_fullest_sequence():
    fit = packing.BestFit(10, 0, most_open=2)
    assert [fit.place(n) for n in (6, 7, 4, 8)] == [(0, 0), (1, 0), (0, 6), (2, 0)]
    assert fit.place(9) == (3, 0)  # a third open one: this fullest one is closed
    assert fit.place(1) == (2, 8)
    assert fit.place(3) == (1, 7)


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    rows = list(ODD)
    for i in range(240):
        if i % 3 and len(rows) > 20:
            own = draw.choice(rows[10:])[1].split()
            for _ in range(draw.randrange(1 + len(own) // 12)):
                own[draw.randrange(len(own))] = "changed"
        else:
            own = words_of(draw.choice([3, 5, 7, 9, 12, 30, 90, 300]), i)
        rows.append((100 + i, draw.choice([" ", "\n"]).join(own), "s"))
    sets = {}
    for k, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    keys = sorted(k for k in sets if k is not None and sets[k])
    for _ in keys:
        before = dict(root)
        for a, b in combinations(keys, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    got = ngram_join.near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id])
    kept = ngram_join.keep_one(frame(spark, rows)).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(k) for k in root if root[k] == k)


def test_repeated_keys_are_judged_by_each_text(spark):
    a, b, passage = (" ".join(words_of(60, i)) for i in range(3))
    rows = [(1, a, "s"), (2, a, "s"), (2, b, "s"), (2, b, "s"), (3, b, "s"), (4, None, "s"), (4, None, "s"),
            (3, passage, "s"), (None, passage, "s"), (None, a, "s")]
    kept = ngram_join.keep_one(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted([
        ("1", a), ("2", b), ("4", ""), ("4", ""), ("3", passage), ("None", passage), ("None", a)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id int, text string")
    left = decontamination.remove_contaminated(frame(spark, rows), benchmark).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in left) == sorted(
        (str(k), t or "") for k, t, _ in rows if t != passage)


def test_blocks_of_a_family_find_what_all_pairs_find(spark, monkeypatch):
    base = words_of(60, 7)
    rows = []
    for i in range(60):  # a long chain of texts, each a few words from the one before
        base = [*base]
        base[i] = f"new{i}"
        rows.append((i, " ".join(base), "s"))
    rows += [(100 + i, " ".join(words_of(60, i)), "s") for i in range(5)] + rows[:3]
    want = sorted(map(tuple, ngram_join.near_duplicates(frame(spark, rows)).collect()))
    assert len({r[2] for r in want if r[0] < 100}) == 1
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", 400)
    assert sorted(map(tuple, ngram_join.near_duplicates(frame(spark, rows)).collect())) == want


def test_benchmark_passages_match_brute_force(spark):
    items = [(1, " ".join(words_of(40, 1))), (2, "tiny Item"), (3, None), (4, ""), (None, "lone")]
    inside = items[0][1]
    rows = [
        *ODD, (20, f"x {inside.upper()} y", "s"), (21, " ".join(words_of(900, 2)) + " " + inside, "s"),
        (22, " ".join(inside.split()[:12]), "s"), (23, "a tiny, item. lone", "s"),
    ]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    got = decontamination.find_contamination(frame(spark, rows), benchmark).collect()
    texts = {k: t for k, t, _ in rows}
    for r in got:
        words, hit, seen = find(lower(texts[r.doc_id])), set(), set()
        for item, t in items:
            own = find(lower(t))
            n = min(13, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == own[i : i + n]:
                        hit.update(range(j, j + n))
                        seen.add(item)
        assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(seen)), r
        assert r.contaminated == (0 < len(hit) and 20 * len(hit) >= len(words))
    assert {r.doc_id: r.longest_match for r in got}[20] == 40
    left = decontamination.remove_contaminated(frame(spark, rows), benchmark)
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in got if not r.contaminated}
    assert left.columns == ["doc_id", "text", "source", "n", "k"]


def test_repeated_passages_make_rows_in_proportion_to_them():
    sentence = words_of(15, 3)
    items = [(str(i), " ".join([f"a{i}", *sentence, f"b{i}"])) for i in range(400)]
    vocabulary, searches = decontamination.prepare(items, 13)
    data = np.frombuffer(" x ".join([" ".join(sentence)] * 400).encode(), np.uint8)
    starts, ends, bounds = text.word_spans(data, np.array([0, len(data)]), text.ALPHANUMERIC)
    words = text.span_hashes(data, starts, ends)
    numbers = np.searchsorted(vocabulary, words) + 1
    numbers[vocabulary[np.minimum(numbers, len(vocabulary)) - 1] != words] = 0
    hit, found = decontamination.search_shard(numbers, bounds, searches)
    assert hit.sum() == 6000 and len(found) == 3 * 400  # 3 windows in 400 items, once
    assert max(decontamination.longest_matches(found)[1]) == 15


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(words_of(20, i))) for i in range(8)], "item_id int, text string")
    rows = [(i, " ".join(words_of(20, i) + words_of(20, i + 1)), "s") for i in range(7)]
    whole = decontamination.find_contamination(frame(spark, rows), items).collect()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 200)
    assert sorted(decontamination.find_contamination(frame(spark, rows), items).collect()) == sorted(whole)
    assert all(r.n_hit == 40 and r.n_items == 2 for r in whole)


def test_licenses(spark):
    rows = [
        *ODD, (20, "x\nReleased under the MIT-License, under  the mit license", "s"),
        (21, "This work is licensed under the GNU General Public License, version 3.", "s"),
        (22, "apache\nlicense the version of 2", "s"), (23, "CC BY-NC 4.0", "s"),
        (24, "# Redistribution and use in source\n# and binary forms, with or without\n# more", "s"),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    r = got[20]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) == (10, 2, 2, 6, "mit")
    assert (got[21].base_labels, got[21].labels) == ("", "gpl-3") and got[21].score >= 0.9
    assert (got[22].labels, got[22].score, got[22].first_word) == ("", 0.0, None)
    assert (got[23].labels, got[1].n_words, got[6].n_words) == ("cc-by-nc", 0, 1)
    assert (got[24].labels, got[24].n_base) == ("bsd", 0)


def test_notices_are_found_however_lines_break(spark):
    notice = "Permission is hereby granted,\nfree of charge, to any\n\nperson obtaining a copy"
    apart = " and so on it went for many more days ".join(notice.split())
    rows = [(1, notice, "s"), (2, f"{'x ' * 99}{notice.replace(chr(10), ' ')}{' y' * 99}", "s"), (3, apart, "s"),
            (4, "redistribution and\n\nuse in source and binary\nforms, with or\nwithout", "s")]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, rows)).collect()}
    assert got == {1: "mit", 2: "mit", 3: "", 4: "bsd"}


def test_secrets(spark):
    # The credentials are made up for this test.
    service = "ghp_" + "aB3" * 12
    rows = [
        *ODD, (20, 'é Token = "abcdef12" secret=abc; password: hunter22', "s"),
        (21, f"{'AKIA' + 'Q' * 16} and {'0a' * 12} {service}", "s"),
        *((30 + i, f"copied xoxb-{'Example0' * 3}", f"owner{i}") for i in range(5)),
    ]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, rows)).collect()}
    assert got[20].spans == "assign:2:19,assign:33:51" and got[20].n_assign == 2
    assert got[21].spans == f"access:0:20,hex:25:49,service:50:{50 + len(service)}"
    assert all(got[30 + i].spans == "" for i in range(5))  # many owners share it: an example
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame(spark, rows)).collect()}
    assert masked[21] == "[SECRET] and [SECRET] [SECRET]"
    assert masked[20] == 'é Token = "[SECRET]" secret=abc; password: [SECRET]'
    assert masked[1] is None and masked[30] == rows[12][1]


def test_a_token_that_one_owner_repeats_stays_secret(spark):
    # The token is made up for this test.
    token = "ghp_" + "xY7" * 12
    rows = [(i, f"copy {i} {token}", "one owner") for i in range(30)]
    assert {r.spans.split(":")[0] for r in secret_scan.scan_secrets(frame(spark, rows)).collect()} == {"service"}
    masked = secret_scan.mask_secrets(frame(spark, rows)).collect()
    assert sorted(r.text for r in masked) == sorted(f"copy {i} [SECRET]" for i in range(30))


def test_private_key_blocks_are_masked_whole(spark):
    # The keys are made up for this test.
    block = "-----BEGIN {0}-----\nProc-Type: 4,ENCRYPTED\n\n" + "MIIfake+/Q\n" * 9 + "-----END {0}-----"
    rsa, plain = block.format("RSA PRIVATE KEY"), block.format("PRIVATE KEY")
    rows = [(1, f"a {rsa} b", "s"), (2, f'secret: "{plain}" c', "s"), (3, "-----BEGIN PRIVATE KEY----- d", "s")]
    got = {r.doc_id: r.spans for r in secret_scan.scan_secrets(frame(spark, rows)).collect()}
    assert got == {1: f"private:2:{2 + len(rsa)}", 2: f"assign:0:19,private:9:{9 + len(plain)}", 3: ""}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(frame(spark, rows)).collect()}
    assert masked == {1: "a [SECRET] b", 2: 'secret: "[SECRET]" c', 3: rows[2][1]}


def test_quality_and_language_on_held_out_rows(spark):
    good, poor = ["der", "und", "haus", "baum", "grün"], ["###", "$$$", "buy!!", "win!!", "%%%"]
    rows, labels = [], []
    for i in range(300):
        draw = random.Random(i)
        own = good if i % 2 else poor
        rows.append((i, " ".join(draw.choice(own) for _ in range(40)), "de" if i % 2 else "xx"))
        labels.append((i, i % 2))
    docs = frame(spark, [*rows, (None, None, None), (999, "", None)])
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality_classifier.train(docs, known.where("doc_id < 200"))
    scores = {r.doc_id: r.quality_score for r in quality_classifier.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= scores[None] <= 1
    nothing = quality_classifier.train(docs, known.limit(0))
    assert {r.quality_score for r in quality_classifier.score(docs, nothing).collect()} == {0.5}

    languages = language_id.train(docs.where("doc_id < 200"), label="source")
    got = {r.doc_id: r for r in language_id.identify(docs, languages).collect()}
    assert all(got[i].lang_pred == ("de" if i % 2 else "xx") for i in range(200, 300))
    assert (got[None].lang_pred, got[999].lang_pred, got[999].score) == ("und", "und", 0.0)
    nothing = language_id.train(docs.limit(0), label="source")
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (0, rows[0][1], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest_neighbours.nearest_neighbours(df).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert set(got) == set(range(0, 3000, 20)) and all(len(g) == 20 for g in got.values())
    hits = 0
    for q in got:
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores.round(9)))[:20]) & set(got[q].values()))
    assert hits >= 0.9 * 20 * len(got)
    assert [got[120][r] for r in range(1, 21)] == [*range(100, 120), ]
    assert nearest_neighbours.nearest_neighbours(df.limit(0)).count() == 0


def test_trees_with_small_leaves_reach_nine_tenths_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "LEAF", 100)
    vectors = np.random.default_rng(5).normal(size=(2000, 12)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = nearest_neighbours.nearest_neighbours(df, every=50, k=10).collect()
    hits = 0
    for q in range(0, 2000, 50):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 400 and hits >= 360


def test_pages_without_marked_article(spark):
    page = "<body><div class=top>My site</div><ul><li><a href=/>Home</a><li><a>News</a></ul>" \
           "<div id=c{0}><h2>T{0}</h2><p>Text <b>{0}</b>x &amp; more<br>line</p></div>" \
           "<div class='cookie notice'>Accept</div><script>var a='</p>';</script></body>"
    marked = "<main><h1>A</h1><p>b<i>c</i>\n d<form>no</form><section class=comments>no</section></main> x"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)]
    rows += [(10, "http://m.example", marked), (11, None, None), (12, "bad", "<p"), (13, "x://y", "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in html_extraction.extract_text(df).collect()}
    assert got[3] == "T3 Text 3x & more line"
    assert (got[10], got[11], got[12], got[13]) == ("A bc d", "", "", "")


def read_site(pages):
    """The pages' texts through the wrapper learned from all of them."""
    learned = reduce(wrappers.join, (wrappers.describe(wrappers.parse(p)) for p in pages))
    extract = wrappers.Extractor(wrappers.load(wrappers.dump(learned)))
    return [extract(p) for p in pages]


def test_what_a_site_repeats_in_its_articles_is_left_out():
    page = "<article><h1><a href=/{0}>Title {0}</a></h1><p>Text {0}</p><p>more {0}</p>" \
           "<div class=x>Join our club today</div><ul><li><a>Next {0}</a></li></ul></article>"
    assert read_site([page.format(i) for i in range(4)]) == [f"Title {i} Text {i} more {i}" for i in range(4)]
    copies = read_site([page.format(1)] * 4)  # copies of one page don't tell what is repeated
    assert copies == ["Title 1 Text 1 more 1 Join our club today Next 1"] * 4


@pytest.mark.parametrize("page, text", [
    ("<body class=no-sidebar><article class='post comments-open'><p>a</p></article></body>", "a"),
    ("<body class='sidebar menu'><div id=c><p>a</p></div></body>", "a"),
    ("<div class=menu><main class=banner>a<div class=comments-area>b</div></main></div>", "a"),
    ("<div class=widget><article>a long one</article></div><p>c</p>", "a long one"),
    ("<article>a<div class=overflow-hidden>b</div><div class=share-buttons>c</div>"
     "<article class=comment>d</article></article><div class=related-posts><article>e</article></div>", "a b"),
])
def test_layout_names_drop_no_article(page, text):
    assert read_site([page]) == [text]


def test_long_flat_pages_keep_the_slots_at_their_end():
    def page(i):
        draw = random.Random(i)
        parts = [f"<{t} class={draw.choice('abcdefgh')}>{i} {n}</{t}>" for n in range(400)
                 for t in [draw.choice(["p", "div", "h2", "section"])]]
        return f"<body>{''.join(parts)}<div class=z>All rights kept</div><div class=y><a>Next {i}</a></div>"

    texts = read_site([page(i) for i in range(6)])
    assert texts == [" ".join(f"{i} {n}" for n in range(400)) for i in range(6)]


def test_deeply_nested_pages_keep_what_follows():
    page = f"<div><main>{'<div>' * 200}a{'</div>' * 200}<p>b</p></main></div><p>c</p>"
    assert wrappers.Extractor(wrappers.describe(wrappers.parse(page)))(page) == "a b"


def test_long_texts_come_whole():
    texts = pa.array(["é" * 3000, None, "ab cd", ""])
    assert [(row, len(data)) for row, data, _ in text.blocks(texts, 1000)] == [(0, 6000), (1, 5)]


@pytest.mark.parametrize("limit", [21, 64, 1000])
def test_pieces_of_a_text_hold_each_ngram_once(limit):
    draw = random.Random(limit)
    texts = ["".join(draw.choices("aé日😀 b", k=n)) for n in (300, 0, 2, 1500, 5)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    got = {}
    for n, hashes, bounds in text.ngram_hashes(data, offsets, (2, 5), limit):
        for i in range(len(texts)):
            got.setdefault((n, i), []).extend(hashes[bounds[i] : bounds[i + 1]].tolist())
    for (n, i), hashes in got.items():
        grams = [t.encode() for t in (texts[i][at : at + n] for at in range(len(texts[i]) - n + 1))]
        own = [text.SpanHasher(np.frombuffer(g, np.uint8))(np.array([0]), np.array([len(g)]))[0] for g in grams]
        assert hashes == own


def test_very_long_and_repeated_texts_score_like_short_ones(spark):
    # Made-up labels: texts of one word list are good, those of the other are poor.
    kinds = {1: "haus baum und der ", 0: "buy!! win!! $$$ ### "}
    rows = [(i, kinds[i % 2] * 10, "de" if i % 2 else "xx") for i in range(60)]
    rows += [(100 + i, kinds[i] * 90_000, None) for i in (0, 1)] + [rows[1], (None, kinds[1], None)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    quality = quality_classifier.score(docs, quality_classifier.train(docs, labels), keep=["doc_id"])
    languages = language_id.identify(docs, language_id.train(docs, label="source"))
    good, german = quality.collect(), languages.collect()
    assert len(good) == len(german) == len(rows)
    assert all((r.quality_score >= 0.5) == (r.doc_id is None or r.doc_id % 2 == 1) for r in good)
    assert all((r.lang_pred == "de") == (r.doc_id is None or r.doc_id % 2 == 1) for r in german)
    assert len({r.quality_score for r in good if r.doc_id == 1}) == 1


@pytest.mark.parametrize("operator", [
    lambda d: token_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d: packing.pack_documents(d, default_tokenizer()),
    ngram_join.near_duplicates, license_scan.scan_licenses, secret_scan.scan_secrets,
    secret_scan.mask_secrets, ngram_join.keep_one,
    lambda d: quality_classifier.score(d, quality_classifier.train(d, d.selectExpr("doc_id", "n quality"))),
    lambda d: language_id.identify(d, language_id.train(d, label="source")),
    lambda d: decontamination.remove_contaminated(d, d.selectExpr("k item_id", "text")),
])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_tokenizers_that_tell_letter_case_apart_are_refused(tmp_path):
    definition = read_definition(default_tokenizer())
    path = tmp_path / "cased.json"
    path.write_text(json.dumps(json.loads(definition) | {"normalizer": None}), encoding="utf-8")
    with pytest.raises(ValueError, match="letter case"):
        read_definition(str(path))
