"""Main texts of pages made up for the tests, through the template of their site."""

import random
from functools import reduce

import pytest

from shoplake.llm import html_extraction, wrappers


def read_site(pages):
    learned = reduce(wrappers.join, (wrappers.describe(wrappers.parse(p)) for p in pages))
    extract = wrappers.Extractor(wrappers.load(wrappers.dump(learned)))
    return [extract(p) for p in pages]


@pytest.mark.parametrize("page, text", [
    ("<article><p title='a hidden gem'>a</p><p hidden>b</p><p style='display: none'>c</p></article>", "a"),
    ("<article><p data-id=share>a</p><p class=share>b</p></article>", "a"),
    ("<article><h2 id=navigation>Steering</h2><p>a</p><h2 id=comments>Comments in code</h2><p>b</p></article>",
     "Steering a Comments in code b"),
    ("<article><section id=share><p>Sharing files</p></section><div id=comments><p>Nice!</p></div></article>",
     "Sharing files"),
    ("<div id=menu>x</div><div id=post><p>a</p></div><div id=comments>b</div>", "a"),
    # The comments are articles, the article is none.
    ("<div id=post><p>short</p></div><section class=comments><article><p>a much longer comment</p></article></section>",
     "short"),
    ("<div id=post><p>short</p></div><article class=comment><p>a much longer comment</p></article>", "short"),
])
def test_names_and_attributes(page, text):
    assert read_site([page]) == [text]


def test_headings_that_every_article_has_stay_with_their_text():
    page = "<article><h1>Pie {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</li></ul><h2>Method</h2><p>Stir {0}.</p>" \
           "<h2>Read more</h2><ul><li><a>Cake {0}</a></li></ul></article>"
    assert read_site([page.format(i) for i in range(5)]) == [
        f"Pie {i} Ingredients {i} eggs Method Stir {i}." for i in range(5)]


def test_one_paragraph_of_links_leaves_the_others():
    page = "<body><ul><li><a>Home</a></li></ul><div><p>One {0}.</p><p>Two {0}.</p><p><a>A long list of sources {0}</a></p></div>"
    for i, text in enumerate(read_site([page.format(i) for i in range(5)])):
        assert text.startswith(f"One {i}. Two {i}.")


@pytest.mark.parametrize("inner", ["<nav>menu</nav>", "<form>field<div>more</div></form>", "<div class=menu>menu<p>x</div>"])
def test_menus_and_forms_stay_out_at_any_depth(inner):
    page = f"<article>{'<div>' * 150}a{inner}b{'</div>' * 150}<p>c</p></article>"
    assert read_site([page]) == ["a b c"]
    unclosed = f"<article>{'<div>' * 150}a<form>field</div>b{'</div>' * 149}<p>c</p></article>"
    assert read_site([unclosed]) == ["a b c"]


def test_alignment_is_as_long_as_possible():
    draw = random.Random(8)
    for n in (0, 1, 5, 30, 300):
        a, b = ([draw.choice("abcde") for _ in range(n + draw.randrange(4))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                lengths[i + 1][k + 1] = lengths[i][k] + 1 if x == y else max(lengths[i][k + 1], lengths[i + 1][k])
        found = wrappers.matches(a, b)
        assert len(found) == lengths[-1][-1] and all(a[i] == b[k] for i, k in found)
        assert all(i < j and k < m for (i, k), (j, m) in zip(found, found[1:]))


def test_no_pages_and_repeated_rows(spark):
    page = "<article><p>a</p></article>"
    rows = [(1, "http://x.example", page, "k"), (1, "http://x.example", page, "k"), (2, None, "é" * 2_000_000, "k")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    got = html_extraction.extract_text(df).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, 1), (1, 1), (2, 2_000_000)]
    assert html_extraction.extract_text(df.limit(0)).collect() == []
