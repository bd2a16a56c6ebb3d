"""Operators on web pages, vectors and word pieces, against brute force and on odd rows.  All pages are made up."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

sentencepiece = pytest.importorskip("sentencepiece")

from exposure.llm.components import connected_components
from exposure.llm.cover_tree import links_within, similar_vectors
from exposure.llm.html_text import extract_main_text, main_text
from exposure.llm.queries import sentence_pieces
from exposure.llm.sentence_pieces import decode, encode
from exposure.llm.vector_search import top_k

PAGE = """<!doctype html><html><head><title>T</title><script>if(a<b){"</p>"}</script></head><body><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies.</div><div class="wrap"><div class="post post-12"><h1>A &amp; b</h1><p>First <b>bold</b>
  word&nbsp;one<br>next line.<p>Second &lt;tag&gt; here.</p><ul><li>One<li>Two items</ul><form><input><p>Search</p></form></div>
<div class="sidebar-right"><p>Some text beside the article.</p></div><section id="comments"><p>Nice!</p></section></div><footer>foot</footer></body>"""
TEXT = "A & b\nFirst bold word one next line.\nSecond <tag> here.\nOne\nTwo items"


def test_main_text(spark):
    pages = [(i, u, h, "own") for i, (u, h) in enumerate([("http://a.example/1", PAGE), (None, PAGE), ("http://a.example/2", None), ("x", ""), ("//b", "<p>plain"), ("//b", "<<a b=')")])]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, main_text string")).orderBy("page_id").collect()
    assert [r.main_text for r in found] == [TEXT, TEXT, "", "", "plain", "<"]


def test_the_host_decides_where_the_article_is():
    page = '<body><div class="story"><p>A short story that the host keeps here.</p></div><div class="more"><p>Something longer that stands beside the story here.</p></div></body>'
    assert main_text(page, "body>div.story") == "A short story that the host keeps here."


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'id="search-results"'])
def test_a_wrapper_named_after_a_small_part_keeps_its_article(wrapper):
    page = f'<body><div {wrapper}><p>The article stands in this wrapper, with all its prose.</p><div class="sidebar"><p>A note beside it.</p></div></div></body>'
    assert main_text(page, None) == "The article stands in this wrapper, with all its prose."


def test_the_host_decides_whether_a_part_is_the_article(spark):
    story, reply = "<p>A story of some length is told here.</p>", "<p>A reply that a reader left below it.</p>"
    pages = [("//a/", f'<div class="post">{story * n}</div><div id="comments">{reply * m}</div>') for n, m in [(5, 1), (5, 1), (5, 1), (1, 4)]]
    found = extract_main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert all("story" in r.main_text and "reply" not in r.main_text for r in found)


@pytest.mark.parametrize("comments", [
    '<section id="comments"><h2>Replies</h2>{}</section>', '<div class="comments">{}</div>', '<div class="comments-area"><ol class="comment-list"><li>{}</ol></div>',
    '<ul class="user-comments">{}</ul>', '<div id="disqus_thread">{}</div>', '<article class="comment">{}</article>',
])
@pytest.mark.parametrize("template", [
    '<body><article class="post">{0}{1}</article></body>', '<body><div class="content has-comments">{0}</div>{1}</body>',
    '<html><body class="comments-open"><main><div class="story-text">{0}</div>{1}</main></body></html>',
])
def test_reader_comments_never_stay(spark, template, comments):
    """Short articles with comments six times as long, on every page of a host."""
    articles = [[f"Part {n} of story {page} is told in this paragraph." for n in range(2)] for page in range(6)]
    reply = comments.format("<p>A reader says something here, at quite some length.</p>" * 12)
    pages = [(page, "//a/", template.format("".join(f"<p>{p}</p>" for p in own), reply)) for page, own in enumerate(articles)]
    found = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {page: "\n".join(own) for page, own in enumerate(articles)}


@pytest.mark.parametrize("attributes", ["title=it's", "it's", 'title="a"b"', "title=a='b", "title = 'a > b'", 'title="a > b"/'])
def test_a_stray_quote_does_not_reach_past_its_tag(attributes):
    assert main_text(f"<p {attributes}>The first paragraph.</p><p>It's the second.</p>", None) == "The first paragraph.\nIt's the second."


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    links = [*rng.integers(0, 300, (150, 2)).tolist(), *[[i, i + 1] for i in range(1000, 1200)]]
    group = {x: x for pair in links for x in pair}
    for _ in range(200):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({(group[n], r) for n, r in found.items()}) == len(set(found.values()))
    assert len({group[n] for n in found}) == len(set(found.values()))


@pytest.mark.parametrize(("first", "second", "spread"), [(40, 30, 0.05), (300, 200, 0.02), (200, 0, 0.03), (1500, 0, 0.004)])
def test_cover_trees_find_every_link(first, second, spread):
    rng = np.random.default_rng(first)
    centres, n = rng.normal(size=(8, 16)), first + second
    rows = centres[rng.integers(0, 8, n)] + rng.normal(size=(n, 16)) * spread * rng.choice([1, 4, 8], n)[:, None]
    copies = rng.integers(1, 4, n)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.98
    if second:
        linked[:first, :first] = linked[first:, first:] = False
    links, group = links_within(rows[:first], rows[first:] if second else None, copies, 0.98)
    assert (links == linked @ copies).all()
    assert all((group[linked[i]] == group[i]).all() for i in range(n))


def test_similar_vectors_on_odd_rows(spark):
    rows = [(5, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 1), (1, [1.0, 0.0], 2), (2, [0.0, 0.0], 1), (6, None, 1), (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [1.0, None], 1), (10, [], 1)]
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(spark.createDataFrame(rows, "v long, e array<float>, l int"), "v", "e", "l").collect()}
    assert found == {5: (2, 3), 3: (2, 3), 4: (2, 3), **{i: (0, i) for i in (1, 2, 6, 7, 8, 9, 10)}}


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-3, 4, (400, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 40), (None, [1] * 40), (920, [1, 2])]
    found = top_k(spark.createDataFrame(rows, "v long, e array<long>"), "v", "e", F.col("v") % 20 == 0, k=7).toPandas()
    for i in range(0, 400, 20):
        score = values @ values[i]
        best = [j for j in np.lexsort((np.arange(400), -score)) if j != i][:7]
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["id"].tolist() == best and own["score"].tolist() == score[best].tolist()


def test_rows_that_repeat_an_id_are_searched_alike(spark):
    rows = spark.createDataFrame([(1, [5]), (1, [9]), (20, [1]), (20, [2])], "v long, e array<long>")
    found = top_k(rows, "v", "e", F.col("v") == 20, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.id, r.score) for r in found) == [(20, 1, 1, 9), (20, 1, 1, 18), (20, 2, 1, 5), (20, 2, 1, 10)]


def peak_mb(work):
    """The most memory that Python and numpy hold at once while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_many_close_vectors_take_little_memory():
    rng = np.random.default_rng(9)
    rows = np.ones((6000, 32)) + rng.normal(size=(6000, 32)) * 0.14
    found = []
    assert peak_mb(lambda: found.extend(links_within(rows, None, np.ones(6000, np.int64), 0.98))) < 600
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    assert (found[0] == (unit @ unit.T >= 0.98).sum(1)).all()


def test_pieces_match_the_library_and_decode(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["a  b", " a", "a ", "ﬁ x", "a\nb\tc", "", None, "  ", "é é 😀", "x" * 90 + " y", "▁x", "Hello there, the end.", "b" * 500]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in decode(encode(rows, model), model).collect():
        text = texts[row.doc_id] or ""
        assert row.piece_ids == library.encode(text) and row.text == text.replace("▁", " ")


def test_the_pieces_of_documents_are_decoded_too(spark, tmp_path):
    texts = ["a  b", "é é 😀", "", None, "Hello there, the end."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.decoded_crc32 for r in sentence_pieces(spark, str(tmp_path)).collect()}
    assert found == {i: zlib.crc32((text or "").encode()) for i, text in enumerate(texts)}
