"""Embeddings against all pairs, pages against written-out texts, languages on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import embeddings, html_text, language

VECTORS = "vec_id long, embedding array<float>, label int, code string, size string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y") for i, (v, label) in enumerate(rows)], VECTORS)


@pytest.fixture(scope="module")
def vector_rows():
    draw = np.random.default_rng(2)
    rows = [(None, 1), ([0.0] * 16, 1), ([None] * 16, 1), ([float("nan")] * 16, 1), ([float("inf")] + [1.0] * 15, 1), ([], 1)]
    for label in (1, 2, None):
        for _ in range(12):
            centre = draw.standard_normal(16)
            for _ in range(8):
                rows.append(((centre + 0.12 * draw.standard_normal(16)).tolist(), label))
    same = draw.standard_normal(16).tolist()
    return [*rows, (same, 1), (same, 1), ([3 * x for x in same], 1), (same, 2), ([1.0, 2.0], 1), ([1.0, 2.1], 1)]


@pytest.mark.parametrize("chunk", [embeddings.CHUNK, 5])
def test_near_vectors_equal_all_pairs(spark, vector_rows, monkeypatch, chunk):
    monkeypatch.setattr(embeddings, "CHUNK", chunk)

    def unit(values):
        if not values or None in values or not np.isfinite(values).all() or not np.any(values):
            return None
        values = np.array(values, dtype=np.float32).astype(np.float64)
        return values / np.linalg.norm(values)

    units = [unit(v) for v, _ in vector_rows]
    linked = {i: set() for i in range(len(units))}
    for a in range(len(units)):
        for b in range(a):
            same_label = vector_rows[a][1] is not None and vector_rows[a][1] == vector_rows[b][1]
            if same_label and units[a] is not None and units[b] is not None and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.93:
                linked[a].add(b)
                linked[b].add(a)
    rows = {r.vec_id: r for r in embeddings.near_duplicates(vectors(spark, vector_rows)).collect()}
    pairs = sum(map(len, linked.values()))
    assert len(rows) == len(vector_rows) and pairs > 300
    found = sum(r.n_links for r in rows.values())
    assert 0.99 * pairs <= found <= pairs
    for i, others in linked.items():
        assert rows[i].n_links <= len(others) and rows[i].kept == (rows[i].component_id == i)
        assert others or rows[i].component_id == i


def test_no_vectors(spark):
    assert embeddings.near_duplicates(vectors(spark, [])).count() == 0
    assert [r.n_links for r in embeddings.near_duplicates(vectors(spark, [(None, None)])).collect()] == [0]


# Made-up pages: one with semantic elements and stray tags, one built of named containers.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><!-- ad --><div class="ad">Buy now, it is cheap.</div>
<article><header><h1>The  title &amp; more</h1></header><p><b>First paragraph,<br>of two lines.<p>Short.</p><p>Third &lt;one&gt; with
white&nbsp;space.</p><form><label>Mail</label><input></form><section id="comments"><p>Great article, thank you so much for it!</p></section></article>
<aside><p>You may also like this long and winding story.</p></aside><footer>&copy; 2020</footer>"""
CONTAINERS = """<div class="top-menu"><a>Home</a> <a>News</a></div><div id=cookie-notice>We use cookies. Please accept them all right now.</div>
<div class="post"><h2>Heading</h2><p>A paragraph with some words, and a full stop.</p><p>Ok.</p></div><div class=comments><p>Nice text.</p></div>"""


def test_main_text(spark):
    pages = [PAGE, CONTAINERS, None, "", "<p>", "plain text", "<div>" * 3000 + "deep text" + "</div>" * 3000]
    rows = spark.createDataFrame([(i, None if i == 1 else "u", page, "x") for i, page in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in html_text.extract(rows).collect()}
    assert found[0].text == "The title & more\nFirst paragraph, of two lines.\nShort.\nThird <one> with white space."
    assert found[1].text == "Heading\nA paragraph with some words, and a full stop.\nOk."
    assert [found[i].text for i in (2, 3, 4, 5, 6)] == ["", "", "", "plain text", "deep text"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert html_text.extract(rows.where("page_id < 0")).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article>{}</article><div class="sidebar"><article>Other news.</article></div></div>',
    '<div class="layout with-sidebar"><main>{}</main><div class="sidebar">Other news.</div></div>',
    '<div class="layout with-sidebar"><div>{}</div><div class="sidebar">Other news.</div></div>',
    '<div id="page-sidebar-left"><article>{}</article><aside><article>Other news.</article></aside></div>',
    '<div><article>{}</article><div class="comments"><article>I disagree.</article></div></div>'])
def test_the_frame_of_a_page_does_not_hide_its_article(page):
    paragraphs = ["The first paragraph of this article tells what happened.", "The second one tells why."]
    found = html_text.main_text("<body>" + page.format("".join(f"<p>{x}</p>" for x in paragraphs)) + "</body>", np.array([-0.2, 1, -0.2, 0.2, 0]))
    assert found == "\n".join(paragraphs)


def test_minimum_cut_equals_the_best_labelling():
    chosen = random.Random(3)
    for _ in range(200):
        count = chosen.randint(1, 7)
        odds = [chosen.uniform(-3, 3) for _ in range(count)]
        edges = [(a, b, chosen.uniform(0, 2)) for a in range(count) for b in range(a) if chosen.random() < 0.5]

        def cost(content):
            return (sum(abs(x) for x, c in zip(odds, content) if c == (x > 0))
                    + sum(w for a, b, w in edges if content[a] != content[b]))

        best = min(cost([bool(bits >> i & 1) for i in range(count)]) for bits in range(1 << count))
        assert cost(html_text.minimum_cut(odds, edges)) == pytest.approx(best)


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "<s>"]
    chances = np.array([[0.1, 0.2], [0.2, 0.1], [0.1, 0.1], [0.3, 0.2], [0.1, 0.2], [0.1, 0.1], [0.1, 0.1]])
    chance_of = dict(zip(pieces[:-1], chances))

    def total(text):
        return np.ones(2) if not text else sum(chance_of[p] * total(text[len(p):]) for p in chance_of if text.startswith(p))

    scorer = language.WordScorer(language.LanguageModel(["x", "y"], pieces, chances))
    for words in (["ab"], ["a", "abab", "bba"], ["ab", "abba", "abba"]):
        assert scorer.texts([" ".join(words)])[0] == pytest.approx(sum(np.log(total("▁" + w)) for w in words))


def test_held_out_languages(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(10**6, None, "en"), (10**6 + 1, "", None), (10**6 + 2, "12 34 !", "en"), (10**6 + 3, "x" * 300_000, None)],
                                documents.schema)
    rows = {r.doc_id: r for r in language.identify_held_out(documents.union(odd)).collect()}
    known = {r.doc_id: r.lang for r in documents.collect()}
    held_out = [i for i in known if rows[i].held_out]
    assert 0.25 < len(held_out) / len(known) < 0.42
    assert sum(rows[i].lang_pred == known[i] for i in held_out) >= 0.98 * len(held_out)
    assert [rows[10**6 + i].lang_pred for i in range(3)] == ["und"] * 3 and len(rows) == len(known) + 4
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in language.identify_held_out(odd.where("lang is null")).collect()} == {"und"}
