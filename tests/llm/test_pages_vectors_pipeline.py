"""Page texts, nearest vectors and the corpus pipeline over small rows made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from aerofold.llm import html, neighbours

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site name</header><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div id="sidebar"><p>Popular today</p></div>
<article><h1>A  heading</h1><p><b>First &amp; foremost<br>a text that goes on for a while, as articles do.
<p>Second paragraph with a <a href="/x">link</a> in it.</p><div class="ad">Buy this</div>
<ul><li>one point<li>another point</ul><form><p>Subscribe</p></form></article>
<section class="comments"><p>Reader: nice</p></section><script>var a = "</p>";</script><footer>&copy; 2024</footer></body></html>"""


def test_article_without_furniture(spark):
    want = ("A heading\n\nFirst & foremost a text that goes on for a while, as articles do.\n\n"
            "Second paragraph with a link in it.\n\none point\n\nanother point")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain &lt; text"), (5, "u", "<div>" * 5000 + "deep"),
            (6, "u", PAGE.replace("article>", "div>"))]
    got = {r.page_id: (r.text, r.n_chars) for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    texts = {1: want, 2: "", 3: "", 4: "plain < text", 5: "deep", 6: want}
    assert got == {k: (t, len(t)) for k, t in texts.items()}


@pytest.mark.parametrize("wrapper", ['class="content-sidebar-wrap"', 'class="page has-sidebar"', 'id="main-header-share"'])
def test_wrapper_named_like_furniture_keeps_the_article(wrapper):
    text = "A text that goes on for a while, as articles do. " * 4
    body = (f'<{{0}}><h1>Title</h1><p>{text}</p><p>{text}</p></{{0}}><div class="sidebar"><p>Popular today</p></div>'
            f'<div class="comments"><p>{text}</p></div>')
    want = "\n\n".join(["Title", text.strip(), text.strip()])
    for tag in ("article", "main", "div"):
        assert html.main_text(f"<body><div {wrapper}>{body.format(tag)}</div></body>") == want
    # Furniture stays hidden, however long, beside an article.
    assert html.main_text(f'<body><article><p>Short.</p></article><div class="sidebar"><p>{text}</p></div></body>') == "Short."
    assert html.main_text(f'<article><div {wrapper}><p>{text}</p></div></article>') == text.strip()


def test_all_parts_of_a_page_without_article():
    long = ("A text that goes on for a while, as articles do. " * 7)[:300].strip()
    menu = "<div><a href=/a>One</a> <a href=/b>Two</a> <a href=/c>Three</a></div>"
    for n in (2, 3):
        parts = [[f"Part {i}", *(f"{i}{k} {long}" for k in range(4))] for i in range(n)]
        sections = "".join(f"<div><h2>{h}</h2>{''.join(f'<p>{p}</p>' for p in ps)}</div>" for h, *ps in parts)
        want = "\n\n".join(x for part in parts for x in part)
        for page in (f"<body>{menu}<div>{sections}</div></body>", f"<body>{menu}{sections}{menu}</body>"):
            assert html.main_text(page) == want
    items = [f"{i} {long[:98]}".strip() for i in range(10)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    page = f"<body>{menu}<div><h1>Title</h1><p>1 {long}</p><p>2 {long}</p>{listed}<p>The end.</p></div></body>"
    assert html.main_text(page) == "\n\n".join(["Title", f"1 {long}", f"2 {long}", *items, "The end."])


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)).round(3)
    vectors[100:400] = vectors[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] + [1.0] * 11), (1200, [1.0, 2.0])]
    usable = neighbours._usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert usable.count() == 901
    found = neighbours.search(neighbours.index(usable, 3), usable.where("vec_id % 50 = 0"), 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        likeness = (unit @ unit[q]).round(12)
        order = [i for i in np.lexsort((np.arange(900), -likeness)) if i != q][:5]
        hits += len({*order} & {*got[q]})
    assert hits >= 0.9 * 5 * 18 and got[150] == [100, 101, 102, 103, 104] and 1200 not in got
    twice = usable.union(usable.where("vec_id in (50, 101, 150)"))
    assert {*neighbours.search(neighbours.index(twice, 3), twice.where("vec_id % 50 = 0"), 5).collect()} == {*found}
    empty = usable.where("false")
    assert neighbours.search(neighbours.index(empty, 1), empty, 5).count() == 0


def test_blocks_of_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 5)
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(200, 4)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(neighbours.stored(neighbours.index(vectors, 4), "graphs"), vectors, 5)
    assert len(found.collect()) == 1000
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_pipeline_stages_keep_the_columns(spark, data_root, name):
    folder = os.path.join(data_root, name)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert after.columns == docs.columns and after.count() > 0.5 * docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
