"""Main text of made-up pages, and nearest vectors against all inner products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from ledgerlens.llm.main_text import extract, extract_pages
from ledgerlens.llm.topk import nearest_vectors

PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="post-{n}"><h1>Title {n}</h1><p>First  <b>bold</b> text &amp; more,
long enough to be an article {n}.<p>Second &eacute;l&#233;ment<script>var x = "<p>no</p>";</script> here.</div>
<div class="comments"><p>Nice post, thank you very much indeed</p></div><footer>Imprint</footer></body></html>"""


def test_main_text(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n), n) for n in range(5)] + [
        (5, None, PAGE.format(n=5), 0), (6, "https://a.example/x", None, 0), (7, "no host", "", 0), (None, "https://b.example", "only text", 0)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host int"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    for n in range(6):
        assert texts[n] == f"Title {n}\nFirst bold text & more, long enough to be an article {n}.\nSecond élément here."
    assert (texts[6], texts[7], texts[None]) == ("", "", "only text")
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_an_article_inside_a_wrapper_named_like_a_menu():
    story = "<h1>Title</h1><p>A story that is long enough to be the article of the page.</p>"
    text = "Title\nA story that is long enough to be the article of the page."
    menu = "<nav><a href=/>Home</a></nav><div class=comments><article><p>Nice</p></article></div>"
    for page in (
            f'<div class="right-sidebar">{menu}<article>{story}</article></div>', f'<div id="search-page">{menu}<div>{story}</div></div>',
            f"<form>{menu}<div class=widget><main>{story}</main></div></form>", f"<p>Skip</p><div class=comments-open><article>{story}</article></div>"):
        assert extract(f"<body>{page}<footer>Imprint</footer></body>", None) == text
    comments = "<p>A comment that is much longer than the story is.</p>" * 9
    for tag in ("div", "article"):
        assert extract(f"<body><div>{story}</div><div class=comments><{tag}>{comments}</{tag}></div></body>", None) == text


def test_nearest_vectors(spark):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(15)] + [(3, None), (4, [None] * 8), (5, [math.nan] * 8), (20, [math.inf] * 8), (40, [0.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    whole = [
        (r["vec_id"], [math.floor(1024 * x) for x in r["embedding"]]) for r in frame.collect()
        if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected = []
    for q, (i, x) in enumerate(whole):
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), j) for k, (j, y) in enumerate(whole) if k != q)
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:10], 1)]
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
