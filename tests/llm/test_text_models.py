"""Page text, language and quality: hand-worked pages and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendforge.llm import html_text, language_id, quality, queries

# A made-up page with every kind of furniture around and inside its article.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
<header>Site</header><nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">Cookies!</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>ly\n  spaced&nbsp;text.<br>Next line.<div class="ad">Buy</div>
<p>Last&#33;</p><form>Name <input></form><section class="comments"><p>Nice post</p></section></article>
<aside>More</aside><footer>&copy; us</footer>"""


def test_article_without_furniture():
    assert html_text.main_text(PAGE) == "A & B First boldly spaced text. Next line. Last!"


def test_article_inside_main_is_the_text():
    page = "<main><article><p>The story.</p><article>A comment</article></article></main>"
    assert html_text.main_text(page) == "The story."


@pytest.mark.parametrize(
    "html",
    [
        "<article><p class=ad>Buy<p>The story.</article>",
        "<article><ul><li class=share>Send<li>The story.</ul></article>",
        "<article><div><form>Name</div><p>The story.</p></article>",
        "<article><div class='content has-sidebar'><p>The story.</p></div></article>",
        "<div class=sidebar><article>Card</div><article><p>The story.</p></article>",
    ],
)
def test_furniture_ends_where_its_element_does(html):
    assert html_text.main_text(html) == "The story."


@pytest.mark.parametrize("html", [None, "", "<nav>Menu</nav>", "<!-- only -->"])
def test_pages_without_main_text(html):
    assert html_text.main_text(html) == ""


def test_plain_page_keeps_its_dense_stretch():
    body = "".join(f"<div>{'Words of a real paragraph here. ' * 4}</div>" for _ in range(5))
    links = "<div><a href=a>One</a> <a href=b>Two</a></div>" * 4
    assert html_text.main_text(links + body + links).count("real paragraph") == 20
    assert "One" not in html_text.main_text(links + body + links)


STORY = "".join(f"<p>{'Words of a real paragraph here. ' * 4}</p>" for _ in range(4))


@pytest.mark.parametrize(
    "html, others",
    [
        (f"<form><div>Site</div><div>{STORY}</div><input></form>", ["Site"]),
        (f"<div class='page-header-wide'><h1>Title</h1>{STORY}<div class=ad>Buy this</div></div>", ["Buy"]),
        (f"<div class='elementor-widget'><p>Title</p></div><div class='elementor-widget'>{STORY}</div>", []),
        (f"<div>{STORY}</div>" + "<article><h2>Card</h2><p>Another story of ours.</p></article>" * 3, ["Card", "ours"]),
        (f"<div>{STORY}<div class=ad>Buy</div><p>Short end.</p><div class=ad>Buy</div><p>Bye.</p></div>", ["Buy"]),
        (f"<div>Site name</div><div><h1>Title</h1>{STORY}</div><div>Copyright us</div>", ["Site", "Copyright"]),
        (f"<article><p>The story.</p></article><div class=comments>{'<p>I think so too.</p>' * 50}</div>", ["think"]),
    ],
)
def test_common_layouts(html, others):
    text = html_text.main_text(f"<html><body><nav><a href=x>Home</a></nav>{html}</body></html>")
    assert text.count("real paragraph") == html.count("real paragraph")
    assert all((word in text) == (word in html) for word in ("Short end.", "Bye.", "The story."))
    assert not any(word in text for word in others)


def test_odd_rows_of_pages(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    rows = [(1, None, None, "x", 5), (2, "u", "", "x", 5), (2, "u", "<p>Same 𝕏", "x", 5), (3, "u", "<p>é" * 30_000, "", 0)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert [(row.page_id, row.n_chars) for row in found] == [(1, 0), (2, 0), (2, 6), (3, 59_999)]
    assert html_text.extract_main_text(spark.createDataFrame([], schema)).count() == 0


def test_codewords_differ_in_every_pair():
    for languages in (2, 4, 9, 40):
        codes = language_id.codewords(languages)
        assert len({tuple(row) for row in codes}) == languages
        assert all(abs(column.sum()) < languages for column in codes.T)
    differing = (codes[:, None] != codes).sum(axis=2) + 99 * np.eye(40)
    assert differing.min() >= 16


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    right, rows = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * rows > 0


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right, rows = found.agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert right >= 0.93 * rows > 0


def test_models_on_odd_and_missing_rows(spark, odd_docs, no_docs):
    tagged = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    untrained = language_id.train_language_model(tagged)
    assert {r.lang_pred for r in language_id.predict_language(odd_docs, untrained).collect()} == {"und"}
    one = language_id.train_language_model(odd_docs.withColumn("lang", F.lit("en")))
    found = {r.doc_id: r.lang_pred for r in language_id.predict_language(odd_docs, one).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 12)] == ["und", "und", "und", "en", "und"]
    labels = no_docs.selectExpr("doc_id", "1 AS quality")
    weights = quality.train_quality_model(quality.labelled_sample(odd_docs, labels))
    assert {r.score for r in quality.score_quality(odd_docs, weights).collect()} == {0.5}
    assert quality.score_quality(no_docs, weights).count() == 0
