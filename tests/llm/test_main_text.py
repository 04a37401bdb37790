"""Main text of pages built here, whose article is known."""

import random
import time

import pytest
from pyspark.sql import functions as F

from relkit.llm.main_text import Page, extract_main_text

SCHEMA = "page_id long, html string, main_text string"


def words(rng, n):
    return " ".join(rng.choice(["stone", "river", "was", "the", "old", "house", "and", "Été"]) for _ in range(n))


def pages_with_articles(n=40):
    """(html, text) of pages with menus, adverts, comments and a footer around an article."""
    rng = random.Random(4)
    for i in range(n):
        blocks = [words(rng, rng.randrange(1, 8)), *[words(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 7))]]
        menu = "".join(f"<li><a href='/{w}'>{w}</a>" for w in words(rng, 6).split())
        article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" for b in blocks[1:])
        comments = f"<div id='comments'><p>{words(rng, 80)}</p></div>"
        mark = ("article", "main", "div class='post'")[i % 3]
        html = (
            f"<html><head><title>{blocks[0]}</title><style>p {{}}</style></head><body><nav><ul>{menu}</ul></nav>"
            f"<div class='top-banner'>{words(rng, 20)}</div><{mark}>{article}</{mark.split()[0]}>{comments}"
            f"<aside>{words(rng, 30)}</aside><footer>{words(rng, 9)}</footer><script>var t = '<p>no</p>';</script>"
        )
        yield html, "\n".join(blocks)


def test_articles_of_marked_and_unmarked_pages(spark):
    pages = list(pages_with_articles())
    rows = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(pages)], SCHEMA)
    got = {r["page_id"]: r["main_text"] for r in extract_main_text(rows).collect()}
    assert got == {i: text for i, (_, text) in enumerate(pages)}


def test_text_of_odd_pages(spark):
    cases = {
        None: "", "": "", "<p></p>": "", "just words here": "just words here", "a &lt; b &amp;amp; c": "a < b &amp; c",
        "<p>one<br>two <b>th</b>ree\n\tfour</p>  <p>five &eacute;": "one two three four\nfive é",
        "<article><header><h1>Title</h1></header><p>Some text.</p><form>Name<input></form></article>": "Title\nSome text.",
        "<p>2 < 3 and 4 > 1</p>": "2 < 3 and 4 > 1", "<p>kept<!-- never closed": "kept",
        "<div hidden>secret words</div><p>shown text": "shown text", "<![foo[ x ]]><p>after a broken mark": "after a broken mark",
        "<svg/><p title='a > b'>after an image</p></>": "after an image",
    }
    rows = spark.createDataFrame([(i, html, "old") for i, html in enumerate(cases)], SCHEMA)
    rows = rows.union(rows.where("page_id = 3"))
    got = extract_main_text(rows)
    assert got.columns == ["page_id", "html", "main_text"] and got.count() == len(cases) + 1
    assert {r["html"]: r["main_text"] for r in got.collect()} == cases
    assert extract_main_text(rows.limit(0)).collect() == []


@pytest.mark.parametrize("part", ["<p>word ", "<div>", "<!-- ", "<a href='", "</p>", "<", "&amp", "<script>", "<p class='ad'>x"])
def test_time_grows_with_the_page(part):
    times = []
    for n in (2_000, 8_000):
        start = time.perf_counter()
        page = Page(part * n)
        page.cut_beside()
        page.text(*page.best_part({"p": -1.0}))
        times.append(time.perf_counter() - start)
    assert times[1] < 10 * times[0] + 0.5
