"""Main text of pages: against an independent reading of articles, and pages made up for the tests."""

from __future__ import annotations

import os
import time
from html.parser import HTMLParser

import pytest

from devpulse.llm import html_text, jobs

_BODY = "<p>A first sentence, and some more.</p><p>A second one, which is longer than the first.</p>"
_TEXT = "A first sentence, and some more.\nA second one, which is longer than the first."


class _ArticleReader(HTMLParser):
    """Collects the blocks inside article elements, whatever they hold."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.blocks = 0, [[]]

    def _edge(self, tag):
        if tag not in ("b", "i", "a", "em", "br"):
            self.blocks.append([])

    def handle_starttag(self, tag, attributes):
        self.depth += tag == "article"
        self._edge(tag)
        if tag == "br":
            self.blocks[-1].append(" ")

    def handle_endtag(self, tag):
        self._edge(tag)
        self.depth -= tag == "article"

    def handle_data(self, data):
        if self.depth:
            self.blocks[-1].append(data)


def test_texts_equal_an_independent_reading_of_the_articles(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    found = jobs.extracted_pages(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        reader = _ArticleReader()
        reader.feed(pages[row.page_id])
        reader.close()
        blocks = [" ".join("".join(b).split()) for b in reader.blocks]
        assert row.text == "\n".join(b for b in blocks if b)


@pytest.mark.parametrize("heading", ["<h2 id='banner-design'>T</h2>", "<h2 id='comments-in-python'>T</h2>", "<h2 id='comments'>T</h2>",
                                     "<section id='related-work'><h2>T</h2></section>", "<section id='search'><p>T</p></section>"])
@pytest.mark.parametrize("page", ["<article>{}{}</article>", "<nav>Menu</nav><main>{}{}</main><footer>Imprint, 2020.</footer>"])
def test_headings_and_sections_keep_their_place_whatever_their_id(page, heading):
    assert html_text.main_text(page.format(heading, _BODY)) == "T\n" + _TEXT


@pytest.mark.parametrize("replies", ["<ol class='commentlist'><li>{}</li></ol>", "<section id='responses'><p>{}</p></section>",
                                     "<div class='comment-list'><article><p>{}</p></article></div>"])
@pytest.mark.parametrize("page", ["<article>{}{}</article>", "<article>{}</article>{}", "<div class='text'>{}</div>{}"])
def test_reader_comments_go_even_if_longer_than_the_article(page, replies):
    assert html_text.main_text(page.format(_BODY, replies.format("I disagree, at length. " * 50))) == _TEXT


def test_ratios_choose_the_text_of_a_page_without_an_article():
    page = (f"<div class='top'><p>Welcome!</p></div><div class='text'><h1>Title</h1>{_BODY * 5}</div>"
            "<div class='links'><ul><li><a href='x'>One, two, three, four, five, six.</a></ul></div><form><p>Your name, please.</p></form>")
    assert html_text.main_text(page) == "\n".join(["Title", *[_TEXT] * 5])
    assert html_text.main_text(f"<form action='/'>{page}</form>") == "\n".join(["Title", *[_TEXT] * 5])


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<!x ", "<div>x", "<td>x", "<div></p>", "<script", "<!--", "< ", "<x y='"])
def test_time_grows_with_the_length_of_broken_pages_only(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_no_pages_give_no_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract_main_text(pages).count() == 0
