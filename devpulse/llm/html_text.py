"""Main text of web pages by tag-path ratios.

All text blocks of a page that share a root-to-leaf tag path are judged
together: how much text and punctuation the path carries per block, smoothed
over the neighbouring paths in page order and fused into one score. Paths that
score near the page's best mark where the article is: the smallest element that
holds nearly all of their text. Being inside an ``article`` or ``main`` element
raises a score, a class or id named after side elements lowers it. From the
marked element everything is taken but the side elements in it (navigation,
footers, forms, adverts, reader comments and the like).

A page is read once from start to end, so the time grows with its length only.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tables import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:(?P<ended>-->)|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:(?P<closed></(?P=raw)\s*>)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?=>)|[^>]*)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_TAG_START = re.compile("<[a-z!?/]", re.IGNORECASE)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

# Elements that run inside a line of text.
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr br img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the listed kinds when they start.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that may hold a whole article.
_CONTAINERS = _ARTICLE | {"html", "body", "div", "section", "form", "center"}
_ASIDE = set("nav footer aside head dialog menu header".split())
_ASIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer login "
                   "menu modal nav navbar navigation newsletter notice notices pagination popup promo related share sidebar "
                   "signup social sponsor sponsored subscribe toolbar widget complementary contentinfo search alert "
                   "masthead header".split())
_REPLIES = set("comment comments commentlist disqus replies respond responses".split())
# A name with one of these words tells what a page has or allows (``has-sidebar``, ``comments-open``), not what an element is.
_STATES = set("has have with without no is open opened closed enabled disabled on off allowed".split())
_IN_ARTICLE, _BY_NAME = 3.0, 0.05


class _Path:
    """A root-to-leaf tag path: the steps to it, and what its blocks sum up to."""

    __slots__ = ("parent", "tag", "steps", "article", "gone", "named", "sums", "weight", "mass")

    def __init__(self, parent: _Path | None = None, tag: str = "", gone: bool = False, named: bool = False):
        self.parent, self.tag, self.steps = parent, tag, {}
        self.article = tag in _ARTICLE or (parent is not None and parent.article)
        self.gone = gone or (parent is not None and parent.gone)
        self.named, self.weight, self.mass = named, 1.0, 0.0
        self.sums = np.zeros(4)


def _tokens(page: str):
    """All tokens of a page. What follows the last ``>`` holds no tags, so nobody searches it for their ends."""
    last, token = page.rfind(">") + 1, None
    for token in _TOKEN.finditer(page, 0, last):
        yield token["text"], token
    if token is None or not (token[0].startswith("<!--") and not token["ended"] or token["raw"] and not token["closed"]):
        rest = page[last:]
        unfinished = _TAG_START.search(rest)
        yield rest[:unfinished.start()] if unfinished else rest, None


def text_blocks(page: str) -> tuple[list[_Path], list[tuple[_Path, str, int]]]:
    """All tag paths of a page, parents first, and each block of text as (tag path, text, characters inside links)."""
    top = _Path()
    stack, open_tags, paths = [top], Counter(), [top]
    blocks, parts, linked, in_link = [], [], 0, False

    def flush():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text and not stack[-1].gone:
            blocks.append((stack[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def close():
        open_tags[stack.pop().tag] -= 1

    for text, token in _tokens(page):
        if text is not None:
            parts.append(text)
            linked += len(text) * in_link
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if token["end"]:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag not in _VOID:
            if stack[-1].tag == "p":
                close()
            while stack[-1].tag in _ENDS.get(tag, ()):
                close()
            here = stack[-1]
            kind = _kind(tag, token["more"] or "", here.article)
            if kind not in here.steps:
                here.steps[kind] = _Path(here, tag, *kind[1:3])
                paths.append(here.steps[kind])
            stack.append(here.steps[kind])
            open_tags[tag] += 1
    flush()
    return paths, blocks


def _kind(tag: str, attributes: str, inside: bool) -> tuple[str, bool, bool, str]:
    """An element's step in a tag path: its tag, whether it leads away from the article, or does so by name only, its classes.

    Headings and articles are never side elements. An id is often made from a
    heading, so it counts only if it is one of the known names as a whole, and
    inside an article only for reader comments.
    """
    words, ids, classes = set(), set(), ""
    for m in _NAMES.finditer(attributes):
        value = m[2] or m[3] or m[4] or ""
        if m[1].lower() == "id":
            ids.add(value.lower())
            continue
        classes = value if m[1].lower() == "class" else classes
        for name in value.split():
            found = {w.lower() for w in _WORDS.findall(name)}
            words |= found if not found & _STATES else set()
    if tag in _HEADINGS or tag in _ARTICLE or tag in ("html", "body"):
        return tag, False, False, classes
    if inside:
        words = set() if tag == "header" else words - {"header"}
    gone = (tag in _ASIDE and not (tag == "header" and inside)) or bool((words | ids) & _REPLIES)
    named = tag == "form" or bool((words if inside else words | ids) & _ASIDE_NAMES)
    return tag, gone, named, classes


def _weigh(paths: list[_Path]) -> None:
    """Set the paths' weights: what speaks for or against a path besides its text.

    Names don't count for the elements around an article that holds most of the
    page's text: a layout is often named after its sidebar.
    """
    own = {path: max(0, path.sums[1] - path.sums[3]) for path in paths}
    if 2 * sum(n for path, n in own.items() if path.article) > sum(own.values()):
        around = {path.parent for path in paths if path.article}
        for path in reversed(paths):
            if path in around and not path.article:
                path.named = False
                around.add(path.parent)
    for path in paths[1:]:
        enters = path.article and not path.parent.article
        path.weight = path.parent.weight * (_IN_ARTICLE if enters else 1) * (_BY_NAME if path.named else 1)


def _article(top: _Path) -> _Path:
    """The smallest element that holds nearly all of the marked text; an article is left for an inner one only."""
    here = top
    while here.steps:
        inner = max(here.steps.values(), key=lambda path: path.mass)
        if inner.mass < 0.9 * here.mass or inner.tag not in (_ARTICLE if here.article else _CONTAINERS):
            break
        here = inner
    return here


def main_text(page: str, least: float = 0.1, most_linked: float = 0.5) -> str:
    """The article's blocks, one per line; empty if the page has none.

    ``least`` is the share of the best path's score from which on a path marks
    the article. Outside ``article`` and ``main`` elements, paths with more than
    the share ``most_linked`` of their text inside links are left out.
    """
    paths, blocks = text_blocks(page)
    if not blocks:
        return ""
    for path, text, linked in blocks:
        path.sums += (1, len(text), len(_PUNCTUATION.findall(text)), linked)
    _weigh(paths)
    held = [path for path in paths if path.sums[0]]
    count, chars, points, links = np.array([path.sums for path in held]).T
    ratios = [(chars - links) / count, points / count]
    smooth = [np.convolve(np.pad(x, 1, mode="edge"), (0.25, 0.5, 0.25), "valid") for x in ratios]
    weight = np.array([path.weight for path in held])
    score = smooth[0] * (1 + np.log1p(smooth[1])) * weight
    strong = score >= least * score.max()
    for path, mass in zip(held, strong * (chars - links) * weight):
        path.mass = mass
    for path in reversed(paths[1:]):
        path.parent.mass += path.mass
    article = _article(paths[0])
    inside = {article}
    for path in paths[1:]:
        if path.parent in inside and not path.named:
            inside.add(path)
    kept = {path for path, share in zip(held, links / chars)
            if path in inside and (article.article or share <= most_linked)}
    return "\n".join(text for path, text, _ in blocks if path in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the article's ``text`` and its length ``n_chars`` in code points, for every page.

    A NULL or empty page gives an empty text. Other columns are ignored and
    repeated rows stay.
    """
    ship_package(pages.sparkSession)

    def extract(batches):
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.selectExpr("cast(page_id as long) as page_id", "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
