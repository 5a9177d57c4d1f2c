"""Main text of web pages, with site templates found by counting.

Every element subtree of a page gets a hash of its tags and words.  A subtree
that recurs on many pages of one host belongs to the site's template and is
deleted with all it holds, whatever its markup.  Elements that say themselves
what they are (navigation, forms, adverts, comments of readers) go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import materialize

MIN_PAGES = 5
MIN_SHARE = 0.3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe object svg canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
CHROME = frozenset("head nav footer aside form button select textarea dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Class names and ids of page parts other than the article.
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that a name may add to these, as in ``site-footer`` or ``cookie-notice-box``.
NAME_PARTS = frozenset(
    "area bar block bottom box button buttons container content form global inner items left links list main message overlay page "
    "panel post posts primary right secondary section site slot thread top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that belong to the story even where they stand beside the article element.
STORY = HEADINGS | frozenset("p blockquote pre figure".split())
#: Start tags that end an open element of the kinds listed; the search stops at a table or list around it.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
SCOPES = frozenset("table ul ol dl select html".split())
PHRASING_ENDS_P = BLOCKS - {"br", "option", "html", "head", "body", "title", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}


class Element:
    """An element with its children, which are elements and pieces of text."""

    __slots__ = ("tag", "chrome", "children", "digest")

    def __init__(self, tag: str, chrome: bool = False):
        self.tag, self.chrome, self.children, self.digest = tag, chrome, [], 0


def _names_chrome(name: str) -> bool:
    """Whether a class name or id as a whole names a page part: ``share`` and ``share-box`` do, ``share-prices`` does not."""
    parts = set(filter(None, re.split(r"[^a-z]+", name)))
    return not parts.isdisjoint(CHROME_NAMES) and parts <= CHROME_NAMES | NAME_PARTS


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        ends = CLOSES.get(tag, {"p"} if tag in PHRASING_ENDS_P else ())
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ends:
                del self.open[depth:]
                break
            if self.open[depth].tag in SCOPES or (tag in PHRASING_ENDS_P and self.open[depth].tag in PHRASING_ENDS_P):
                break
        element = Element(tag, self._is_chrome(tag, dict(attrs)))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _is_chrome(self, tag, attrs) -> bool:
        if tag in CHROME or tag in RAW or attrs.get("role") in CHROME_ROLES or "hidden" in attrs:
            return True
        if tag == "header":
            return not any(e.tag in ("article", "main") for e in self.open)
        if tag in ("html", "body", "article", "main"):
            return False
        if tag in HEADINGS:
            return False
        return any(_names_chrome(name) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split())

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in RAW and tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag == "article" and tag not in ("main", "body", "html"):
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    """The element tree of a page; unclosed and misnested tags are mended as browsers do in common cases."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _digest(builder.root)
    return builder.root


def _walk(root: Element) -> list[Element]:
    """All elements, each after the one that holds it; no recursion, since pages may nest deeply."""
    found = [root]
    for element in found:
        found.extend(child for child in element.children if isinstance(child, Element))
    return found


def _digest(root: Element) -> None:
    """Give every subtree with a word in it a 64-bit hash of its tags and words."""
    for element in reversed(_walk(root)):
        digest, words = xxhash.xxh3_64(element.tag.encode()), False
        for child in element.children:
            if isinstance(child, Element):
                part, words = b"\x01" + child.digest.to_bytes(8, "little", signed=True), words or child.digest != 0
            else:
                part = b"\x00" + " ".join(child.split()).encode("utf-8", "surrogatepass")
                words = words or len(part) > 1
            digest.update(part)
        element.digest = digest.intdigest() - (1 << 63) if words else 0


def subtrees(root: Element) -> set[int]:
    """Hashes of the subtrees that could be template: those with words, outside what goes anyway."""
    found, stack = set(), [root]
    while stack:
        element = stack.pop()
        if element.chrome or not element.digest:
            continue
        if element.tag in BLOCKS and element is not root:
            found.add(element.digest)
        stack.extend(child for child in element.children if isinstance(child, Element))
    return found


def _stays(element: Element, template: set[int]) -> bool:
    return not element.chrome and not (element.digest in template and element.tag in BLOCKS)


def _story_parts(root: Element, template: set[int]) -> list[Element]:
    """The outermost articles, and the headings and paragraphs beside them, in page order, less those within what goes."""
    found, stack = [], [root]
    while stack:
        element = stack.pop()
        if _stays(element, template):
            if element.tag == "article" or element.tag in STORY:
                found.append(element)
            else:
                stack.extend(child for child in reversed(element.children) if isinstance(child, Element))
    return found


def _text(root: Element, template: set[int]) -> str:
    """The text of an element less chrome and template subtrees: one line for each block."""
    blocks, current = [], []

    def end_block():
        line = " ".join("".join(current).split())
        if line:
            blocks.append(line)
        current.clear()

    stack: list = [root]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            current.append(item)
        elif _stays(item, template):
            if item.tag in BLOCKS:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return "\n".join(blocks)


def main_text(root: Element, template: set[int]) -> str:
    """The text left when chrome and template subtrees are gone.

    Where one article element holds most of it, only articles are read, with
    the headings and paragraphs beside them.  Other pages are read whole, since
    their articles may be teasers beside the story.
    """
    whole = _text(root, template)
    parts = [(part.tag, _text(part, template)) for part in _story_parts(root, template)]
    if 2 * max((len(text) for tag, text in parts if tag == "article"), default=0) > len(whole):
        return "\n".join(text for _, text in parts if text)
    return whole


def _page_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [sorted(subtrees(parse(html))) for html in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "subtrees": found})


def _page_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [main_text(parse(html), set(t) if t is not None else set()) for html, t in zip(batch["html"], batch["template"])]
        yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])


def template_subtrees(pages: DataFrame) -> DataFrame:
    """Per ``host``, the hashes of subtrees on at least ``MIN_PAGES`` pages and ``MIN_SHARE`` of its pages."""
    found = pages.select("host", "html").distinct().mapInPandas(_page_subtrees, "host string, subtrees array<long>")
    found = materialize(found, "subtrees")
    sizes = found.groupBy("host").agg(F.count("*").alias("pages"))
    counted = found.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("n"))
    common = counted.where(F.col("n") >= MIN_PAGES).join(sizes, "host").where(F.col("n") >= MIN_SHARE * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("subtree").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    A page without text, or with null html, gives an empty string.  Copies of
    a page count once when templates are counted, so a page stored many times
    does not become its own template.  Pages without a url form one host.  An
    empty table gives an empty result; other columns are ignored.

    The template of a host holds at most ``1 / MIN_SHARE`` times as many
    subtrees as its average page, so it fits in a row.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = materialize(template_subtrees(pages), "templates")
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInPandas(
        _page_texts, "page_id long, url string, text string, n_chars long"
    )
