"""Main text of web pages, with site templates removed.

What a site repeats on its pages (menus, notices, teasers) is found by counting:
every element subtree of every page is hashed, hashes are counted per host, and
subtrees found on many pages of a host are deleted from all of them.  What differs
from page to page but is marked as something else than the article (navigation,
forms, adverts, comments) goes by its tag, role or class.  Of the rest, the article
is returned if the page marks one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.storage import stored
from kestrel.session import new_run_dir

#: A subtree is a template when it is on at least this many pages of the host, however many the host has.
MIN_PAGES = 5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "tr", "dt", "dd", "figcaption"}
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_OTHER_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object"}
_OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "form", "menu"}
#: Whole words of a class or id; parts of words say too little ("no-sidebar", "related-work").
_OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
                "sponsored", "subscribe", "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "adsbygoogle",
                "comment-form", "comment-list", "comments-area", "comments-section", "cookie-banner", "cookie-bar", "cookie-consent",
                "cookie-notice", "main-menu", "main-nav", "main-navigation", "nav-links", "nav-menu", "newsletter-signup",
                "post-navigation", "related-articles", "related-posts", "share-buttons", "share-links", "site-footer", "site-header",
                "site-navigation", "social-links", "social-share"}
_NEVER_NAMED = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    text_before: int
    other: bool
    named: bool = False
    end: int = 0
    text: int = 0
    in_article: bool = False


@dataclass
class Page:
    """The elements of a page (the first is the page itself) and its text blocks with their element."""
    html: str
    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[str, int]] = field(default_factory=list)

    def templates(self) -> dict[int, int]:
        """Hash of every element that could be part of a template: not a text block or inline, not in the
        article or around it, and without the larger part of the page's text."""
        around = set()
        for i, element in enumerate(self.elements):
            if element.tag in ("article", "main", "body", "html"):
                while i >= 0 and i not in around:
                    around.add(i)
                    i = self.elements[i].parent
        half = self.elements[0].text / 2
        return {i: xxh3_64_intdigest(self.html[e.start:e.end]) - (1 << 63) for i, e in enumerate(self.elements)
                if i not in around and not e.in_article and e.text and e.text < half and e.tag not in _TEXT_BLOCKS}

    def main_text(self, deleted: set[int]) -> str:
        gone, article = [], []
        hashes = self.templates() if deleted else {}
        for i, element in enumerate(self.elements):
            above = element.parent
            gone.append(element.other or hashes.get(i) in deleted or (above >= 0 and gone[above]))
            article.append(not gone[i] and (element.tag == "article" or (above >= 0 and article[above])))
        kept = [(text, at) for text, at in self.blocks if not gone[at]]
        return "\n\n".join(text for text, at in kept if article[at] or not any(article))


def _is_other(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether a tag or role marks an element as something else than the article, and whether a class or id does."""
    if tag in _OTHER_TAGS or tag in _RAW:
        return True, False
    if tag in ("html", "body") or not attributes:
        return False, False
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True, False
    names = f"{found.get('class', '')} {found.get('id', '')}".lower().replace("_", "-").split()
    return found.get("role", "").lower() in _OTHER_ROLES, tag not in _NEVER_NAMED and not _OTHER_NAMES.isdisjoint(names)


def _place_article(elements: list[Element]) -> None:
    """Mark what lies in the article, and let names count where they cannot remove it.

    The article is what ``article`` elements hold, or ``main`` if there are none.  A name does not count on
    sections of the article, nor on what holds ``main`` or the longest ``article``; it does count around
    shorter ones, which are comments and teasers there."""
    gone: list[bool] = []
    for e in elements:
        gone.append(e.other or (e.parent >= 0 and gone[e.parent]))
    marked = {tag: [i for i, e in enumerate(elements) if e.tag == tag and not gone[i]] for tag in ("article", "main")}
    kind, around = "article" if marked["article"] else "main", set()
    for i in marked["main"] + sorted(marked["article"], key=lambda i: -elements[i].text)[:1]:
        while i >= 0 and i not in around:
            around.add(i)
            i = elements[i].parent
    for i, e in enumerate(elements):
        inside = e.parent >= 0 and elements[e.parent].in_article
        e.in_article = inside or (e.tag == kind and not gone[i])
        e.other = e.other or (e.named and i not in around and not (inside and e.tag == "section"))


def parse_page(html: str) -> Page:
    """Elements and text blocks of ``html``.  Missing end tags are put in as browsers do for
    paragraphs, list items and table cells; markup cut off at the end of the page is ignored."""
    page = Page(html)
    elements, blocks = page.elements, page.blocks
    elements.append(Element("page", -1, 0, 0, False))
    stack, pieces, seen, at = [0], [], 0, 0

    def flush() -> None:
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                blocks.append((text, stack[-1]))
            pieces.clear()

    def close(depth: int, end: int) -> None:
        for i in stack[depth:]:
            elements[i].end, elements[i].text = end, seen - elements[i].text_before
        del stack[depth:]

    def last_open(tags: set[str]) -> int:
        """Depth of the innermost open element of ``tags``, not looking beyond its container; 0 if none."""
        for depth in range(len(stack) - 1, 0, -1):
            tag = elements[stack[depth]].tag
            if tag in tags:
                return depth
            if tag in ("ul", "ol", "dl", "table", "article", "section", "div", "body"):
                return 0
        return 0

    while match := _TAG.search(html, at):
        if match.start() > at:
            pieces.append(html[at:match.start()])
            seen += match.start() - at
        at, tag, attributes = match.end(), (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in ("br", "wbr", "img"):
            pieces.append(" " if tag == "br" else "")
            continue
        if tag not in _INLINE:
            flush()
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    if tag in _INLINE and _is_other_block(elements, stack[depth:]):
                        break
                    if elements[stack[depth]].other or elements[stack[depth]].named:
                        flush()
                    close(depth, at)
                    break
            continue
        if tag in _VOID or attributes.endswith("/>") and tag in ("svg", "math"):
            continue
        if tag not in _INLINE and (depth := last_open({"p"})):
            close(depth, match.start())
        if tag in _ENDS and (depth := last_open(_ENDS[tag])):
            close(depth, match.start())
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        other, named = _is_other(tag, attributes[:-1])
        if tag not in _INLINE or other or named:
            flush()
            stack.append(len(elements))
            elements.append(Element(tag, stack[-2], match.start(), seen, other, named))
    if at < len(html):
        pieces.append(html[at:])
        seen += len(html) - at
    flush()
    close(0, len(html))
    _place_article(elements)
    return page


def _is_other_block(elements: list[Element], inner: list[int]) -> bool:
    """Whether an end tag of an inline element would close blocks opened inside it."""
    return any(elements[i].tag not in _INLINE for i in inner[1:])


def host_of(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, contents = [], []
        for html in batch.column(2).to_pylist():
            page = parse_page(html or "")
            hashes.append(sorted(set(page.templates().values())))
            contents.append(xxh3_64_intdigest(page.main_text(set()).encode("utf-8", "replace")) - (1 << 63))
        yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "host": pa.array(map(host_of, batch.column(1).to_pylist()), pa.string()),
                                          "content": pa.array(contents, pa.int64()), "subtrees": pa.array(hashes, pa.list_(pa.int64()))})


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [parse_page(html or "").main_text(set(deleted or ()))
                 for html, deleted in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})


def main_texts(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per page: ``page_id, url, text``; blocks of the text are joined by two line feeds.

    A subtree outside the article is deleted when at least ``min_pages`` pages of its host have it.  Pages
    with the same text count once, so copies of a page do not turn its text into a template.  NULL html
    counts as empty and gives an empty text; pages without a host count as one host.  An empty table
    gives no rows.

    Subtrees are counted, and combined before the shuffle, so a host may have any number of pages."""
    pages = pages.select("page_id", "url", "html")
    found = stored(pages.mapInArrow(_subtrees, "page_id long, host string, content long, subtrees array<long>"),
                   new_run_dir(pages.sparkSession, "main-texts"), "subtrees")
    each = found.select("page_id", "host", "content", F.explode("subtrees").alias("subtree"))
    templates = each.groupBy("host", "subtree").agg(F.count_distinct("content").alias("pages")).filter(
        F.col("pages") >= min_pages).select("host", "subtree")
    deleted = (each.join(templates, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("deleted"))
               .withColumnRenamed("page_id", "_id"))
    return pages.join(deleted, pages["page_id"].eqNullSafe(F.col("_id")), "left").select(
        "page_id", "url", "html", "deleted").mapInArrow(_extract, "page_id long, url string, text string")
