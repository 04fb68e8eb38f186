"""One-pass HTML fragment extraction for forum pages.

HTML is the one input Spark cannot take apart with built-in expressions: the
article body is defined by element depth (only the *direct* text children of
``#main-content``), and Spark's ``xpath`` rejects ordinary HTML such as a bare
``<br>``.  So each page is walked exactly once, on the executors, and the walk
returns raw, entity-decoded fragments.  Every cleaning, validation, typing and
routing step then runs as ordinary Column expressions on those fragments (see
``boardlake.operators``).

``parse_html`` reads a page's tags left to right, in time proportional to its
length whatever the page holds.  ``extract_post`` and ``extract_listing`` are
plain Python, so they can be tested without Spark; ``post_fragments`` and
``listing_fragments`` apply them to a column in Arrow batches.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class _Comment:
    """Marker child for an HTML comment: it ends a text node and has no text."""

    __slots__ = ()


_COMMENT = _Comment()


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if type(child) is Element:
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find(self, predicate):
        for el in self.iter():
            if predicate(el):
                return el
        return None

    def text(self) -> str:
        """All descendant text, comments excluded (like BeautifulSoup's ``.text``)."""
        parts: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if type(child) is str:
                    parts.append(child)
                elif type(child) is Element:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return "".join(parts)

    def markup(self) -> str:
        attrs = "".join(
            f' {k}="{v}"' if v is not None else f" {k}" for k, v in self.attrs.items()
        )
        return f"<{self.tag}{attrs}>{self.text()}</{self.tag}>"


_COMMENT_RE = re.compile(r"<!--(.*?)(?:--!?>|\Z)", re.S)
_DECL_RE = re.compile(r"<[!?][^>]*>")
# A tag without attributes, or with plain name="value" pairs: by far the most.
_PLAIN_TAG = re.compile(r'<(/?)([a-zA-Z][^\s/<>\x00]*)((?:\s+[a-zA-Z_:][-a-zA-Z0-9_:.]*="[^"]*")*)\s*(/?)>')
_PLAIN_PAIR = re.compile(r'\s+([a-zA-Z_:][-a-zA-Z0-9_:.]*)="([^"]*)"')
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/<>\x00]*)")
_SEPARATORS = re.compile(r"[\s/]*")
_ATTRIBUTE_NAME = re.compile(r"[^\s/<>][^\s/=<>]*")
_EQUALS = re.compile(r"\s*=+\s*")
_BARE_VALUE = re.compile(r"[^\s<>]*")
_RAW_TEXT = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in ("script", "style")}


def _read_tag(html: str, lt: int) -> tuple[int, bool, str, dict, bool] | None:
    """(end, closing, name, attributes, self-closing) of the tag at lt; None if it is text.

    A '>' or '<' within a quoted value belongs to the value.  A value whose quote
    never closes, or another '<' before the tag's end, makes this '<' plain text.
    """
    attrs: dict = {}
    m = _PLAIN_TAG.match(html, lt)
    if m:
        for key, value in _PLAIN_PAIR.findall(m[3]) if m[3] else ():
            attrs.setdefault(key.lower(), unescape(value))
        return m.end(), bool(m[1]), m[2].lower(), attrs, bool(m[4])
    m = _TAG_NAME.match(html, lt)
    if not m:
        return None
    at, n = m.end(), len(html)
    while True:
        start, at = at, _SEPARATORS.match(html, at).end()
        if at == n or html[at] == "<":
            return None
        if html[at] == ">":
            return at + 1, bool(m[1]), m[2].lower(), attrs, at > start and html[at - 1] == "/"
        name = _ATTRIBUTE_NAME.match(html, at)
        value, at = None, name.end()
        if equals := _EQUALS.match(html, at):
            at = equals.end()
            quote = html[at : at + 1]
            if quote and quote in "\"'":
                end = html.find(quote, at + 1)
                if end < 0:
                    return None
                value, at = html[at + 1 : end], end + 1
            else:
                bare = _BARE_VALUE.match(html, at)
                value, at = bare[0], bare.end()
        attrs.setdefault(name[0].lower(), None if value is None else unescape(value))


def parse_html(html: str) -> Element:
    """Element tree of a page; tolerant of unclosed tags and stray end tags."""
    root = Element("#document", {})
    stack = [root]
    pos = 0
    n = len(html)
    raw_until = None

    def add_text(t: str) -> None:
        if not t:
            return
        children = stack[-1].children
        if children and type(children[-1]) is str:
            children[-1] += t
        else:
            children.append(t)

    while pos < n:
        if raw_until is not None:
            end_tag = _RAW_TEXT[raw_until].search(html, pos)
            if end_tag is None:
                add_text(html[pos:])
                break
            add_text(html[pos : end_tag.start()])
            pos = end_tag.start()
            raw_until = None
            continue
        lt = html.find("<", pos)
        if lt < 0:
            add_text(unescape(html[pos:]))
            break
        if lt > pos:
            add_text(unescape(html[pos:lt]))
        if html.startswith("<!--", lt):
            m = _COMMENT_RE.match(html, lt)
            stack[-1].children.append(_COMMENT)
            pos = m.end()
            continue
        found = _read_tag(html, lt)
        if found is None:
            d = _DECL_RE.match(html, lt) if html[lt + 1 : lt + 2] in ("!", "?") else None
            if d is not None:
                pos = d.end()
                continue
            # Not markup: keep the '<' as text.
            nxt = html.find("<", lt + 1)
            end = n if nxt < 0 else nxt
            add_text(unescape(html[lt:end]))
            pos = end
            continue
        pos, closing, tag, attrs, self_closing = found
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        el = Element(tag, attrs)
        stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS and not self_closing:
            stack.append(el)
            if tag in _RAW_TEXT:
                raw_until = tag
    return root


# ---------------------------------------------------------------------------
# Post pages


COMMENT_SPANS = ("push-tag", "push-userid", "push-content", "push-ipdatetime")


def _first_span_with_class_substring(el: Element, needle: str):
    return el.find(lambda e: e.tag == "span" and needle in (e.attrs.get("class") or ""))


def extract_post(html: str | None, with_main_text: bool = False) -> dict | None:
    """Raw fragments of a post page, or None for a null page.

    labels / values: texts of ``span.article-meta-tag`` / ``span.article-meta-value``.
    has_main: whether an element with id ``main-content`` exists.
    body_nodes: direct text children of that element, in order.
    main_text: its whole text (only when ``with_main_text``).
    f2: every ``span.f2`` as (text, sole_string, has_anchor, href).
    comments: every ``div.push`` as (tag, userid, content, trailer); a missing
    span gives None.
    """
    if html is None:
        return None
    root = parse_html(html)
    labels: list[str] = []
    values: list[str] = []
    f2: list[dict] = []
    comments: list[dict] = []
    main = None
    for el in root.iter():
        tag = el.tag
        if main is None and el.attrs.get("id") == "main-content":
            main = el
        if tag == "span":
            classes = el.classes()
            if "article-meta-tag" in classes:
                labels.append(el.text())
            if "article-meta-value" in classes:
                values.append(el.text())
            if "f2" in classes:
                anchor = el.find(lambda e: e.tag == "a")
                children = el.children
                f2.append(
                    {
                        "text": el.text(),
                        "sole_string": len(children) == 1 and type(children[0]) is str,
                        "has_anchor": anchor is not None,
                        "href": anchor.attrs.get("href") if anchor is not None else None,
                    }
                )
        elif tag == "div" and el.has_class("push"):
            parts = []
            for needle in COMMENT_SPANS:
                span = _first_span_with_class_substring(el, needle)
                parts.append(span.text() if span is not None else None)
            comments.append(
                {"tag": parts[0], "userid": parts[1], "content": parts[2], "trailer": parts[3]}
            )
    body_nodes = [c for c in main.children if type(c) is str] if main is not None else []
    return {
        "labels": labels,
        "values": values,
        "has_main": main is not None,
        "body_nodes": body_nodes,
        "main_text": main.text() if (with_main_text and main is not None) else None,
        "f2": f2,
        "comments": comments,
    }


POST_FRAGMENTS = T.StructType(
    [
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
        T.StructField("has_main", T.BooleanType()),
        T.StructField("body_nodes", T.ArrayType(T.StringType())),
        T.StructField("main_text", T.StringType()),
        T.StructField(
            "f2",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("text", T.StringType()),
                        T.StructField("sole_string", T.BooleanType()),
                        T.StructField("has_anchor", T.BooleanType()),
                        T.StructField("href", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "comments",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("tag", T.StringType()),
                        T.StructField("userid", T.StringType()),
                        T.StructField("content", T.StringType()),
                        T.StructField("trailer", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


# ---------------------------------------------------------------------------
# Listing pages

PAGING_CLASS = "btn-group btn-group-paging"


def extract_listing(html: str | None) -> dict | None:
    """Raw fragments of a listing or landing page, or None for a null page.

    paging: anchors of the first div whose class attribute is exactly
    ``btn-group btn-group-paging`` as (markup, href); None when there is no bar.
    entries: every ``div.r-ent`` as (title, link, date); title / date are None
    when the div is missing, link is None without an anchor or an href.
    """
    if html is None:
        return None
    root = parse_html(html)
    paging = None
    entries: list[dict] = []
    for el in root.iter():
        if el.tag != "div":
            continue
        if paging is None and el.attrs.get("class") == PAGING_CLASS:
            paging = [
                {"markup": a.markup(), "href": a.attrs.get("href")}
                for a in el.iter()
                if a.tag == "a"
            ]
        if el.has_class("r-ent"):
            title_div = el.find(lambda e: e.tag == "div" and e.has_class("title"))
            date_div = el.find(lambda e: e.tag == "div" and e.has_class("date"))
            link = None
            if title_div is not None:
                anchor = title_div.find(lambda e: e.tag == "a")
                if anchor is not None:
                    link = anchor.attrs.get("href")
            entries.append(
                {
                    "title": title_div.text() if title_div is not None else None,
                    "link": link,
                    "date": date_div.text() if date_div is not None else None,
                }
            )
    return {"paging": paging, "entries": entries}


LISTING_FRAGMENTS = T.StructType(
    [
        T.StructField(
            "paging",
            T.ArrayType(
                T.StructType(
                    [T.StructField("markup", T.StringType()), T.StructField("href", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("title", T.StringType()),
                        T.StructField("link", T.StringType()),
                        T.StructField("date", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def extract_links(html: str | None) -> list[str]:
    """Targets of all anchors inside the element with id ``main-content``, in order."""
    main = parse_html(html or "").find(lambda e: e.attrs.get("id") == "main-content")
    anchors = main.iter() if main is not None else ()
    return [a.attrs["href"] for a in anchors if a.tag == "a" and a.attrs.get("href")]


# ---------------------------------------------------------------------------
# Spark wrappers.  This module travels to the executors by value, so Python
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The UDFs are marked nondeterministic so that the optimizer
# never copies the (expensive) page walk into a later filter: each page is
# parsed once per plan.  Apply cheap filters (URL shape, non-null html) before
# calling them so those still reach the Parquet scan.


# A batch from Spark may hold thousands of pages.  They become Python objects, and
# the fragments Arrow again, so many at a time.
PAGES_AT_ONCE = 32


def _walk_of(extract: Callable[[str | None], object], returns: T.DataType) -> Callable[[Column], Column]:
    """extract as a column function whose memory does not grow with the batches that Spark sends."""

    def walk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = to_arrow_type(returns)
        for pages in batches:
            for at in range(0, len(pages), PAGES_AT_ONCE):
                yield pa.array([extract(page.as_py()) for page in pages.slice(at, PAGES_AT_ONCE)], arrow_type)

    return F.arrow_udf(walk, returns).asNondeterministic()


_post_udf = _walk_of(extract_post, POST_FRAGMENTS)
_post_text_udf = _walk_of(partial(extract_post, with_main_text=True), POST_FRAGMENTS)
_links_udf = _walk_of(extract_links, T.ArrayType(T.StringType()))
_listing_udf = _walk_of(extract_listing, LISTING_FRAGMENTS)


def post_fragments(html: Column, with_main_text: bool = False) -> Column:
    return (_post_text_udf if with_main_text else _post_udf)(html)


def listing_fragments(html: Column) -> Column:
    return _listing_udf(html)


def content_links(html: Column) -> Column:
    return _links_udf(html)
