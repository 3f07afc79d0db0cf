"""Stored forum pages: topic rows of listing pages, post time and detail of topic pages.

Spark's XPath functions need well-formed XML and fail on ``<br>``, so pages
are parsed in Python with the standard library's lenient ``html.parser``
inside ``mapInArrow``: Arrow batches in, one small tree per page, a few
columns out.  Only the page columns are shipped to Python; everything after
extraction (time parsing, joins, filters) runs in the JVM.

The tree keeps tags as written (no implied ``tbody``), drops void elements'
end tags, and closes unclosed ``tr``/``td``/``th``/``p``/``li`` the way HTML
parsers do when the next sibling starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.functions.time import parse_local_time

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the key closes an open element of these tags, searching up to a boundary tag.
_AUTO_CLOSE = {
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body", "table"}),
    "option": ({"option"}, {"select"}),
}

#: Pages whose text and results are held at once; Spark's batches can be hundreds of megabytes.
PAGES_AT_ONCE = 100


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []


def _attributes(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    """Of a repeated attribute the first value counts."""
    return {k: v or "" for k, v in reversed(attrs)}


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.stack = [self.root]
        self.after_comment = False

    def handle_starttag(self, tag, attrs):
        rule = _AUTO_CLOSE.get(tag)
        if rule:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in bounds:
                    break
                if t in closes:
                    del self.stack[i:]
                    break
        node = Node(tag, _attributes(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, _attributes(attrs))
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser delivers one text in pieces where it holds a bare "<".
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.after_comment:
            children[-1] += data
        else:
            children.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True


def parse_html(text: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return builder.root


def iter_elements(node: Node) -> Iterator[Node]:
    """Elements in document order (pre-order), without recursion limits."""
    todo = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while todo:
        n = todo.pop()
        yield n
        todo.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def first_with_class(root: Node, cls: str) -> Node | None:
    for n in iter_elements(root):
        if n.attrs.get("class") == cls:
            return n
    return None


def child_elements(node: Node, tag: str) -> list[Node]:
    return [c for c in node.children if isinstance(c, Node) and c.tag == tag]


def first_text(node: Node) -> str | None:
    for c in node.children:
        if isinstance(c, str):
            return c
    return None


def text_content(node: Node) -> str:
    parts: list[str] = []
    todo: list[Node | str] = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            todo.extend(reversed(n.children))
    return "".join(parts)


def listing_rows(html: str | None) -> list[tuple[int, str | None, str | None, str | None]]:
    """``(pos, title, link, reject_reason)`` for each topic row of a listing page."""
    if html is None:
        return []
    root = parse_html(html)
    rows: list[Node] = []
    for n in iter_elements(root):
        if n.attrs.get("class") == "olt":
            rows.extend(child_elements(n, "tr"))
    out = []
    for pos, tr in enumerate(rows[1:], start=1):
        tds = child_elements(tr, "td")
        a = next((n for n in iter_elements(tds[0]) if n.tag == "a"), None) if tds else None
        if a is None:
            out.append((pos, None, None, "no_anchor"))
            continue
        out.append((pos, (first_text(a) or "").strip(), a.attrs.get("href", "").strip(), None))
    return out


def topic_fields(html: str | None) -> tuple[str | None, str | None, str | None]:
    """``(post_time_str, detail, reject_reason)`` of a topic page; the time is not yet validated."""
    if html is None:
        return None, None, "no_time"
    root = parse_html(html)
    post_time = None
    doc = first_with_class(root, "topic-doc")
    if doc is not None:
        h3s = child_elements(doc, "h3")
        spans = child_elements(h3s[0], "span") if h3s else []
        if len(spans) >= 2:
            post_time = (first_text(spans[1]) or "").strip()
    holder = first_with_class(root, "topic-content") or first_with_class(root, "link-rec")
    detail = text_content(holder).strip() if holder is not None else None
    if post_time is None:
        return None, detail, "no_time"
    if holder is None:
        return post_time, None, "no_detail"
    return post_time, detail, None


LINK_SCHEMA = "page_id bigint, pos int, title string, link string, reason string"
TOPIC_SCHEMA = "page_id bigint, url string, post_time_str string, detail string, reason string"


def _parsed_pages(batch: pa.RecordBatch, parse: Callable[[str | None], Any]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """A batch in slices with what ``parse`` makes of each page, so that few pages are held as text and results."""
    for at in range(0, batch.num_rows, PAGES_AT_ONCE):
        pages = batch.slice(at, PAGES_AT_ONCE)
        yield pages, [parse(page.as_py()) for page in pages.column("html")]


def _links_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages, found in _parsed_pages(batch, listing_rows):
            rows = [row for page in found for row in page]
            page = np.repeat(np.arange(len(found)), [len(page) for page in found])
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.string(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([pages.column("page_id").take(pa.array(page)).cast(pa.int64()), *columns],
                                             ["page_id", "pos", "title", "link", "reason"])


def _topic_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages, fields in _parsed_pages(batch, topic_fields):
            yield pa.RecordBatch.from_arrays(
                [pages.column("page_id").cast(pa.int64()), pages.column("url"), *[pa.array([f[i] for f in fields], pa.string()) for i in range(3)]],
                ["page_id", "url", "post_time_str", "detail", "reason"])


def listing_links_all(pages: DataFrame) -> DataFrame:
    """Every topic row of every listing page, rejects flagged in ``reason``."""
    return pages.select("page_id", "html").mapInArrow(_links_batches, LINK_SCHEMA)


def with_topic_links(pages: DataFrame) -> DataFrame:
    """Other columns of listing pages with ``title`` and ``link`` of each topic row that has an anchor; also for streams."""
    @F.arrow_udf("array<struct<title: string, link: string>>")
    def links(html: pa.Array) -> pa.Array:
        rows = ([{"title": title, "link": link} for _, title, link, reason in listing_rows(h.as_py()) if reason is None] for h in html)
        return pa.array(rows, pa.list_(pa.struct([("title", pa.string()), ("link", pa.string())])))

    return pages.select(*[c for c in pages.columns if c != "html"], F.inline(links("html")))


def with_topic_details(pages: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Other columns of usable topic pages with their ``post_time`` and ``detail``; also for streams."""
    names = ["post_time_str", "detail", "reason"]

    @F.arrow_udf("post_time_str string, detail string, reason string")
    def fields(html: pa.Array) -> pa.Array:
        return pa.array((dict(zip(names, topic_fields(h.as_py()))) for h in html), pa.struct([(name, pa.string()) for name in names]))

    parsed = pages.withColumn("fields", fields("html")).where("fields.reason is null")
    timed = parsed.select(*[c for c in pages.columns if c != "html"], parse_local_time(F.col("fields.post_time_str"), tz).alias("post_time"),
                          F.col("fields.detail").alias("detail"))
    return timed.where("post_time is not null")


def extract_topic_links(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, title, link)`` of the topic rows that have an anchor."""
    return listing_links_all(pages).where(F.col("reason").isNull()).drop("reason")


def listing_row_rejects(pages: DataFrame) -> DataFrame:
    return listing_links_all(pages).where(F.col("reason").isNotNull()).select("page_id", "pos", "reason")


def topic_details_all(pages: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """Every topic page with post time, detail and the first reject reason (NULL if usable)."""
    raw = pages.select("page_id", "url", "html").mapInArrow(_topic_batches, TOPIC_SCHEMA)
    post_time = parse_local_time("post_time_str", tz)
    reason = F.coalesce(F.col("reason"), F.when(post_time.isNull(), F.lit("bad_time")))
    return raw.select("page_id", "url", "post_time_str", post_time.alias("post_time"), "detail",
                      reason.alias("reason"))


def extract_topic_details(pages: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    """``(page_id, url, post_time_str, post_time, detail)`` of usable topic pages."""
    return topic_details_all(pages, tz).where(F.col("reason").isNull()).drop("reason")


def topic_page_rejects(pages: DataFrame, tz: str = "Asia/Shanghai") -> DataFrame:
    d = topic_details_all(pages, tz).where(F.col("reason").isNotNull())
    return d.select("page_id", "url", "reason",
                    F.when(F.col("reason") != "no_time", F.col("post_time_str")).alias("post_time_str"))
