"""Main text of web pages by the text and punctuation ratios of their tag paths.

A page is cut into blocks, each with its path of tags from the root.  Blocks with one path are built
alike, so text length and punctuation are summed up by path, averaged over the path's blocks, smoothed
over paths that follow one another on the page, and fused into one score.  Paths above a share of the
best score hold the article; the smallest element around them then gives the whole of it, headings and
short paragraphs included.  Menus, footers, adverts, notices and readers' comments never take part.  Other names
and forms are hints: they set text aside unless the element turns out to be built around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkline.sources.tables import read_table

#: Paths with at least this share of the best score count as content.
MIN_SHARE = 0.2
#: Outside an article element, paths with a larger share of link text are menus.
MAX_LINK_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
NOT_CONTENT = frozenset("head title script style noscript template nav footer aside button select textarea iframe "
                        "object svg canvas dialog menu".split())
#: Words in a class, id or role of parts that are never content, however much text they hold.
NEVER_CONTENT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored cookie cookies consent notice alert newsletter "
    "subscribe signup login comment comments disqus replies".split())
#: Words of parts that are set aside unless they turn out to be built around the article.
DOUBTFUL_NAMES = frozenset(
    "promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs footer sidebar aside complementary widget "
    "related recommended share sharing social popup modal overlay search contentinfo pagination pager".split())
HEADER_NAMES = frozenset("header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A doubtful element is built around the article if it holds this share of the prose, or half of it and a main heading.
WRAPPER_SHARE = 0.9
#: A start tag of the key closes open elements of the values that it cannot be in.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",), "body": ("head",)}
KEEPS_OPEN = frozenset("ul ol dl table article section div main body td th".split())
PUNCTUATION = re.compile(r"[.,;:!?、。，！？؟،]")


class _Element:
    __slots__ = ("tag", "path", "number", "last", "parent", "out", "doubtful", "around", "header", "in_article")

    def __init__(self, tag: str, parent: _Element | None, path: int, number: int, out: bool = False, doubtful: bool = False, header: bool = False):
        self.tag, self.parent, self.path = tag, parent, path
        #: Elements are numbered as they begin; those inside this one end with number ``last``.
        self.number = self.last = number
        self.out = out or bool(parent and parent.out)
        #: The closest doubtful element outside this one; elements are doubtful by their name or as forms.
        self.around = parent and (parent if parent.doubtful else parent.around)
        self.doubtful = doubtful
        #: The header outside any article element that holds this one.
        self.header: _Element | None = self if header else parent and parent.header
        self.in_article = tag in ("article", "main") or bool(parent and parent.in_article)

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


#: An element, its text and the number of characters in links.
Block = tuple[_Element, str, int]


class _Blocks(HTMLParser):
    """Collects the blocks of a page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, 0, 0)]
        self.n_open: Counter[str] = Counter()
        #: Paths are numbered; each is known by the path above it and its last tag.
        self.paths: dict[tuple[int, str], int] = {}
        self.count = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.links = self.link_chars = 0

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text, self.link_chars))
            self.text, self.link_chars = [], 0

    def end_elements(self, first: int) -> None:
        for element in self.open[first:]:
            element.last = self.count
            self.n_open[element.tag] -= 1
        del self.open[first:]

    def _close(self, tags: tuple[str, ...]) -> None:
        """Close the innermost open element of ``tags``, unless another container lies between."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.end_elements(i)
                return
            if self.open[i].tag in KEEPS_OPEN:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in CLOSES:
            self._close(CLOSES[tag])
        self._close(("p",))
        if tag in VOID:
            return
        above = self.open[-1]
        out, doubtful = tag in NOT_CONTENT, tag == "form"
        # The id of a heading names its topic.
        if attrs and not out and tag not in ("html", "body", "main") and tag not in HEADINGS:
            names = {n for k, v in attrs if v and k in ("class", "id", "role") for n in v.lower().split()}
            out = not names.isdisjoint(NEVER_CONTENT_NAMES) or any(k == "hidden" for k, _ in attrs)
            if tag != "article":
                # Names such as comments-area or site-footer also stand on elements around the article.
                split = [re.split("[-_]+", n) for k, v in attrs if v and k == "class" for n in v.lower().split()]
                parts = {part for n in split for part in (n[0], n[-1])}
                doubtful |= not (names | parts).isdisjoint(DOUBTFUL_NAMES) or not parts.isdisjoint(NEVER_CONTENT_NAMES) \
                    or not names.isdisjoint(HEADER_NAMES) and not above.in_article
        self.count += 1
        self.n_open[tag] += 1
        path = self.paths.setdefault((above.path, tag), len(self.paths) + 1)
        self.open.append(_Element(tag, above, path, self.count, out, doubtful, tag == "header" and not above.in_article))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or not self.n_open[tag]:
            return
        self.end_block()
        first = len(self.open) - 1
        while self.open[first].tag != tag:
            first -= 1
        self.end_elements(first)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def page_blocks(html: str) -> list[Block]:
    """Blocks of a page in order, without parts that are never content."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.end_elements(0)
    return parser.blocks


def _prose(blocks: list[Block]) -> int:
    """Characters outside links."""
    return sum(max(0, len(text) - linked) for _, text, linked in blocks)


def without_doubtful(blocks: list[Block]) -> list[Block]:
    """Blocks outside doubtful elements; those built around the article are no longer doubtful."""
    held: dict[_Element, int] = {}
    titled: set[_Element] = set()
    for block in blocks:
        e = block[0] if block[0].doubtful else block[0].around
        if e:
            held[e] = held.get(e, 0) + _prose([block])
            if block[0].tag == "h1":
                titled.add(e)
            while e.around and e.around not in held:
                e = e.around
                held[e] = 0
    if not held:
        return blocks
    ordered = sorted(held, key=lambda e: e.number)
    for e in reversed(ordered):
        if e.around:
            held[e.around] += held[e]
            if e in titled:
                titled.add(e.around)
    total = _prose(blocks)
    dropped: dict[_Element | None, bool] = {None: False}
    for e in ordered:
        wrapper = held[e] >= WRAPPER_SHARE * total or e in titled and 2 * held[e] > total
        dropped[e] = not wrapper or dropped[e.around]
    return [b for b in blocks if not dropped[b[0] if b[0].doubtful else b[0].around]]


def path_sums(blocks: list[Block]) -> dict[int, tuple[int, int, int, int]]:
    """Number of blocks, characters outside and inside links, and punctuation of each tag path, in page order."""
    sums: dict[int, list[int]] = {}
    for element, text, linked in blocks:
        s = sums.setdefault(element.path, [0, 0, 0, 0])
        s[0] += 1
        s[1] += max(0, len(text) - linked)
        s[2] += min(linked, len(text))
        s[3] += len(PUNCTUATION.findall(text)) if linked < len(text) else 0
    return {path: tuple(s) for path, s in sums.items()}


def path_scores(sums: dict[int, tuple[int, int, int, int]]) -> dict[int, float]:
    """Smoothed and fused ratio of each tag path."""
    ratios = [(length / n, marks / n) for n, length, _, marks in sums.values()]
    smooth = []
    for i, here in enumerate(ratios):
        near = [ratios[j] for j in (i - 1, i + 1) if 0 <= j < len(ratios)]
        smooth.append([0.5 * here[k] + 0.5 * (sum(r[k] for r in near) / len(near) if near else here[k]) for k in (0, 1)])
    # Without any text of its own a path stays at zero, whatever is near it.
    return {path: (length * (1 + marks)) ** 0.5 if own[0] else 0.0
            for path, own, (length, marks) in zip(sums, ratios, smooth)}


def main_text(html: str | None) -> str:
    """The article of a page as blocks joined by blank lines; empty if it has none."""
    found = without_doubtful(page_blocks(html)) if html else []
    blocks = [b for b in found if not b[0].header]
    article = [b for b in blocks if b[0].in_article]
    in_article = bool(article) and 2 * _prose(article) >= _prose(blocks)
    if in_article:
        blocks = found = article
    if not blocks:
        return ""
    sums = path_sums(blocks)
    scores = path_scores(sums)
    limit = MIN_SHARE * max(scores.values())
    content = {path for path, score in scores.items() if score >= limit and score > 0}
    # The innermost element around the first and the last of them holds them all.
    ends = [e.parent or e for e, _, _ in blocks if e.path in content] or [e for e, _, _ in blocks]
    root, last = min(ends, key=lambda e: e.number), max(ends, key=lambda e: e.number)
    while not root.holds(last):
        root = root.parent

    def kept(e: _Element) -> bool:
        if not root.holds(e):
            return False
        if e.header:  # A header beside the paragraphs is the article's own, one below the body is the site's.
            return e.header.parent.tag not in ("", "html", "body")
        # Blocks are judged with all others of their path, so a paragraph may well be one link.
        return in_article or e.tag in ("h1", "h2") or sums[e.path][2] <= MAX_LINK_SHARE * sum(sums[e.path][1:3])

    return "\n\n".join(text for e, text, _ in found if kept(e))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` of every page; null, empty or text-free pages have an empty text.

    Pages are read whole and each on its own, so repeated rows give equal texts; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr("*", "cast(length(text) as long) n_chars")
