"""Main text of web pages, without page furniture and without site templates.

Elements whose tag or role says what they are (menus, footers, forms) are skipped
while a page is parsed. Forms, and those whose class or id says so (adverts, comments), are
left out at its end, unless they hold the page's first article or most of its text. What looks like content
but recurs across a site is found by counting: each subtree is hashed, hashes are
counted per host, and subtrees on many pages of their host are deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.work import map_batches, stored

FURNITURE = frozenset("head title script style noscript template nav aside footer button select textarea "
                      "iframe object svg canvas dialog menu audio video".split())
#: Class names and ids that mark page furniture.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner sidebar menu "
                  "nav navbar navigation breadcrumb breadcrumbs comment comments disqus replies cookie cookies consent "
                  "notice notification newsletter subscribe signup popup modal overlay share sharing social related "
                  "recommended footer masthead toolbar widget pagination pager".split())
#: First parts of class names, as in comment-list, that mark reader comments and cookie notices.
MARK_STEMS = frozenset("comment comments cookie cookies consent".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
#: Inside the article, prose may recur (quotes, copies); only these can be template parts there.
BOXES = frozenset("div section aside ul ol dl table figure header article".split())


class PageParser(HTMLParser):
    """Collects text blocks, and the subtrees they lie in, of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, skipped, hash of its content, first block, and articles begun before it (-1: class and id mark no furniture).
        self.open: list[tuple[str, bool, object, int, int]] = []
        self.text: list[str] = []
        self.blocks: list[tuple[str, int]] = []  # text, 2 inside an article, 1 inside main, else 0
        self.subtrees: list[tuple[int, int, int, str]] = []
        self.marked: list[tuple[int, int, bool]] = []  # blocks of elements without the page's article whose tag, class or id marks furniture
        self.articles = 0

    def _depth(self) -> int:
        tags = [t for t, *_ in self.open]
        return 2 if "article" in tags else int("main" in tags)

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.blocks.append((text, self._depth()))
                if self.open:
                    self.open[-1][2].update(text.encode(errors="replace") + b"\0")

    def _close(self) -> None:
        tag, skipped, content, first, articles = self.open.pop()
        # An article in a marked element is a comment or teaser if another one began before.
        marked = articles == self.articles or articles > 0
        digest = content.digest()
        if not skipped and len(self.blocks) > first:
            self.subtrees.append((int.from_bytes(digest, "little", signed=True), first, len(self.blocks), tag))
        if marked:
            self.marked.append((first, len(self.blocks), articles > 0))
        if self.open:
            # Changing adverts don't make the parts around them differ.
            self.open[-1][2].update(tag.encode() + (b"" if marked else digest))

    def _skipping(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag in VOID or not (self._hidden(attrs) or self._marked(attrs)):
                return
        if tag in VOID:
            self.text.append(" ")
            return
        self._end_block()
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
            self._close()
        skip = (self._skipping() or tag in FURNITURE or tag == "header" and not self._depth()
                or tag not in ("html", "body", "main") and self._hidden(attrs))
        self.articles += tag == "article" and not skip
        marked = tag == "form" or tag not in ("html", "body", "main", "article") and self._marked(attrs)
        self.open.append((tag, skip, hashlib.blake2b(digest_size=8), len(self.blocks), self.articles if marked else -1))

    def _marked(self, attrs: list[tuple[str, str | None]]) -> bool:
        names = [n for name, value in attrs if name in ("class", "id") and value for n in value.lower().split()]
        return any(n in MARKS or n.replace("_", "-").split("-")[0] in MARK_STEMS for n in names)

    def _hidden(self, attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            if name == "role" and value in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog"):
                return True
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        tags = [t for t, *_ in self.open]
        if tag in tags:
            self._end_block()
            for _ in range(len(tags) - (len(tags) - 1 - tags[::-1].index(tag))):
                self._close()
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._skipping():
            self.text.append(data)

    def finish(self) -> tuple[list[str], list[tuple[int, int, int]]]:
        """Blocks of the most specific part that has text, and the subtrees in it that may be templates."""
        self.close()
        self._end_block()
        while self.open:
            self._close()
        ends = [0, *accumulate(len(text) for text, _ in self.blocks)]
        # What follows the start of an article goes whatever its size: there may be more comments than article.
        furniture = {i for a, b, later in self.marked if later or 2 * (ends[b] - ends[a]) <= ends[-1] for i in range(a, b)}
        part = max((d for i, (_, d) in enumerate(self.blocks) if i not in furniture), default=0)
        place, kept = {}, []
        for i, (text, depth) in enumerate(self.blocks):
            if depth == part and i not in furniture:
                place[i] = len(kept)
                kept.append(text)
        size = sum(map(len, kept))
        subtrees = []
        for digest, a, b, tag in self.subtrees:
            inside = [place[i] for i in range(a, b) if i in place]
            # A subtree with most of the text is the content itself, also where a site repeats the page.
            if inside and (part == 0 or tag in BOXES) and 2 * sum(len(kept[i]) for i in inside) <= size:
                subtrees.append((digest, inside[0], inside[-1] + 1))
        return kept, subtrees


def parse_page(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Text blocks of a page, and (hash, first block, end block) of its subtrees."""
    parser = PageParser()
    parser.feed(html or "")
    return parser.finish()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtree = pa.struct([("digest", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        parsed = [parse_page(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([p[0] for p in parsed], pa.list_(pa.string())),
             pa.array([[dict(zip(("digest", "first", "end"), s, strict=True)) for s in p[1]] for p in parsed],
                      pa.list_(subtree))], ["page_id", "url", "blocks", "subtrees"])


def extract_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.2) -> DataFrame:
    """page_id, url and main text of every page.

    Reads `page_id`, `url` and `html`; other columns are ignored. The text is that of
    the page's article, else of its main element, else of the whole body, in page
    order: white space inside a block becomes one space, and blocks are joined by
    one. A null or empty page, or one without content, has an empty text.

    A subtree is a site template if it is on at least `least_pages` pages and on
    `least_share` of its host's pages. One that holds over half of a page's text is
    never a template, so sites that repeat an article keep it. Pages without a host
    share one. Repeated rows are kept.
    """
    parsed = stored(map_batches(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), _parse,
        "page_id long, url string, blocks array<string>, "
        "subtrees array<struct<digest: long, first: int, end: int>>"), "parsed-pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosts = parsed.groupBy(host.alias("host")).agg(F.count("*").alias("host_pages"))
    counts = (parsed.select(host.alias("host"), F.explode(F.array_distinct("subtrees.digest")).alias("digest"))
              .groupBy("host", "digest").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages))
    templates = counts.join(hosts, "host").where(F.col("n") >= least_share * F.col("host_pages")).select("host", "digest")
    # Stored first: where cuts are few, Spark then joins them without shuffling the texts.
    cuts = stored(parsed.select("page_id", host.alias("host"), F.inline("subtrees")).join(templates, ["host", "digest"])
                  .groupBy("page_id").agg(F.collect_set(F.struct("first", "end")).alias("cuts")), "page-cuts")
    inside = lambda i: F.exists("cuts", lambda c: (c["first"] <= i) & (i < c["end"]))
    left = F.when(F.col("cuts").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda _, i: ~inside(i)))
    return parsed.join(cuts, "page_id", "left").select("page_id", "url", F.array_join(left, " ").alias("text"))
