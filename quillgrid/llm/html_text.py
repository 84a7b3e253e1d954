"""Extract the main text of web pages, without the parts that a site repeats on its pages.

Every page is read into a list of texts and element boundaries.  An element's
subtree, tags and texts together, is hashed; Spark counts in how many different
pages of the same host each hash occurs.  Containers found on ``LEAST_PAGES`` of
them are the site's template and are deleted, however many pages the host has.
Pages with the same text are copies and count once, so that an article is no
template because its page is there many times.

Headings, paragraphs, list items and table cells are text and never count by
themselves, as "Introduction" may stand on any page.  Inside an article, neither
do sections with a heading, nor lists and tables that don't consist of links.

Elements whose name, role or class says that they are no content (menus, adverts,
comments, forms) are deleted on any page.  Words that an article may use as well,
such as "search" or "related", need a second sign: that the element has no heading
or consists of links.  If a page has an article or a main part, only that is taken.

Defined results for odd rows: a page without html has an empty text; one
without a host is cleaned by names and classes alone; repeated rows are
extracted each on their own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

#: A subtree belongs to the template if it is on so many different pages of a host.
LEAST_PAGES = 8

#: Elements without article text
DROPPED = frozenset("nav footer aside form script style noscript template iframe svg canvas button select textarea title object dialog menu".split())
#: Words in an element's class, id or role that mark it as no article text
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor banner sidebar nav navbar navigation breadcrumb breadcrumbs "
    "footer comment comments disqus cookie cookies gdpr popup newsletter pagination".split()
)
#: Words that do so only together with a second sign
DOUBTFUL_WORDS = frozenset(
    "menu notice notices consent modal dialog alert search share sharing social related recommended promo promotion respond subscribe signup login pager widget".split()
)
#: Roles of page parts that are no article text
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span strike strong sub sup time tt u var wbr img".split()
)
#: Elements that a new one of the same group closes
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARENTS = frozenset("ul ol dl table tbody thead tfoot select article main section div body".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th tr dt dd figcaption".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table tbody thead tfoot".split())
MAIN = frozenset(("article", "main"))
OUTER = frozenset(("", "html", "body", "article", "main"))

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))""",
    re.DOTALL,
)
MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)


def _without(kept: list[bool], ranges: list[tuple[int, int]]) -> list[bool]:
    """``kept`` with False in all ranges, which may lie in each other."""
    edges, inside = Counter(), 0
    for start, stop in ranges:
        edges[start] += 1
        edges[stop] -= 1
    out = []
    for i, keep in enumerate(kept):
        inside += edges[i] if i in edges else 0
        out.append(keep and not inside)
    return out


class Element:
    """An open element; ``digest`` takes in its texts and the digests of the elements closed inside it."""

    def __init__(self, tag: str, start: int, sign: str, in_main: bool):
        self.tag, self.start, self.sign, self.in_main = tag, start, sign, in_main
        self.digest = xxhash.xxh64(tag)
        #: Letters of text, those of them in links, and whether there is a heading
        self.letters, self.linked, self.headed = 0, 0, tag in HEADINGS

    def consists_of_links(self) -> bool:
        return 2 * self.linked > self.letters


class Page:
    """A page's texts in order, with ``None`` wherever a block begins or ends, and its countable subtrees."""

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.kept: list[bool] = []
        self.in_main: list[bool] = []
        #: hash, and the range of pieces it covers
        self.subtrees: list[tuple[int, int, int]] = []
        #: ranges of pieces that turned out to be no content
        self.dropped: list[tuple[int, int]] = []
        self._open = [Element("", 0, "", False)]
        self._tags: Counter[str] = Counter()
        self._read(source)
        self._close(1)

    def _add(self, piece: str | None) -> None:
        element = self._open[-1]
        if piece:
            element.digest.update(piece.encode("utf-8", "replace"))
            element.letters += len(piece.strip())
        self.pieces.append(piece)
        self.kept.append(element.sign != "no")
        self.in_main.append(element.in_main)

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            token = TOKEN.search(source, at)
            if text := source[at:token.start() if token else len(source)]:
                self._add(html.unescape(text))
            if not token:
                break
            at = token.end()
            closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
            if closing:
                if depth := self._depth({tag}, frozenset()):
                    self._close(depth)
            elif tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            elif tag:
                self._start(tag, attributes)

    def _depth(self, tags: set[str], limits: frozenset[str]) -> int:
        """Place of the innermost open element of these, 0 if there is none inside of ``limits``."""
        if not any(self._tags[tag] for tag in tags):
            return 0
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in limits:
                return 0
        return 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            if depth := self._depth(SIBLINGS.get(tag, {"p"}), PARENTS):
                self._close(depth)
            self._add(None)
        if tag not in VOID:
            parent = self._open[-1]
            sign = "no" if parent.sign == "no" else _sign(tag, attributes, parent.in_main)
            self._open.append(Element(tag, len(self.pieces), sign, parent.in_main or tag in MAIN and sign != "no"))
            self._tags[tag] += 1

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element, parent = self._open.pop(), self._open[-1]
            self._tags[element.tag] -= 1
            parent.digest.update(element.digest.digest())
            if element.sign != "no":
                parent.letters += element.letters
                parent.linked += element.letters if element.tag == "a" else element.linked
                parent.headed |= element.headed
            if element.sign == "links" and element.consists_of_links() or element.sign == "bare" and (element.consists_of_links() or not element.headed):
                self.dropped.append((element.start, len(self.pieces)))
            if element.tag in INLINE:
                continue
            part = element.in_main and (element.headed or element.tag in LISTS) and not element.consists_of_links()
            if element.letters and not (part or element.sign == "no" or element.tag in OUTER or element.tag in PARAGRAPHS):
                self.subtrees.append((element.digest.intdigest() - (1 << 63), element.start, len(self.pieces)))
            self._add(None)

    def text(self, template: set[int]) -> str:
        """The kept texts outside of the template; white space is one space, and so is the border of two blocks."""
        content = _without(self.kept, self.dropped)
        only_main = any(main and keep for main, keep in zip(self.in_main, content, strict=True))
        kept = _without(content, [(start, stop) for subtree, start, stop in self.subtrees if subtree in template])
        wanted = ((piece if keep else None) for piece, keep, main in zip(self.pieces, kept, self.in_main, strict=True) if main or not only_main)
        return " ".join("".join(" " if piece is None else piece for piece in wanted).split())


def _sign(tag: str, attributes: str, in_main: bool) -> str:
    """What an element's name, class, id or role says of its text.

    "no": it is no article text.  "bare": it is none unless it has a heading, and
    "links": it is none if it consists of links.  The last word of a name says what
    the thing is: a site-notice is a notice, but a share-price is no share button.
    Ids of text elements say nothing, since many sites make them from headings.
    """
    if tag in DROPPED or tag == "header" and not in_main:
        return "no"
    sign = ""
    for name, value in MARKS.findall(attributes) if len(attributes) > 1 and tag not in OUTER else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value.strip() == "true" or name == "role" and not DROPPED_ROLES.isdisjoint(value.split()):
            return "no"
        if name not in ("class", "id") or name == "id" and tag in PARAGRAPHS:
            continue
        for label in value.split():
            words = [word for word in re.split(r"[^a-z]+", label) if word]
            telling = words[-1:] if name == "id" else words
            if tag in PARAGRAPHS:
                telling = words if len(words) == 1 else []
            if not DROPPED_WORDS.isdisjoint(telling) or "header" in telling and not in_main and tag not in PARAGRAPHS:
                return "no"
            if not DROPPED_WORDS.isdisjoint(words) or not DOUBTFUL_WORDS.isdisjoint(words):
                bare = tag not in PARAGRAPHS and not DOUBTFUL_WORDS.isdisjoint(words[-1:])
                sign = "bare" if bare or sign == "bare" else "links"
    return sign


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct subtrees of each page, their hashes mixed with the host's, and a hash of the page's text."""
    for batch in batches:
        rows = []
        for key, host, source in zip(*(batch.column(name).to_pylist() for name in ("page", "host", "html")), strict=True):
            page = Page(source or "")
            if page.subtrees:
                site, content = _hash(host), _hash(page.text(set()))
                rows += [(key, site ^ subtree, content) for subtree in {s for s, *_ in page.subtrees}]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["page", "subtree", "content"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for host, source, template in zip(*(batch.column(name).to_pylist() for name in ("host", "html", "template")), strict=True):
            site = _hash(host)
            texts.append(Page(source or "").text({site ^ subtree for subtree in template or ()}))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def page_templates(pages: DataFrame) -> DataFrame:
    """``page, template``: which subtrees of each of ``pages(page, host, html)`` are on many different pages of its host."""
    subtrees = materialize(
        pages.where("host <> ''").select("page", "host", "html").mapInArrow(_subtrees, "page long, subtree long, content long"), "page_subtrees"
    )
    recurring = subtrees.select("subtree", "content").distinct().groupBy("subtree").count().where(F.col("count") >= LEAST_PAGES)
    found = subtrees.select("page", "subtree").distinct().join(recurring.select("subtree"), "subtree")
    return materialize(found.groupBy("page").agg(F.collect_list("subtree").alias("template")), "page_templates")


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^.*?://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host")).withColumn("page", F.xxhash64("page_id", "url", "html"))
    return pages.join(page_templates(pages), "page", "left").select("page_id", "url", "host", "html", "template").mapInArrow(
        _extract, "page_id long, url string, text string"
    )


def page_texts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    return extract_texts(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
