"""The main text of web pages.

Markup decides where it can: a page's ``<article>`` holds its text, but for what is marked as a menu, an
advert, a form, comments or the like. A page without one is compared with the other pages of its host. Their
words are laid end to end, and the places are sorted by the words that follow them, as in a suffix array that
is cut off at ``LONG`` words. Neighbours that agree on all of these but stand on different pages are the
host's boilerplate, whatever its markup; the runs that only one page has are its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.url_filter import url_host
from batchlens.llm.words import NON_SPACE, mix, split_words
from batchlens.sources.tables import TableFolder, materialize

# Words that a repeated run has at least.
LONG = 10
BLANK_LINE = "\n\n"

# Elements that stand alone.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end one block of text and begin the next.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "ul"}
# Elements without main text.
ASIDE = {"aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
         "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# The same by what elements are called in their class, id or role.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe"}
# An element that begins ends open ones of these kinds, but none outside of the nearest of WALLS.
ENDS = {"li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "td": ["td", "th"], "th": ["td", "th"],
        "tr": ["td", "th", "tr"], "option": ["option"]}
WALLS = {"article", "aside", "blockquote", "body", "button", "div", "dl", "footer", "form", "header", "main", "menu",
         "nav", "ol", "section", "table", "ul"}

class PageParser(HTMLParser):
    """Collects the blocks of a page, those of its articles apart."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements with whether their text is left out and whether it belongs to an article.
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]
        self.count: Counter[str] = Counter()
        self.words: list[str] = []
        self.article: list[str] = []
        self.other: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for name in ["p", *ENDS.get(tag, [])] if tag in BLOCKS else ENDS.get(tag, []):
            if self.count[name] and self._is_near(name):
                self._close(name)
        if tag in BLOCKS:
            self._end_block()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag in VOID:
            return
        _, aside, article = self.open[-1]
        # What an element holds among other things, as in "with-sidebar", does not count.
        names = {word for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split() if not name.startswith(("has-", "no-", "with-"))
                 for word in re.split("[^a-z0-9]+", name)}
        if tag == "article":
            aside, article = aside or bool(names & {"comment", "comments", "replies"}), True
        elif tag not in ("html", "body", "main"):
            aside = aside or tag in ASIDE or (tag == "header" and not article) or bool(names & ASIDE_NAMES)
        self.open.append((tag, aside, article))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self.count[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.words.append(data)

    def finish(self) -> None:
        self.close()
        self._end_block()

    def _is_near(self, tag: str) -> bool:
        """Whether the innermost open element of a kind is not outside of a wall."""
        return next(name for name, _, _ in reversed(self.open) if name == tag or name in WALLS or not name) == tag

    def _close(self, tag: str) -> None:
        name = None
        while name != tag:
            name = self.open[-1][0]
            if name in BLOCKS:
                self._end_block()
            self.open.pop()
            self.count[name] -= 1

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            (self.article if self.open[-1][2] else self.other).append(text)
        self.words = []


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The blocks of text of a page, and whether an article holds them."""
    page = PageParser()
    page.feed(html or "")
    page.finish()
    return (page.article, True) if page.article else (page.other, False)


def run_hashes(blocks: list[str], length: int) -> np.ndarray:
    """A 64-bit value for the ``length`` words that follow each place of a page, up to the last full run."""
    value = split_words(pa.array([" ".join(blocks)]), NON_SPACE).hashes()
    places = max(len(value) - length + 1, 0)
    out = np.zeros(places, np.uint64)
    for step in range(length):
        out = mix(out ^ value[step:step + places])
    return out.view(np.int64)


def without_runs(blocks: list[str], starts: list[int], length: int) -> list[str]:
    """Blocks without the words in runs that start at the given places."""
    first, kept = 0, []
    covered = {place for start in starts for place in range(start, start + length)}
    for block in blocks:
        words = block.split(" ")
        left = " ".join([w for place, w in enumerate(words, first) if place not in covered])
        first += len(words)
        if left:
            kept.append(left)
    return kept


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text", long: int = LONG) -> DataFrame:
    """Pages with their main text in place of their html.

    White space inside a block is one blank, and blocks are parted by an empty line. A page without text,
    a null or empty one included, has an empty text. Pages that have the same words are one when a host's
    pages are compared, so none of them loses its text to the others; pages without a host are not
    compared. A column named like the result is replaced.
    """
    given = [c for c in pages.columns if c not in (html, into)]
    rows = pages.select(F.struct(*given).alias("row"), url_host(F.col(url)).alias("host"),
                        F.monotonically_increasing_id().alias("page"), F.col(html).alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(text.as_py()) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([blocks for blocks, _ in found], pa.list_(pa.string())),
                 pa.array([article for _, article in found], pa.bool_())], names=["row", "host", "page", "blocks", "article"])

    kind = rows.schema["row"].dataType.simpleString()
    # Pages are parsed once: the comparison and the result both read what is stored.
    read_pages = materialize(rows.mapInArrow(read, f"row {kind}, host string, page long, blocks array<string>, article boolean"),
                             purpose="pages")
    compared = ~F.col("article") & (F.col("host") != "")
    unmarked = read_pages.filter(compared)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, page, words, blocks in zip(*batch.columns, strict=True):
                runs = run_hashes(blocks.as_py(), long)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(host, len(runs)), pa.repeat(page, len(runs)), pa.repeat(words, len(runs)),
                     pa.array(np.arange(len(runs), dtype=np.int32)), pa.array(runs)],
                    names=["host", "page", "words", "place", "run"])

    places = unmarked.select("host", "page", F.xxhash64("blocks").alias("words"), "blocks").mapInArrow(
        suffixes, "host string, page long, words long, place int, run long")
    repeated = (places.groupBy("host", "run").agg(F.min("words").alias("low"), F.max("words").alias("high"))
                .filter("low < high").select("host", "run"))
    starts = (places.join(repeated, ["host", "run"]).groupBy("page").agg(F.collect_list("place").alias("starts")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for blocks, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                texts.append(BLANK_LINE.join(without_runs(blocks, starts, long) if starts else blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    # Only pages that are compared move.
    left = (unmarked.join(starts, "page", "left").select("row", "blocks", "starts")
            .mapInArrow(join, f"row {kind}, text string"))
    whole = read_pages.filter(~compared).select("row", F.array_join("blocks", BLANK_LINE).alias("text"))
    return whole.unionByName(left).select("row.*", F.col("text").alias(into))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = TableFolder(spark, data_dir).table("pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
