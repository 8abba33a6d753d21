"""Main text of crawled pages: markup first, page differencing for the rest.

A page becomes lines, one for each block of text. Blocks that their markup names as
navigation, header, footer, sidebar, notice, advert, form or reader comments are left out.
If the page marks its article, the lines in it are the main text.

Where no article is marked, template text is found by differencing: pages of a host are
ordered by URL path, each is paired with the neighbour that shares the longer path, their
lines are aligned by a longest common subsequence, and lines that both have are deleted.
Lines of a marked article stay even if both pages have them: quotes and copies are content.
Two pages with the same lines tell nothing about the template, so nothing is deleted then.

Pages are paired through their global order, in blocks of equal size, so a host may have
any share of all pages. Only hashes of lines are sorted, never texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.llm.order import sent_if_small, with_neighbours
from shelfcast.llm.text import slices
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.tables import table_path

BLOCK_PAGES = 256
#: Bits of the alignment table of two pages that are held at once.
ALIGNMENT_BITS = 1 << 28

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
NO_CONTENT = set("aside button canvas dialog footer form iframe menu nav noscript object script select style svg template textarea title".split())
#: Class names, ids and roles, or their first or last part, that mark a block as no part of the article.
NO_CONTENT_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe".split()
)
NEGATIONS = {"has", "no", "with", "without"}
_NAME_PARTS = re.compile(r"[-_]+")


def _is_named_noise(attributes: list[tuple[str, str | None]], names: set[str]) -> bool:
    for attribute, value in attributes:
        if attribute in ("class", "id", "role") and value:
            for name in value.lower().split():
                parts = _NAME_PARTS.split(name)
                if parts[0] not in NEGATIONS and (parts[0] in names or parts[-1] in names):
                    return True
    return False


class PageLines(HTMLParser):
    """Text of a page by blocks: ``lines`` with white space made single, and ``in_article`` for each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.in_article: list[bool] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether its text is left out, whether it is in an article
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append(line)
            self.in_article.append(bool(self.open) and self.open[-1][2])

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            block = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] in BLOCKS), None)
            if block is not None and (self.open[block][0] == "p" or self.open[block][0] == tag == "li"):
                del self.open[block:]  # a new block ends an open paragraph, and an item the one before it
        if tag in VOID:
            return
        _, hidden, article = self.open[-1] if self.open else ("", False, False)
        if tag in NO_CONTENT or tag == "header" and not article:
            hidden = True
        elif tag not in ("html", "body", "main") and attributes:
            hidden = hidden or _is_named_noise(attributes, NO_CONTENT_NAMES if article else NO_CONTENT_NAMES | {"header"})
        self.open.append((tag, hidden, article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in BLOCKS and tag not in BLOCKS:
                return  # inline markup doesn't close blocks

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines that may be main text, and whether they are those of a marked article."""
    page = PageLines(html or "")
    marked = any(page.in_article)
    return [line for line, inside in zip(page.lines, page.in_article) if inside or not marked], marked


def _alignment_rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each line of ``b``, which lines of ``a`` don't lengthen the common subsequence up to there, as bits."""
    places: dict[int, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    row = everything = (1 << len(a)) - 1
    for line in b:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & everything
        yield row


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    if len(a) * len(b) > ALIGNMENT_BITS and len(b) > 1:
        # cut b in half, and a where both halves together have most in common
        half = len(b) // 2
        upto = [_lengths(a, b[:half]), _lengths(a[::-1], b[half:][::-1])[::-1]]
        cut = int(np.argmax(upto[0] + upto[1]))
        return common_lines(a[:cut], b[:half]) + [cut + i for i in common_lines(a[cut:], b[half:])]
    rows = list(_alignment_rows(a, b))
    i, j, out = len(a), len(b), []
    while i and j:
        if rows[j - 1] >> i - 1 & 1:
            i -= 1
            continue
        j -= 1
        if not j or rows[j - 1] >> i - 1 & 1:
            i -= 1
            out.append(i)
    return out[::-1]


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` and each beginning of ``a``."""
    row = (1 << len(a)) - 1
    for row in _alignment_rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), count=len(a), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def _template_lines(pages: pd.DataFrame, block_pages: int) -> pd.DataFrame:
    """Lines to delete from each page of a block without a marked article."""
    pages = pages.sort_values("place", ignore_index=True)
    host, path, lines = (pages[c].tolist() for c in ("host", "path", "lines"))
    out = []
    for k in np.flatnonzero((pages["place"] // block_pages == pages["block"]) & ~pages["marked"]).tolist():
        near = [n for n in (k - 1, k + 1) if 0 <= n < len(pages) and host[n] == host[k] and list(lines[n]) != list(lines[k])]
        if near:
            other = max(near, key=lambda n: len(commonprefix([path[n], path[k]])))
            shared = common_lines(list(lines[k]), list(lines[other]))
            if shared:
                out.append((pages["key"][k], pages["check"][k], shared))
    return pd.DataFrame(out, columns=["key", "check", "template"])


def main_text(pages: DataFrame, html: str = "html", url: str = "url", block_pages: int = BLOCK_PAGES) -> DataFrame:
    """``pages`` with the string ``text`` instead of ``html``: the blocks of the main text, joined by one space.

    A null or empty page has an empty text. Pages whose url is null or has no host are taken
    as one site. Repeated rows are one page with the same text for each. An input column
    named ``text`` is replaced.
    """
    # a page is known by 128 bits of its url and html, so it can be found again without keeping either
    keys = [F.xxhash64(url, html).alias("key"), F.xxhash64(F.lit(1), html, url).alias("check")]
    address = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", 0)
    host, path = (F.regexp_extract(address, r"://([^/?#]*)([^?#]*)", k) for k in (1, 2))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_lines(html) for html in batch["html"].to_pylist()]
            lines = [[xxhash.xxh3_64_intdigest(line) >> 1 for line in lines] for lines, _ in found]
            columns = [pa.array(lines, pa.list_(pa.int64())), pa.array([marked for _, marked in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("key", "check", "host", "path")), *columns], names=names)

    names = ["key", "check", "host", "path", "lines", "marked"]
    read = pages.select(*keys, F.lower(host).alias("host"), path.alias("path"), F.col(html).alias("html"))
    outline = read.mapInArrow(hashed, "key long, check long, host string, path string, lines array<long>, marked boolean").dropDuplicates(["key", "check"])
    ordered = with_row_number(outline, "host", "path", "key", "check", name="place")
    blocks = with_neighbours(ordered, block_pages, "place").groupBy("block")
    template = blocks.applyInPandas(lambda rows: _template_lines(rows, block_pages), "key long, check long, template array<int>")
    # a page with a thousand template lines takes 4 kB here
    template = sent_if_small(template, row_bytes=4096)

    kept = [c for c in pages.columns if c not in (html, "text")]
    out = StructType([*pages.select(kept).schema, StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = []
            for html, template in zip(batch["_html"].to_pylist(), batch["_template"].to_pylist()):
                lines, gone = page_lines(html)[0], set(template or ())
                texts.append(" ".join(line for i, line in enumerate(lines) if i not in gone))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], names=out.names)

    rows = pages.select(F.struct(*kept).alias("row"), F.col(html).alias("_html"), *keys).join(template, ["key", "check"], "left")
    return rows.select("row.*", "_html", F.col("template").alias("_template")).mapInArrow(extract, out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
