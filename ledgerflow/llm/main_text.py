"""Main text of web pages, with what a site repeats on its pages removed.

All pages of a host are merged into one site style tree. Its nodes are places in the markup: the path
of elements with their classes. A node matters if its presentation varies from page to page (how
many blocks it holds) and its content does too; both are measured as entropies over the pages.
Branches of low importance (menus, notices, changing adverts) are cut from every page.
Where markup itself names a part of the page, by tag, role or class, that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

from ledgerflow.llm.url_rules import url_host
from ledgerflow.session import scratch_path
from ledgerflow.tables import read_table

#: Nodes below this importance, from 0 (the same on every page) to 1, are cut.
LEAST_IMPORTANCE = 0.3
#: Different pages that a host must show a node on before it is judged.
LEAST_PAGES = 5

# Elements that end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot
    thead tr ul""".split())
# Elements whose text is never shown as part of an article.
HIDDEN = frozenset("""aside audio button canvas datalist dialog embed footer form head iframe map menu nav noscript object script
    search select style svg template textarea title video""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Start tags that end an open element of one of these kinds, up to the nearest list or table.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "tbody": {"tr", "thead", "tbody"},
          "tfoot": {"tr", "thead", "tbody"}}
HOLDERS = frozenset("ul ol dl table".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in classes and ids that name something other than the article.
NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination paywall popup promo promoted recommended related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe subscription teaser toolbar widget widgets""".split())
# Names like has-sidebar describe a layout, not the element itself.
LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_]\S+")
LETTERS = re.compile("[a-z]+")


class Element:
    """An open or closed element: its place in the site style tree and what the markup says about it."""
    __slots__ = ("tag", "parent", "place", "cut", "named", "holds_article", "in_article")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str | None]):
        label = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        words = set(LETTERS.findall(LAYOUT.sub("", label)))
        self.tag, self.parent, self.holds_article = tag, parent, False
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        # Digits number single pages or posts, so they do not tell places apart.
        self.place = xxhash.xxh64_intdigest(f"{tag} {' '.join(sorted(words))}", parent.place if parent else 0)
        self.cut = tag in HIDDEN or (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes
        if tag == "header":
            self.cut = not self.in_article
        # The head of an article belongs to it.
        self.named = tag not in ("html", "body") and bool(words & NAMES - ({"header"} if self.in_article else set()))


class PageBlocks(HTMLParser):
    """Blocks of text of one page, each with its element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.elements: list[Element] = []
        self.blocks: list[tuple[Element | None, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.text:
            if block := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1] if self.open else None, block))
            self.text = []

    def end_element(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                self.end_block()
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag not in BLOCKS and (tag not in HIDDEN or tag in VOID):
            return
        self.end_block()
        if tag in BLOCKS:
            self.end_element({"p"}, HOLDERS)
            self.end_element({"head"})
        if tag in CLOSES:
            self.end_element(CLOSES[tag], HOLDERS)
        if tag in VOID:
            return
        element = Element(tag, self.open[-1] if self.open else None, dict(attrs))
        if tag in ("article", "main") and not element.named:
            for outer in self.open:
                outer.holds_article = outer.holds_article or not outer.in_article
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in HIDDEN:
            self.end_block()
            self.end_element({tag})

    def handle_data(self, data: str) -> None:
        self.text.append(data)

    def kept(self) -> list[tuple[int, str]]:
        """Place and text of the blocks that the markup does not name as something else, in page order."""
        for e in self.elements:
            e.cut = e.cut or (e.named and not e.holds_article) or (e.parent is not None and e.parent.cut)
        articles = any(e.tag in ("article", "main") and not e.cut for e in self.elements)
        return [(e.place if e else 0, text) for e, text in self.blocks
                if not (e and e.cut) and (not articles or (e and (e.in_article or e.tag in ("article", "main"))))]


def signed(value: int) -> int:
    """A 64-bit number as Spark's long."""
    return value - (1 << 64) if value >> 63 else value


@arrow_udf(ArrayType(StructType().add("place", "long").add("text", "string")))
def page_blocks(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The blocks of each page that its markup does not name as something else."""
    kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string())]))
    for batch in pages:
        yield pa.array([[(signed(place), text) for place, text in PageBlocks(html.as_py() or "").kept()] for html in batch], kind)


def style_tree(pages: DataFrame) -> DataFrame:
    """The nodes of the site style trees of all ``pages`` (host, blocks): host, place, pages, importance.

    Importance is the mean of two entropies over the pages, from 0 to 1: of the number of blocks
    (presentation), and of the texts (content), where a text on one page alone counts 1 and one on all
    pages 0. Pages with the same texts count once. Sums are formed before every shuffle, so a host
    with very many pages is no bottleneck.
    """
    digests = F.transform("blocks", lambda b: F.struct(b["place"].alias("place"), F.xxhash64(b["text"]).alias("text")))
    blocks = (pages.select("host", digests.alias("blocks")).withColumn("page", F.xxhash64("blocks"))
              .dropDuplicates(["host", "page"]).select("host", "page", F.inline("blocks")))
    layouts = blocks.groupBy("host", "place", "page").agg(F.count("*").alias("blocks")).groupBy("host", "place", "blocks").agg(
        F.count("*").alias("n"))
    shown = layouts.groupBy("host", "place").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same"))
    texts = blocks.distinct().groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    content = texts.groupBy("host", "place").agg(F.avg(F.log("n")).alias("spread"))
    size = F.log("pages")
    return shown.join(content, ["host", "place"]).select(
        "host", "place", "pages",
        F.when(F.col("pages") > 1, (1 - F.col("same") / F.col("pages") / size + 1 - F.col("spread") / size) / 2)
        .otherwise(1.0).alias("importance"))


def main_texts(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The main ``text`` of ``pages`` (url, html and any others), with their other columns.

    Blocks stand in page order, one on each line; white space within a block is one space. Null pages have an empty
    text. A node is judged once ``least_pages`` different pages of its host show it; pages without a
    host are judged by their own markup alone. Every page is parsed once; its blocks are kept in the scratch folder.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    path = scratch_path(pages.sparkSession, "page-blocks")
    (pages.select(row, url_host(F.col("url")).alias("host"), page_blocks("html").alias("blocks"))
     .write.option("compression", "zstd").parquet(path))
    parsed = pages.sparkSession.read.parquet(path)
    low = style_tree(parsed.filter("host != ''")).filter(
        (F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    # Written first, so that its true size decides how it is joined; most sites name their parts and have none.
    low.groupBy("host").agg(F.collect_set("place").alias("cut")).write.parquet(f"{path}-cut")
    cut = pages.sparkSession.read.parquet(f"{path}-cut")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("cut", b["place"]), F.lit(False)))
    return parsed.join(cut, "host", "left").select("row.*", F.array_join(F.transform(left, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return main_texts(read_table(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
