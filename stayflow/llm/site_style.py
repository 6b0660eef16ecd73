"""Main text of web pages, found with a style tree of each site.

The element trees of a host's pages are merged: blocks in the same place and style are one node.
A node's content importance is the entropy of its texts over the pages: what repeats on every page
says nothing. Equal pages count once, and only texts that many pages share are removed. Its
presentation importance is the entropy of the layouts it stands in: an article is laid out anew on
each page, a menu never, so links that always stand in the same layout are a menu, whatever it is
called. What a single page shows of itself, the elements and names of menus, notices, forms and the
like, is left out before.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.html_blocks import Block, text_blocks
from stayflow.session import materialize

LOW_IMPORTANCE = 0.1   # share of the entropy that texts new on every page would have
COMMON_TEXT = 0.1      # share of a node's texts that one must make up to be removed there
MIN_PAGES = 5          # pages a node must be on before it is judged
LINKED = 0.8           # share of a text in links that makes it a link, and of a node's texts that makes it a menu
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
SIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "fieldset", "head"}
MAIN_ELEMENTS = {"article", "main"}
#: Whole names of a class, id or role, alone or with usual first and last parts: 'site-footer' and 'comments-area', but not 'has-sidebar' or 'tag-search'.
SIDE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|header|footer|cookie|social|post|user)[_-])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|navigation|navbar|nav|menu|breadcrumbs?|sidebar|complementary|footer|masthead|contentinfo|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies|share|sharing|social|related|recommended|login|search)"
    r"(?:[_-](?:area|bar|box|banner|notice|list|links|items?|menu|nav|buttons?|icons?|form|posts|articles|signup|widget|left|right|top|bottom|\d+))*(?=$|\s)")


def shown_as_article(blocks: list[Block]) -> list[bool]:
    """Which blocks the presentation marks as main text.

    Where a page has an article element, only what lies in it counts; elsewhere all but
    menus, and lists of links. Names say nothing about the outermost article or main element and
    what is around it, as themes put words on layout and topics there.
    """
    kinds = [[x.split(" ", 1) for x in b.path] for b in blocks]
    first = [next((i for i, k in enumerate(path) if k[0] in MAIN_ELEMENTS), -1) for path in kinds]
    inside = [i >= 0 for i in first]
    side = [any(k[0] in SIDE_ELEMENTS or k[0] == "header" and not within or i > start and k[0] not in ("html", "body") and len(k) > 1 and SIDE_NAMES.search(k[1])
                for i, k in enumerate(path)) for path, within, start in zip(kinds, inside, first)]
    has_main = any(i and not s for i, s in zip(inside, side))
    return [not s and (i if has_main else b.linked < LINKED * len(b.text)) for b, i, s in zip(blocks, inside, side)]


def layouts(blocks: list[Block]) -> list[tuple[int, bool]]:
    """For each block a hash of the blocks around it, those with the same parent, in order, and whether it is one of several links there."""
    around: dict[tuple[str, ...], int] = {}
    for b in blocks:
        around[b.path[:-1]] = zlib.crc32("/".join(b.path[-1:]).encode(), around.get(b.path[:-1], 0))
    alike = Counter(b.path for b in blocks)
    return [(around[b.path[:-1]], b.path != () and alike[b.path] > 1 and b.linked >= LINKED * len(b.text) and b.path[-1].split(" ", 1)[0] not in HEADINGS) for b in blocks]


def _pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string()), ("layout", pa.int64()), ("link", pa.bool_())]))
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            found = []
            for page in part.column("html").to_pylist():
                blocks = text_blocks(page or "")
                found.append([{"node": "/".join(b.path), "text": b.text, "layout": layout, "link": link}
                              for b, main, (layout, link) in zip(blocks, shown_as_article(blocks), layouts(blocks)) if main])
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, kind)], ["page_id", "url", "blocks"])


def _importance(parts: DataFrame, *more: Column) -> DataFrame:
    """Per ``host`` and ``node`` the number ``n`` of its parts and ``importance``: their entropy, as a share of what parts that never repeat would have."""
    nodes = parts.groupBy("host", "node").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("repeated"), *more)
    return nodes.filter(F.col("n") >= MIN_PAGES).withColumn("importance", 1 - F.col("repeated") / (F.col("n") * F.log("n")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (``page_id``, ``url``, ``html``).

    Returns a row a page: ``page_id``, ``url``, ``text`` (its blocks joined by an empty line; empty if there are
    none) and ``n_chars``. A null page is empty. A page whose url is null or names no host is judged by its
    presentation alone. Repeated rows are kept. Other columns are ignored.
    """
    found = materialize(pages.select("page_id", "url", "html").mapInArrow(
        _pages, "page_id long, url string, blocks array<struct<node:string,text:string,layout:long,link:boolean>>")
        .withColumn("host", F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))), "page-blocks")
    # Only hashes are shuffled; equal pages of a host are one.
    node, text = lambda b: F.xxhash64(b["node"]), lambda b: F.xxhash64(b["node"], b["text"])
    texts = F.array_distinct(F.transform("blocks", lambda b: F.struct(node(b).alias("node"), text(b).alias("text"))))
    looks = F.array_distinct(F.transform("blocks", lambda b: F.struct(node(b).alias("node"), b["layout"].alias("layout"), b["link"].alias("link"))))
    distinct = found.filter("host != ''").groupBy("host", F.xxhash64("blocks").alias("page")).agg(F.first(texts).alias("texts"), F.first(looks).alias("looks"))
    texts = distinct.select("host", F.explode("texts").alias("b")).groupBy("host", "b.node", "b.text").count()
    looks = distinct.select("host", F.explode("looks").alias("b")).groupBy("host", "b.node", "b.layout").agg(F.count("*").alias("count"), F.count_if("b.link").alias("links"))
    # A node has few texts that make up such a share of it, so these lists stay short.
    repeated = (texts.join(_importance(texts).filter(F.col("importance") < LOW_IMPORTANCE), ["host", "node"])
                .filter((F.col("count") > 1) & (F.col("count") >= COMMON_TEXT * F.col("n"))).select("host", F.col("text").alias("hash")))
    menus = (_importance(looks, F.sum("links").alias("links")).filter((F.col("importance") < LOW_IMPORTANCE) & (F.col("links") >= LINKED * F.col("n")))
             .select("host", F.col("node").alias("hash")))
    noise = repeated.unionByName(menus).groupBy("host").agg(F.collect_list("hash").alias("noise"))
    noise = materialize(noise, "site-noise")  # mostly small, and of known size: pages then needn't be shuffled
    kept = F.when(F.col("noise").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda b: ~F.array_contains("noise", text(b)) & ~F.array_contains("noise", node(b))))
    return (found.join(noise, "host", "left").withColumn("text", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main texts of all stored pages."""
    return extract_main_text(spark.read.parquet(f"{path}/pages.parquet"))
