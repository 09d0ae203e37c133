"""Main text of web pages, by wrappers learned from all pages of a host.

1. Each page is split into text blocks, without what its elements name as menu, advert, notice, form or reader
   comment, and into a tree of its block elements (``html_blocks``).
2. The different trees of a host are aligned by simple tree matching and merged into its wrapper. Each task merges
   the trees it has, so only partial wrappers meet.
3. The wrapper gives every block of a host a place that all its pages share. Text that stands at one place of nearly all pages
   is part of the template. Places outside the article whose text is mostly links are menus.
4. The other blocks are the page's text, in page order.

Exact copies of a page count once as evidence. A page that would lose most of its text to the template is a
near copy of other pages rather than a form letter, so it keeps all of it. Where a page has a ``main`` or ``article``
element with text, only that text counts. Pages without a host, or on a host with few pages, have no wrapper;
step 1 alone decides there. Null and empty pages have an empty text; repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus, stored
from cohortlens.llm.html_blocks import merge, page_blocks, places, read_tree, write_tree

MIN_PAGES = 5          # different pages a text must stand on to be part of a template,
TEMPLATE_SHARE = 0.8   # and their share of all different pages of the host
LINK_SHARE = 0.6       # share of link characters from which a place is a menu
BLOCK = "node int, text string, links int, region int"


def host_name(url: Column) -> Column:
    """Host of an address in small letters; null without one."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    return F.when(host != "", host)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``blocks`` and ``tree`` of every page."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, trees = zip(*[page_blocks(h or "") for h in batch.column("html").to_pylist()]) if batch.num_rows else ((), ())
            rows = [[dict(zip(("node", "text", "links", "region"), b)) for b in page] for page in blocks]
            kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string()), ("links", pa.int32()), ("region", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(rows, kind),
                 pa.array(trees, pa.string())], ["page_id", "url", "host", "blocks", "tree"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.select("page_id", F.col("url").cast("string").alias("url"), host_name(F.col("url")).alias("host"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        parse, f"page_id {kind}, url string, host string, blocks array<struct<{BLOCK.replace(' ', ': ').replace(',:', ',')}>>, tree string")


def _merged_trees(trees: DataFrame) -> DataFrame:
    """One tree for each host and task, from rows ``host``, ``tree``."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host = wrapper = None
        for batch in batches:
            for name, text in zip(batch["host"], batch["tree"]):
                if name != host:
                    if wrapper:
                        yield pd.DataFrame({"host": [host], "tree": [write_tree(wrapper)]})
                    host, wrapper = name, read_tree(text)
                else:
                    merge(wrapper, read_tree(text))
        if wrapper:
            yield pd.DataFrame({"host": [host], "tree": [write_tree(wrapper)]})

    return trees.sortWithinPartitions("host", "tree").mapInPandas(join, "host string, tree string")


def block_places(trees: DataFrame) -> DataFrame:
    """``host``, ``tree``, ``node`` and ``place``: where each node of a page's tree stands in the host's wrapper."""
    parts = _merged_trees(trees.repartition("host", F.pmod(F.xxhash64("tree"), F.lit(64))))
    wrappers = _merged_trees(parts.repartition("host")).withColumnRenamed("tree", "wrapper")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for host, tree, wrapper in zip(batch["host"], batch["tree"], batch["wrapper"]):
                at = places(read_tree(wrapper), read_tree(tree))
                known = [(i, p) for i, p in enumerate(at) if p is not None]
                yield pd.DataFrame(known, columns=["node", "place"]).assign(host=host, tree=tree)

    return trees.join(wrappers, "host").mapInPandas(align, "node int, place int, host string, tree string")


def template_blocks(pages: DataFrame) -> DataFrame:
    """What the wrappers leave out: per ``host`` and ``tree`` the nodes of menus, and ``node``, ``text_hash`` of template texts."""
    pages = pages.where(F.col("host").isNotNull() & (F.size("blocks") > 0))
    at = stored(block_places(pages.select("host", "tree").distinct()), "block-places")
    rows = pages.select("host", "tree", F.xxhash64("blocks.text").alias("page"), F.explode("blocks").alias("b")).select(
        "host", "tree", "page", "b.node", F.xxhash64("b.text").alias("text_hash"), F.length("b.text").alias("chars"),
        F.least("b.links", F.length("b.text")).alias("links"), (F.col("b.region") > 0).alias("article")).distinct()
    rows = rows.join(at, ["host", "tree", "node"])
    menus = (rows.groupBy("host", "place").agg(F.sum("links").alias("l"), F.sum("chars").alias("c"), F.bool_or("article").alias("a"))
             .where(~F.col("a") & (F.col("l") >= LINK_SHARE * F.col("c")))
             .select("host", "place", F.lit(None).cast("long").alias("text_hash")))
    sizes = rows.select("host", "page").distinct().groupBy("host").agg(F.count("page").alias("pages"))
    texts = (rows.select("host", "place", "text_hash", "page").distinct().groupBy("host", "place", "text_hash")
             .agg(F.count("page").alias("n")).where(F.col("n") >= MIN_PAGES).join(sizes, "host")
             .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "place", "text_hash"))
    return (texts.unionByName(menus).join(at, ["host", "place"]).groupBy("host", "tree").agg(
        F.collect_set(F.when(F.col("text_hash").isNull(), F.col("node"))).alias("menus"),
        F.collect_set(F.when(F.col("text_hash").isNotNull(), F.struct("node", "text_hash"))).alias("texts")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for pages with ``page_id``, ``url`` and ``html``.

    Blocks are separated by an empty line, and white space within a block is one blank.
    """
    parsed = stored(parsed_pages(pages), "parsed-pages")
    template = stored(template_blocks(parsed), "page-templates")

    def chars(blocks: Column) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda total, b: total + F.length(b["text"]))

    region = F.array_max("blocks.region")
    kept = F.filter("blocks", lambda b: (b["region"] == region) & ~F.coalesce(F.array_contains("menus", b["node"]), F.lit(False)))
    own = F.filter("_kept", lambda b: ~F.coalesce(F.array_contains(
        "texts", F.struct(b["node"].alias("node"), F.xxhash64(b["text"]).alias("text_hash"))), F.lit(False)))
    return (parsed.join(template, ["host", "tree"], "left").withColumn("_kept", kept).withColumn("_own", own)
            .withColumn("_own", F.when(2 * chars(F.col("_own")) >= chars(F.col("_kept")), F.col("_own")).otherwise(F.col("_kept")))
            .select("page_id", "url", F.array_join("_own.text", "\n\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages in the folder."""
    return main_text(read_corpus(spark, folder, "pages"))
