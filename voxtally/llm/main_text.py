"""Main text of web pages by wrapper induction.

Pages of one host are built from a few templates.  Each of a host's common
trees stands for one layout; every page's tree is aligned with the one that it
resembles, and the texts that stand in each aligned node are compared over all
pages of the layout: nodes whose text stays the same are template, nodes whose
text varies are slots.  An article or main element
that holds most of the varying text bounds the main text; without one, all
varying text counts that is not marked as surroundings.

Trees, not pages, are aligned, once per host and distinct tree.  Counts are
pre-aggregated, so a host with a large share of all pages is spread over all
tasks.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructType

from voxtally.bounded import broadcast_if_small
from voxtally.llm.page_tree import Shape, align, find_wrappers, likeness, read_page, read_shape, surrounding, write_shape
from voxtally.llm.storage import stored

#: A text is constant when half of a layout's different pages, and at least this
#: many, have it in one node; a node is template when nearly all its texts are.
CONSTANT_PAGES, CONSTANT_SHARE, TEMPLATE_SHARE = 4, 0.5, 0.9
#: A child that holds this share of a node's varying text is looked into.
MAIN_SHARE = 0.6
#: An element named like surroundings wraps the main text when it holds this
#: share of a layout's varying text.  Its text is kept for that decision on
#: pages where it holds at least the second share.
WRAPPER_SHARE, WRAPPER_ON_PAGE = 0.8, 0.25
#: Trees with this share of nodes in common are of one layout.
SAME_LAYOUT = 0.75
#: Trees that may stand for layouts of one host in one pass.
_MOST_HEADS = 512
MAX_BROADCAST_SHAPES = 200_000

_BLOCK = StructType().add("node", IntegerType()).add("text", StringType())
_PAGE = StructType().add("shape", StringType()).add("content", LongType()).add("blocks", ArrayType(_BLOCK))


def _with_inner(tree: Shape, wrappers: set[int]) -> set[int]:
    """These nodes and all nodes below them."""
    found = set(wrappers)
    for i, (parent, _) in enumerate(tree):
        if parent in found:
            found.add(i)
    return found


@F.arrow_udf(_PAGE)
def _read(pages: pa.Array) -> pa.Array:
    shapes, contents, blocks = [], [], []
    for page in pages:
        shape, found = read_page(page.as_py())
        lengths: dict[int, int] = {}
        for n, t in found:
            lengths[n] = lengths.get(n, 0) + len(t)
        outside = surrounding(shape, _with_inner(shape, find_wrappers(shape, lengths, WRAPPER_ON_PAGE)))
        found = [(n, t) for n, t in found if not outside[n]]
        shapes.append(write_shape(shape))
        contents.append(xxhash.xxh3_64_intdigest("\n".join(t for _, t in found).encode("utf-8", "surrogatepass")) >> 1)
        blocks.append([{"node": n, "text": t} for n, t in found])
    return pa.StructArray.from_arrays(
        [pa.array(shapes, pa.string()), pa.array(contents, pa.int64()), pa.array(blocks, pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())])))],
        ["shape", "content", "blocks"])


@F.arrow_udf(ArrayType(IntegerType()))
def _align(shapes: pa.Array, common: pa.Array) -> pa.Array:
    return pa.array([align(read_shape(s.as_py()), read_shape(c.as_py())) for s, c in zip(shapes, common)], pa.list_(pa.int32()))


@F.arrow_udf(DoubleType())
def _likeness(shapes: pa.Array, heads: pa.Array) -> pa.Array:
    return pa.array([likeness(read_shape(s.as_py()), read_shape(h.as_py())) for s, h in zip(shapes, heads)], pa.float64())


def _layouts(shapes: DataFrame) -> DataFrame:
    """Find for every tree of a host (``host, shape, n``) the ``common`` tree
    that it resembles.

    The most common tree of each host comes first, and in each further pass
    more of those that resemble none so far.  A layout of too few pages to tell
    its template goes to the host's largest one.
    """
    left, found, width = shapes, [], 1
    while True:
        place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), "shape"))
        heads = left.select("host", F.col("shape").alias("common"), place.alias("place")).where(F.col("place") <= width)
        like = F.when(_likeness("shape", "common") >= SAME_LAYOUT, F.struct("place", "common"))
        tried = stored(left.join(heads, "host").withColumn("like", like)
                       .groupBy("host", "shape", "n").agg(F.min("like").alias("like")), "layouts")
        found.append(tried.where("like is not null").select("host", "shape", "n", "like.common"))
        left = tried.where("like is null").drop("like")
        if left.isEmpty():
            break
        width = min(8 * width, _MOST_HEADS)
    layouts = reduce(DataFrame.union, found)
    sizes = layouts.groupBy("host", "common").agg(F.sum("n").alias("size"))
    largest = sizes.groupBy("host").agg(F.max(F.struct("size", "common")).alias("largest"))
    return layouts.join(sizes, ["host", "common"]).join(largest, "host").select(
        "host", "shape", F.when(F.col("size") >= CONSTANT_PAGES, F.col("common")).otherwise(F.col("largest.common")).alias("common"))


def content_nodes(shape: Shape, partner: list[int], common: Shape, varying: dict[int, int], template: set[int]) -> list[bool]:
    """Which nodes of a page's tree hold main text.

    ``varying`` has the length of varying text per node of the layout's common
    tree, ``template`` its constant nodes.
    """
    wrappers = find_wrappers(common, varying, WRAPPER_SHARE)
    outside = surrounding(common, wrappers)
    weight = [0 if outside[i] else varying.get(i, 0) for i in range(len(common))]
    for i in range(len(common) - 1, 0, -1):
        weight[common[i][0]] += weight[i]
    root = at = 0
    while not root:
        inner = [i for i, (parent, _) in enumerate(common) if parent == at]
        best = max(inner, key=lambda i: weight[i], default=None)
        holds_blocks = best is not None and any(parent == best for parent, _ in common)
        if best is None or not holds_blocks or not weight[best] or weight[best] < MAIN_SHARE * weight[at]:
            break
        at = best
        if common[at][1].partition(".")[0] in ("article", "main"):
            root = at
    inside: list[bool] = []
    for i, (parent, _) in enumerate(shape):
        inside.append(partner[i] == root or parent >= 0 and inside[parent])
    if not any(inside):
        inside = [True] * len(shape)
    outside = surrounding(shape, {i for i, j in enumerate(partner) if j in wrappers})
    return [a and not b and partner[i] not in template for i, (a, b) in enumerate(zip(inside, outside))]


_SLOTS = "array<struct<slot: int, length: bigint, template: boolean>>"


@F.arrow_udf(ArrayType(BooleanType()))
def _choose(shapes: pa.Array, partners: pa.Array, common: pa.Array, slots: pa.Array) -> pa.Array:
    out = []
    for shape, partner, tree, found in zip(*(a.to_pylist() for a in (shapes, partners, common, slots))):
        varying = {s["slot"]: s["length"] for s in found or () if not s["template"]}
        template = {s["slot"] for s in found or () if s["template"]}
        out.append(content_nodes(read_shape(shape), partner, read_shape(tree), varying, template))
    return pa.array(out, pa.list_(pa.bool_()))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``row`` (a struct of the other columns)
    and ``text``, its blocks joined by an empty line.

    A null or empty page has an empty text.  Pages without a host in their
    address are treated as one host.  Every page has its row, but pages that
    differ in their surroundings alone teach the template once.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    read = stored(pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("row"),
                               host.alias("host"), _read(F.col(f"`{html}`")).alias("p")).select("row", "host", "p.*"), "pages")
    shapes = read.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"))
    aligned = stored(_layouts(stored(shapes, "shapes")).select(
        "host", "shape", "common", F.xxhash64("host", "common").alias("layout"), _align("shape", "common").alias("partner")), "aligned")
    small = broadcast_if_small(aligned.drop("common"), MAX_BROADCAST_SHAPES)
    digest = F.array_distinct(F.transform("blocks", lambda b: F.struct(
        b["node"].alias("node"), F.xxhash64(b["text"]).alias("text"), F.length(b["text"]).alias("length"))))
    different = stored(read.select("host", "shape", "content", digest.alias("blocks")).dropDuplicates(["host", "content"]), "different-pages")
    layout_pages = (different.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n")).join(small, ["host", "shape"])
                    .groupBy("layout").agg(F.sum("n").alias("layout_pages")))
    texts = (different.select("host", "shape", F.explode("blocks").alias("b"))
             .groupBy("host", "shape", "b.node", "b.text").agg(F.count(F.lit(1)).alias("n"), F.sum("b.length").alias("length")))
    slots = (texts.join(small, ["host", "shape"])
             .select("layout", F.get("partner", F.col("node")).alias("slot"), "text", "n", "length")
             .where("slot >= 0").groupBy("layout", "slot", "text").agg(F.sum("n").alias("n"), F.sum("length").alias("length"))
             .join(broadcast_if_small(layout_pages, MAX_BROADCAST_SHAPES), "layout"))
    constant = (F.col("n") >= CONSTANT_PAGES) & (F.col("n") >= CONSTANT_SHARE * F.col("layout_pages"))
    slots = slots.groupBy("layout", "slot").agg(
        F.sum("length").alias("length"),
        (F.sum(F.when(constant, F.col("n")).otherwise(0)) >= TEMPLATE_SHARE * F.sum("n")).alias("template"))
    wrappers = slots.groupBy("layout").agg(F.collect_list(F.struct("slot", "length", "template")).alias("slots"))
    keep = aligned.join(wrappers, "layout", "left").select(
        "host", "shape", _choose("shape", "partner", "common", F.col("slots").cast(_SLOTS)).alias("keep"))
    keep = broadcast_if_small(stored(keep, "wrappers"), MAX_BROADCAST_SHAPES)
    kept = F.filter("blocks", lambda b: F.get("keep", b["node"]))
    return read.join(keep, ["host", "shape"]).select("row", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))
