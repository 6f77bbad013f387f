"""Near-duplicate groups of documents: a Jaccard join on word 5-grams.

Documents with equal shingle sets are one node.  Nodes that could be similar
meet in groves: MinHash bands name, for every bucket that several nodes
share, the bucket's smallest node as hub, and all nodes that share a bucket
with one hub form its grove.  So each node's text travels once per hub and
not once per bucket.  Inside a grove a signature tree finds the links and
compares them exactly; links are then joined to groups across groves.

With 32 bands of 4 values, two sets with a Jaccard index of 0.8 share no
bucket with a probability of (1 - 0.8^4)^32, about 5 in 100 million, and more
similar ones far less often.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from voxtally.bounded import broadcast_if_small
from voxtally.llm.components import connected_components
from voxtally.llm.shingles import mixed, shingle_set
from voxtally.llm.signature_tree import similar_groups
from voxtally.llm.storage import stored

BANDS, ROWS = 32, 4
#: Shingles that one task compares at once; larger groves are cut into cells.
CELL_SHINGLES = 2_000_000
MAX_BROADCAST_IDS = 1_000_000

_random = np.random.default_rng(20)
_A = _random.integers(0, 2 ** 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.integers(0, 2 ** 32, BANDS * ROWS, dtype=np.uint32)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of MinHash values."""
    low = np.full(BANDS * ROWS, 2 ** 32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 4096):
        low = np.minimum(low, (values[i:i + 4096, None] * _A + _B).min(axis=0))
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


_SKETCH = (StructType().add("n_shingles", LongType()).add("set_id", BinaryType())
           .add("bands", ArrayType(LongType())))


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """Set size, a 128-bit name of the set, and its band keys; a text without
    words has neither name nor keys."""
    sizes, names, bands = [], [], []
    for text in texts:
        found = shingle_set(text.as_py())
        sizes.append(len(found))
        names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
        bands.append(band_keys(found).view(np.int64) if len(found) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "set_id", "bands"])


def _groves(nodes: DataFrame) -> DataFrame:
    """``hub, node`` for all nodes that share a bucket with a hub."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = (buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last").select("bucket", "hub"))
    members = buckets.join(hubs, "bucket").select("hub", "node").distinct()
    return members


def _cells(groves: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cut each grove into cells of bounded size, such that every two of its
    nodes meet in one cell."""
    sized = groves.join(sizes, "node")
    pieces = sized.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / F.lit(CELL_SHINGLES)).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    others = F.sequence(F.lit(0), F.col("pieces") - 1)
    cell = F.explode(F.transform(others, lambda q: F.struct(
        F.least(q, F.col("piece")).alias("i"), F.greatest(q, F.col("piece")).alias("j"))))
    return (sized.join(pieces, "hub").withColumn("piece", piece)
            .select("hub", "node", cell.alias("cell")))


def _link_cell(cell: pa.Table) -> pa.Table:
    sets = [shingle_set(t.as_py()) for t in cell["text"]]
    nodes = cell["node"].to_numpy()
    first = similar_groups(sets)
    linked = first != np.arange(len(first))
    return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})


def _sketched(docs: DataFrame, text: str) -> DataFrame:
    """``row`` (a struct of all columns), ``node`` and the sketch of each text."""
    return stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.monotonically_increasing_id().alias("node"),
        sketch(F.col(f"`{text}`")).alias("sketch"))
        .select("row", "node", "sketch.*"), "sketches")


def _set_groups(rows: DataFrame, text: str, id: str) -> DataFrame:
    """``set_id, group, component_id`` of every distinct shingle set."""
    ids = rows.select(F.col(f"row.`{id}`").alias("id"), "node", "set_id")
    sets = (ids.where("set_id is not null").groupBy("set_id")
            .agg(F.min("node").alias("node"), F.min("id").alias("low_id")))
    sets = stored(sets, "sets")
    first = rows.join(sets.select("node"), "node", "left_semi")
    groves = _groves(first.select("node", "bands"))
    cells = stored(_cells(groves, rows.select("node", "n_shingles")), "cells")
    members = broadcast_if_small(cells, MAX_BROADCAST_IDS)
    texts = rows.select("node", F.col(f"row.`{text}`").alias("text")).join(members, "node")
    links = (texts.groupBy("hub", "cell")
             .applyInArrow(_link_cell, "a bigint, b bigint"))
    roots = connected_components(links)
    rooted = sets.join(roots, "node", "left").select(
        "set_id", "low_id", F.coalesce("root", "node").alias("group"))
    lowest = rooted.groupBy("group").agg(F.min("low_id").alias("component_id"))
    return rooted.select("set_id", "group").join(lowest, "group")


def near_duplicate_groups(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Group the documents whose texts are linked, directly or over others.

    Returns one row per row of ``docs``: ``row`` (a struct of all its
    columns), ``n_shingles``, ``group`` (equal for all rows of one group) and
    ``component_id``, the smallest ``id`` in the group.  Two documents link
    when their sets of word 5-grams have a Jaccard index of at least 0.8.
    Null and empty texts, and those without words, are linked with nothing.
    Rows may repeat; a null id is no candidate for ``component_id`` and gets
    that of its group, null if no row of the group has an id.
    """
    rows = _sketched(docs, text)
    groups = _set_groups(rows, text, id)
    return rows.select("row", "node", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "row", "node", "n_shingles", F.coalesce("group", "node").alias("group"),
        F.when(F.col("set_id").isNull(), F.col(f"row.`{id}`")).otherwise(F.col("component_id"))
        .alias("component_id"))


def one_per_group(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each group the row with the
    smallest id stays (of equal ids the first), with its columns unchanged.

    Which rows stay is found from their ids alone, so whole rows are stored and
    shuffled only once."""
    rows = _sketched(docs, text)
    place = F.struct(F.col(f"row.`{id}`").isNull(), F.col(f"row.`{id}`"), F.col("node").alias("node"))
    firsts = rows.where("set_id is not null").groupBy("set_id").agg(F.min(place).alias("first"))
    kept = firsts.join(_set_groups(rows, text, id), "set_id").groupBy("group").agg(F.min("first").alias("first"))
    alone = rows.where("set_id is null").select("node")
    return rows.join(kept.select("first.node").union(alone), "node", "left_semi").select("row.*")


def ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select("row.doc_id", "n_shingles", "component_id")
