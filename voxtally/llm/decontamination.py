"""Find benchmark items inside documents and take such documents out.

An item's shingles are a short set, a document's a long one, so the question
is containment: which share of the item's word 5-grams stands in the document?
Items are partitioned by size.  Each partition has its own MinHash sketch
length: the item's smallest hashes, one more than may be missing at the
wanted containment.  A document that contains enough of an item therefore
holds at least one hash of its sketch, whatever the document's length, and
no such pair is missed.  Pairs found that way are compared exactly.

The benchmark is sent to the tasks in blocks of bounded size; each block
reads the documents once, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from voxtally.llm.shingles import WIDTH, hashed_words, shingle_set, short_shingles, words_of

#: UTF-8 bytes of benchmark text that are sent to the tasks at once.
BLOCK_BYTES = 16_000_000
#: An item leaks when this share of its shingles, in hundredths, is found.
CONTAINED = 80
_FILTER_BITS = 20

_MATCHES = ArrayType(StructType().add("position", IntegerType()).add("shared", IntegerType())
                     .add("item_shingles", IntegerType()))


class ItemIndex:
    """Sketches and full shingle sets of one block of benchmark items."""

    def __init__(self, texts: list[str | None], contained: int = CONTAINED):
        self.contained = contained
        self.sets = [shingle_set(t) for t in texts]
        hashes, owners = [], []
        by_size: dict[int, list[int]] = {}
        for i, found in enumerate(self.sets):
            if len(found):
                by_size.setdefault(int(len(found)).bit_length(), []).append(i)
        for members in by_size.values():
            longest = max(len(self.sets[i]) for i in members)
            sketch = longest * (100 - contained) // 100 + 1
            for i in members:
                hashes.append(self.sets[i][:sketch])
                owners.append(np.full(len(hashes[-1]), i, dtype=np.int32))
        hashes = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
        owners = np.concatenate(owners) if owners else np.empty(0, dtype=np.int32)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], owners[order]
        #: Items of fewer than five words by their number of words and hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, text in enumerate(texts):
            n = len(words_of(text))
            if 0 < n < WIDTH:
                self.short.setdefault(n, {}).setdefault(int(self.sets[i][0]), []).append(i)
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def found_in(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items contained in a text: position, shared shingles, all shingles."""
        words = shingle_set(text)
        few = words[self.seen[words & np.uint64((1 << _FILTER_BITS) - 1)]]
        first, last = np.searchsorted(self.hashes, few), np.searchsorted(self.hashes, few, side="right")
        candidates = {i for a, b in zip(first, last) for i in self.owners[a:b].tolist()}
        out = []
        if self.short:
            hashes = hashed_words(text)
            inside = {i for n, items in self.short.items() for h in set(short_shingles(hashes, n).tolist()) & items.keys()
                      for i in items[h]}
            out = [(i, 1, 1) for i in sorted(inside)]
            candidates -= inside
        for i in sorted(candidates):
            item = self.sets[i]
            shared = int(np.isin(item, words, assume_unique=True).sum())
            if 100 * shared >= self.contained * len(item):
                out.append((i, shared, len(item)))
        return out


def _blocks(benchmark: DataFrame, text: str, block_bytes: int):
    """The benchmark's rows in lists of bounded size, one after another."""
    length = F.coalesce(F.sum(F.octet_length(F.col(f"`{text}`"))), F.lit(0))
    n = max(1, -(-int(benchmark.select(length).first()[0]) // block_bytes))
    share = F.pmod(F.xxhash64(F.col(f"`{text}`")), F.lit(n))
    for i in range(n):
        yield benchmark.where(share == i).collect()


def _matches(text: Column, index) -> Column:
    @F.arrow_udf(_MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        items = index.value
        return pa.array([[dict(zip(("position", "shared", "item_shingles"), m)) for m in items.found_in(t.as_py())]
                         for t in texts], pa.list_(pa.struct([("position", pa.int32()), ("shared", pa.int32()),
                                                             ("item_shingles", pa.int32())])))
    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and benchmark item of which it contains at least
    80 % of the word 5-grams: ``doc_id, item_id, shared, item_shingles``.

    Repeated rows on either side count as rows of their own.  Null and empty
    texts match nothing.  An item of fewer than five words matches where
    its words stand one after another.
    """
    spark = docs.sparkSession
    pairs = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    parts = []
    for rows in _blocks(pairs, "text", block_bytes):
        index = spark.sparkContext.broadcast(ItemIndex([r.text for r in rows]))
        schema = StructType().add("position", IntegerType()).add(pairs.schema["item_id"])
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], schema)
        found = docs.select(F.col(f"`{id}`").alias("doc_id"),
                            F.explode(_matches(F.col(f"`{text}`"), index)).alias("m")).select("doc_id", "m.*")
        parts.append(found.join(F.broadcast(names), "position")
                     .select("doc_id", "item_id", "shared", "item_shingles"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for rows in _blocks(benchmark.select(F.col(f"`{item_text}`").alias("text")), "text", block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r.text for r in rows]))
        docs = docs.where(F.size(_matches(F.col(f"`{text}`"), index)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
