"""Exact top-k search with BM25 over shards.

Word statistics are counted over all documents first, so each shard scores
with the same weights and the merged lists are those of one large index.  A
shard is a bounded run of documents inside a task; it is indexed, answers all
queries of a block, and is forgotten.  Queries are sent in blocks of bounded
size, and each block passes over the documents once.

A task keeps the best documents of all its shards.  One part of the documents is
searched before the others.  A query's k-th best score there is the least that any
other document needs, so what tasks hand on grows with the queries and not with the
number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from voxtally.llm.block_max import BlockMaxIndex
from voxtally.llm.shingles import hashed_words
from voxtally.llm.storage import stored

#: Distinct words of the documents in one shard, and of the queries that are
#: sent to the tasks at once.
SHARD_WORDS, QUERY_WORDS = 3_000_000, 6_000_000
#: Hits that a task keeps for the queries of a block.
BLOCK_HITS = 2_000_000
#: One document in so many is searched first.
FIRST_PART = 8
_TASK_WORDS = 1_000_000


def _word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    words = hashed_words(text)
    found, counts = np.unique(words, return_counts=True)
    return found, counts, len(words)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per word; word 0 with the kind 1 has the total length."""
    def merged(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch({"kind": np.zeros(len(found), dtype=np.int32), "word": found.view(np.int64), "n": counts})

    parts, held, length = [np.empty(0, dtype=np.uint64)], 0, 0
    for batch in batches:
        for text in batch["text"]:
            found, _, n = _word_counts(text.as_py())
            parts.append(found)
            held, length = held + len(found), length + n
            if held > 4 * _TASK_WORDS:
                yield merged(parts)
                parts, held = [np.empty(0, dtype=np.uint64)], 0
    yield merged(parts)
    yield pa.record_batch({"kind": np.ones(1, dtype=np.int32), "word": np.zeros(1, dtype=np.int64), "n": np.array([length])})


@F.arrow_udf(ArrayType(LongType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([_word_counts(t.as_py())[0].view(np.int64) for t in texts], pa.list_(pa.int64()))


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
          query_id: str = "query_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, rank, doc_id, score``.

    A query is the set of its words; a document's score is the BM25 sum over
    them, rounded to six decimals.  Of equal scores the smaller id comes
    first.  Documents that share no word with a query are never listed, so an
    empty or null query has no rows.  Repeated rows count each on its own.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(f"`{id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    counts = stored(corpus.select("text").mapInArrow(_statistics, "kind int, word bigint, n bigint")
                    .groupBy("kind", "word").agg(F.sum("n").alias("n")), "word-documents")
    length = counts.where("kind = 1").agg(F.sum("n")).first()[0] or 0
    n_docs = corpus.count()
    asked = stored(queries.select(F.col(f"`{query_id}`").alias("query_id"), F.monotonically_increasing_id().alias("query"),
                                  _distinct_words(F.col(f"`{query_text}`")).alias("words")), "queries")
    weights = asked.select("query", F.explode("words").alias("word")).join(counts.where("kind = 0"), "word").select(
        "query", "word", F.log1p((n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf"))
    weights = stored(weights, "query-words")
    n_words, n_queries = weights.agg(F.count(F.lit(1)), F.count_distinct("query")).first()
    blocks = max(1, -(-n_words // QUERY_WORDS), -(-n_queries * k // BLOCK_HITS))
    parts = [_block_hits(corpus, weights.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block), k, length / max(n_docs, 1))
             for block in range(blocks)]
    hits = reduce(DataFrame.union, parts)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")


def _block_hits(corpus: DataFrame, weights: DataFrame, k: int, mean_length: float) -> DataFrame:
    """Each task's best documents for the queries with these ``weights``:
    ``query, doc_id, score``."""
    context = corpus.sparkSession.sparkContext
    rows = weights.toArrow()
    vocabulary, first, words = np.unique(rows["word"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    order = np.argsort(rows["query"].to_numpy(), kind="stable")
    names, start = np.unique(rows["query"].to_numpy()[order], return_index=True)
    sent = context.broadcast((vocabulary, rows["idf"].to_numpy()[first], names, np.append(start, len(order)), words[order].astype(np.int32)))
    hits = StructType().add("query", LongType()).add(corpus.schema["doc_id"]).add("score", "double")
    is_first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0

    least = context.broadcast(np.zeros(len(names)))
    # As many tasks as can run at once, however many the table has.
    found = stored(corpus.where(is_first).coalesce(context.defaultParallelism)
                   .mapInArrow(_search_shards(sent, least, k, mean_length), hits), "first-hits")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    reached = found.select("query", "score", rank.alias("rank")).where(F.col("rank") == k).select("query", "score").toArrow()
    least.destroy()
    scores = np.zeros(len(names))
    scores[np.searchsorted(names, reached["query"].to_numpy())] = reached["score"].to_numpy()
    least = context.broadcast(scores)
    others = stored(corpus.where(~is_first).mapInArrow(_search_shards(sent, least, k, mean_length), hits), "hits")
    for broadcast in (sent, least):
        broadcast.destroy()
    return found.union(others)


def _best(hits: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """The k best hits of each query, and their ranks from 0."""
    hits = hits.take(pc.sort_indices(hits, sort_keys=[("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = hits["query"].to_numpy()
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return hits.filter(pa.array(rank < k)), rank[rank < k]


def _search_shards(sent, least, k: int, mean_length: float):
    """Search the documents of a task, and hand on the best of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, names, start, words = sent.value
        needed, hits = least.value.copy(), None
        ids, documents, held = [], [], 0

        def search(kind: pa.DataType) -> pa.Table:
            # Ids in ascending order, so that of equal scores the smaller id is kept.
            order = pc.sort_indices(pa.array(ids, kind)).to_numpy()
            index = BlockMaxIndex([documents[i] for i in order], mean_length)
            query, place, score = index.search(vocabulary, idf, start, words, needed, k)
            new = pa.table({"query": query, "doc_id": pa.array(ids, kind).take(pa.array(order[place])), "score": score})
            best, rank = _best(new if hits is None else pa.concat_tables([hits, new]), k)
            last = best.filter(pa.array(rank == k - 1))
            needed[last["query"].to_numpy()] = last["score"].to_numpy()
            return best.combine_chunks()

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(i)
                documents.append(_word_counts(text.as_py()))
                held += len(documents[-1][0])
                if held > SHARD_WORDS:
                    hits = search(kind)
                    ids, documents, held = [], [], 0
        if ids:
            hits = search(kind)
        if hits is not None:
            found = pa.array(names[hits["query"].to_numpy()])
            yield from hits.set_column(0, "query", found).to_batches(max_chunksize=100_000)
    return run


def search_documents(spark: SparkSession, folder: str, k: int = 10, every: int = 100) -> DataFrame:
    """Search all documents for those most like each document whose id is
    divisible by ``every``; its whole text is the query."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    queries = docs.where(F.col("doc_id") % every == 0).withColumnRenamed("doc_id", "query_id")
    return top_k(docs, queries, k)
