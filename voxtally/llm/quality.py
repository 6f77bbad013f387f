"""A quality classifier for documents, learned from labelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from voxtally.llm.byte_cnn import CHUNK, ByteNetwork, chunks_of, train

#: Labelled documents that the network is fitted to, at most; and of each,
#: the number of chunks of 512 bytes that training may see.
TRAINING_DOCUMENTS, TRAINING_CHUNKS = 6000, 24
KEEP = 0.7


def held_out(id: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for the documents that no model may learn from: one fold by the
    checksum of the id.  A null id is in no fold."""
    return F.coalesce(F.crc32(id.cast("string")) % folds == fold, F.lit(False))


@F.arrow_udf(BinaryType())
def _some_chunks(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        chunks = chunks_of(text.as_py())
        if len(chunks) > TRAINING_CHUNKS:
            chosen = np.random.default_rng(len(chunks)).choice(len(chunks), TRAINING_CHUNKS, replace=False)
            chunks = chunks[np.sort(chosen)]
        out.append(chunks.tobytes())
    return pa.array(out, pa.binary())


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Fit the network to at most ``most`` labelled documents outside the
    held-out fold, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null: not labelled).
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", _some_chunks("text").alias("chunks"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "chunks").limit(most).collect())
    if not rows:
        if docs.isEmpty():  # then there is nothing to score, either
            return ByteNetwork.untrained()
        raise ValueError("no labelled documents to learn from")
    chunks = [np.frombuffer(r.chunks, dtype=np.uint8).reshape(-1, CHUNK) for r in rows]
    return train(chunks, [r.quality for r in rows])


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is good, from all of its bytes.  Null and
    empty texts share one score."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(t.as_py()) for t in texts], pa.float64())
    return score(text)


def keep_good(docs: DataFrame, network: ByteNetwork, text: str = "text", least: float = KEEP) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return docs.where(quality_score(F.col(f"`{text}`"), network) >= least)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; ``predicted`` is 1 for those to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    network = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))
