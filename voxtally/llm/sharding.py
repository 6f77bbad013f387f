"""Sharding by weighted rendezvous hashing.

Every record key draws one score per shard from a hash of (key, shard); the
record goes to the shard with the highest score.  A shard's score does not
depend on the other shards, so a new shard only takes over the records that
it wins, and a removed shard only hands out its own.

Null keys hash like one shared key.  Rows with the same key always land in
the same shard; a shard is split over as many files as its rows need, so a
key held by a large share of all rows does not end in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtally.session import scratch_path

_PART, _POS, _SHARD = "_part", "_pos", "_shard"


def _score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)`` with ``u`` uniform in (0, 1): the highest of these
    scores falls on a shard with a probability in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12)
    uniform = (bits.cast("double") + 0.5) / F.lit(float(2 ** 52))
    return F.lit(-float(weight)) / F.ln(uniform)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that a key belongs to."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
              for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def write_shards(rows: DataFrame, path: str, key: str, weights: Sequence[float]) -> None:
    """Write ``rows`` as Parquet below ``path``, one folder per shard.

    Rows are range-partitioned on (shard, input order), so that every shard
    is cut into files of about equal row counts whatever its size.  The input
    columns are kept inside one struct and cannot clash with the shard's own.
    """
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        rendezvous_shard(F.col(f"`{key}`"), weights).alias(_SHARD),
        F.monotonically_increasing_id().alias(_POS))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (placed.repartitionByRange(n, _SHARD, _POS)
     .sortWithinPartitions(_SHARD, _POS)
     .select("row", _SHARD, F.spark_partition_id().alias(_PART),
             F.monotonically_increasing_id().alias(_POS))
     .write.partitionBy(_SHARD).parquet(path))


def read_shards(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a sharded data set: ``row`` (the columns that were written),
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    ``schema`` is the schema of the rows that were written, so an empty data
    set can be read too.  Slots follow from the row count of each file; only
    these counts, one per file, meet in a window.
    """
    from pyspark.sql.types import IntegerType, LongType, StructField, StructType
    files = StructType([StructField("row", schema), StructField(_PART, IntegerType()),
                        StructField(_POS, LongType()), StructField(_SHARD, IntegerType())])
    stored = spark.read.schema(files).parquet(path)
    earlier = (Window.partitionBy("shard").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    segments = (stored.groupBy(F.col(_SHARD).alias("shard"), F.col(_PART).alias("part"))
                .agg(F.min(_POS).alias("first"), F.count(F.lit(1)).alias("n"))
                .select("shard", "part", "first",
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    joined = stored.join(segments, (stored[_SHARD] == segments["shard"])
                         & (stored[_PART] == segments["part"]))
    return joined.select("row", "shard",
                         (F.col(_POS) - F.col("first") + F.col("before")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` equal shards by its id, write
    the shard files, and report from them where each document lies, and where
    it would lie with one more shard.

    A null text counts as empty; ``size`` is its UTF-8 length plus 16 bytes
    for the record header.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = scratch_path(spark, "shards")
    write_shards(docs, path, "doc_id", [1.0] * shards)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return read_shards(spark, path, docs.schema).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("row.doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
