"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

The most frequent id of the corpus has rank 0, the next one rank 1, and so
on.  A rank takes one to four bytes; two bits per rank say how many, four
ranks to a control byte, and the control bytes stand apart from the data.  So
a reader finds all lengths by one table lookup and decodes without a loop.

A data set is a folder with ``ranks`` (the id of each rank) and ``documents``
(one row per document in ascending id order, with its control and data
bytes), both as Parquet, which any store that Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from voxtally.llm.storage import stored
from voxtally.llm.token_ids import encoder, read_definition
from voxtally.session import scratch_path

#: Stands for a missing id, which comes before all others.
_NO_ID = -2 ** 63
#: Bytes of the four ranks that a control byte stands for.
_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[:len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind control and data bytes."""
    size = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, dtype=np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(v.as_py() for v in batch["ids"]), dtype="<u4")
        counts = np.bincount(ids, minlength=len(total))
        counts[:len(total)] += total
        total = counts
    found = np.nonzero(total)[0]
    yield pa.record_batch({"id": found, "n": total[found]})


def write_token_files(docs: DataFrame, path: str, definition: str, end: int) -> None:
    """Encode the ``text`` of ``docs`` (``doc_id``, ``text``), append the id
    ``end`` to each document, and write the token files below ``path``.

    Null texts count as empty.  Rows may repeat; null ids come first.
    """
    spark = docs.sparkSession

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(definition, end).encode(texts), pa.binary())

    encoded = stored(docs.select("doc_id", encode("text").alias("ids")), "ids")
    counts = encoded.select("ids").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    ids = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # at most the vocabulary
    spark.createDataFrame(list(enumerate(ids)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ids, default=0) + 1, dtype=np.uint32)
    rank[ids] = np.arange(len(ids), dtype=np.uint32)

    # Files cover ranges of ids.  An id that fills several ranges is dealt over them.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_or_first = F.coalesce("doc_id", F.lit(_NO_ID))
    cuts = encoded.agg(F.percentile_approx(id_or_first, [i / n for i in range(n)])).first()[0]
    cuts = np.array((cuts or [])[1:], dtype=np.int64)

    coded = (StructType().add("file", IntegerType()).add("n_tokens", LongType())
             .add("control", BinaryType()).add("data", BinaryType()))

    @F.arrow_udf(coded)
    def code(doc_ids: pa.Array, arrays: pa.Array) -> pa.Array:
        doc_ids = doc_ids.to_numpy(zero_copy_only=False)
        low, high = np.searchsorted(cuts, doc_ids), np.searchsorted(cuts, doc_ids, side="right")
        file = low + np.arange(len(doc_ids)) % (high - low + 1)
        found = [np.frombuffer(a.as_buffer(), dtype="<u4") for a in arrays]
        packed = [pack_ranks(rank[a]) for a in found]
        return pa.StructArray.from_arrays(
            [pa.array(file, pa.int32()), pa.array([len(a) for a in found], pa.int64()),
             pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
            ["file", "n_tokens", "control", "data"])

    (encoded.select("doc_id", code(id_or_first, "ids").alias("c")).select("doc_id", "c.*")
     .repartitionById(n, "file").sortWithinPartitions("doc_id")
     .select("doc_id", "n_tokens", "control", "data", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().alias("place"))
     .write.parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, place, n_tokens, ids`` of each document; ``ids`` holds
    little-endian 32-bit integers, and (part, place) is the order in the files."""
    ids = [r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]
    by_rank = np.array(ids, dtype="<u4")

    @F.arrow_udf(BinaryType())
    def decode(control: pa.Array, data: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([by_rank[unpack_ranks(c.as_py(), d.as_py(), k.as_py())].tobytes()
                         for c, d, k in zip(control, data, n)], pa.binary())

    files = spark.read.schema("doc_id bigint, n_tokens bigint, control binary, data binary, part int, place bigint")
    return files.parquet(f"{path}/documents").select(
        "doc_id", "part", "place", "n_tokens", decode("control", "data", "n_tokens").alias("ids"))


def with_starts(documents: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before each one.
    Totals per file meet in one small window; within files the sums run in
    parallel."""
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return documents.withColumn("inside", inside).join(offsets, "part").withColumn(
        "start", F.col("inside") + F.col("offset")).drop("inside", "offset")


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str = "word_bpe_49k.json", end: int = 1) -> DataFrame:
    """Write all documents as token files, read the files back, and report
    each document's place, length and checksum in them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, read_definition(tokenizer), end)

    @F.arrow_udf(LongType())
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(i.as_buffer()) for i in ids], pa.int64())

    read = read_token_files(spark, path)
    digest = stored(read.select("doc_id", "part", "place", "n_tokens", checksum("ids").alias("ids_crc32")), "digest")
    return with_starts(digest).select("doc_id", "start", "n_tokens", "ids_crc32")
