"""Pack tokenized documents into sequences of a fixed length.

Documents that are longer than a sequence are cut; all others stay whole.
Pieces shorter than a sequence are dealt by hash into blocks of about 8,000.
Each block is packed on several islands, separate populations of a grouping
genetic algorithm that run as tasks of their own; between epochs every
island's best solution also moves to the next island.  A block's cost is
bounded, so the work grows with the number of blocks alone, and a block
leaves at most about one sequence that could have been fuller.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from voxtally.llm.packing_genes import evolve, fitness, from_genome, to_genome
from voxtally.llm.storage import stored
from voxtally.llm.token_ids import encoder, read_definition

CAPACITY = 2048
BLOCK, ISLANDS, EPOCHS = 8000, 2, 2


def _pieces(text: Column, definition: str, end: int, capacity: int) -> Column:
    piece = StructType().add("start", LongType()).add("length", LongType()).add("ids_crc32", LongType())

    @F.arrow_udf(ArrayType(piece))
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for ids in encoder(definition, end).encode(texts):
            n = len(ids) // 4
            first = n % capacity or capacity
            edges = [0, *range(first, n + 1, capacity)]
            out.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        for a, b in zip(edges, edges[1:])])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                                 ("ids_crc32", pa.int64())])))
    return cut(text)


def _evolve_islands(blocks: DataFrame, epoch: int, capacity: int) -> DataFrame:
    """Run every island of every block for one epoch: ``block, elites``."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def run(lengths: pa.Array, elites: pa.Array, block: pa.Array, island: pa.Array) -> pa.Array:
        out = []
        for held, best, b, i in zip(*(a.to_pylist() for a in (lengths, elites, block, island))):
            arrived = [from_genome(best[k]) for k in {i, i - 1 if i else len(best) - 1}] if best else []
            seed = zlib.crc32(f"{b} {i} {epoch}".encode())
            out.append(to_genome(evolve(held, capacity, arrived, seed), len(held)))
        return pa.array(out, pa.list_(pa.int32()))

    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    islands = blocks.select("block", "lengths", "elites", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    grown = islands.repartition(tasks, "block", "island").select(
        "block", "island", run("lengths", "elites", "block", "island").alias("genome"))
    return grown.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("island", "genome"))).alias("found")).select(
        "block", F.col("found.genome").alias("elites"))


def _pack_blocks(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a block and a bin inside it."""
    blocks = max(1, -(-pieces.count() // BLOCK))
    held = stored(
        pieces.groupBy(F.pmod(F.xxhash64("node", "piece"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("node", "piece", *[c for c in pieces.columns if c not in ("node", "piece")])))
             .alias("items")), "blocks")
    lengths = held.select("block", F.transform("items", lambda i: i["length"].cast("int")).alias("lengths"))
    none = F.array().cast("array<array<int>>")
    state = lengths.withColumn("elites", none)
    for epoch in range(EPOCHS):
        found = stored(_evolve_islands(state, epoch, capacity), "islands")
        state = lengths.join(found, "block")

    @F.arrow_udf(ArrayType(IntegerType()))
    def best(lengths: pa.Array, elites: pa.Array) -> pa.Array:
        return pa.array([min(e, key=lambda g: fitness(from_genome(g), n))
                         for n, e in zip(lengths.to_pylist(), elites.to_pylist())], pa.list_(pa.int32()))

    chosen = state.select("block", best("lengths", "elites").alias("bins"))
    return (held.join(chosen, "block")
            .select("block", F.explode(F.arrays_zip("items", "bins")).alias("z"))
            .select("block", F.col("z.bins").alias("bin"), "z.items.*"))


def pack_documents(docs: DataFrame, definition: str, end: int, capacity: int = CAPACITY,
                   id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack the documents' token ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A document's ids end with the id ``end``; a null
    text counts as empty and has only that one.  A longer document is cut into
    pieces of ``capacity``, the first of which may be shorter.  Repeated rows
    are packed like any others.
    """
    cut = docs.select(F.col(f"`{id}`").alias("doc_id"), F.monotonically_increasing_id().alias("node"),
                      F.posexplode(_pieces(F.col(f"`{text}`"), definition, end, capacity)).alias("piece", "p"))
    pieces = stored(cut.select("node", "doc_id", "piece", "p.*"), "pieces")
    packed = _pack_blocks(pieces.where(F.col("length") < capacity), capacity)
    before = (Window.partitionBy("block", "bin").orderBy("node", "piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    packed = packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    # A full piece is a sequence of its own; those have numbers below zero.
    alone = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    mixed = packed.withColumn("sequence_id", F.shiftleft(F.col("block"), 20) + F.col("bin"))
    return alone.select(columns).union(mixed.select(columns))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json", end: int = 0) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, read_definition(tokenizer), end)
