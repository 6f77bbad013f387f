"""Hard negatives for contrastive training, by exact inner products.

Vectors become integers, and these are stored as bit planes: one byte holds
one bit of eight neighbouring components.  For each anchor and each eight
components, a table holds the sums of all 256 subsets of the anchor's
components.  A candidate's byte is an index into that table, so one look-up
replaces eight multiplications; shifting and adding the planes gives the exact
inner product (the method of the Four Russians).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.llm.storage import stored

#: Anchors that are scored against all candidates at once.  Their tables take
#: 8 KB each for 64 components.
ANCHORS = 2048
#: Scores that a task holds at once.
_SCORES = 2_000_000


def pack_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of integer rows in two's complement, from the sign plane
    down: ``(rows, bits, bytes)``."""
    shifts = np.arange(bits - 1, -1, -1, dtype=np.int64)
    return np.packbits((values[:, None, :] >> shifts[:, None]).astype(np.uint8) & 1, axis=2)


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """The integers behind bit planes; the width is a multiple of eight."""
    planes = np.unpackbits(planes, axis=2)
    value = -planes[:, 0].astype(np.int64)
    for p in range(1, planes.shape[1]):
        value = 2 * value + planes[:, p]
    return value


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``(groups of eight, 256, anchors)``: for each byte, the sum of the
    anchor's components whose bits are set."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), dtype=anchors.dtype)
    for i in range(7, -1, -1):
        sums = np.concatenate([sums, sums + groups[:, i:i + 1]], axis=1)
    return sums


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores ``(candidates, anchors)`` by look-ups, shifts and sums."""
    total = np.zeros((len(planes), tables.shape[2]), dtype=tables.dtype)
    found = np.empty_like(total)
    for p in range(planes.shape[1]):
        total <<= 1
        add = np.subtract if p == 0 else np.add
        for g in range(len(tables)):
            np.take(tables[g], planes[:, p, g], axis=0, out=found, mode="clip")
            add(total, found, out=total)
    return total


def pack_vectors(rows: DataFrame, id: str, label: str, vector: str, scale: int = 256) -> DataFrame:
    """Stored ``id, label, planes``: each component as ``floor(scale * x)``.

    Rows with a null id or label, a null vector, or a component that is null,
    NaN or infinite are left out.  Shorter vectors count as padded with zeros.
    """
    x = F.col("vector")
    usable = (rows.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull())
              .where(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
              .withColumn("vector", F.transform(x, lambda v: F.floor(v * scale))))
    width, low, high = usable.agg(F.max(F.size(x)), F.min(F.array_min(x)), F.max(F.array_max(x))).first()
    width = -(-max(width or 0, 1) // 8) * 8
    bits = max(int(low or 0).bit_length(), int(high or 0).bit_length()) + 1

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((len(vectors), width), dtype=np.int64)
        values[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return pa.array([p.tobytes() for p in pack_planes(values, min(bits, 64))], pa.binary())

    return stored(usable.select("id", "label", F.lit(width // 8).alias("width"), pack("vector").alias("planes")), "planes")


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    width = batch["width"][0].as_py()
    return np.frombuffer(b"".join(batch["planes"].to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1, width)


def _first_per_key(key: np.ndarray, score: np.ndarray, id: np.ndarray, n: int) -> np.ndarray:
    """Places of each key's first ``n`` rows: higher scores first, then
    smaller ids."""
    order = np.lexsort((id, -score, key))
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    rank = np.arange(len(key)) - np.repeat(start, np.diff(np.append(start, len(key))))
    return order[rank < n]


def _scored(candidates: DataFrame, tables: Callable[[], np.ndarray],
            pick: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]], columns: list[str]) -> DataFrame:
    """Score all candidates against a block of anchors, some rows at a time.
    ``pick(scores, ids, labels)`` says what is kept of them."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = tables()
        step = max(1, _SCORES // sums.shape[2])
        for batch in batches:
            planes = _planes(batch) if batch.num_rows else None
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            for i in range(0, batch.num_rows, step):
                part = slice(i, i + step)
                kept = pick(inner_products(sums, planes[part]), ids[part], labels[part])
                yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.int64)) for k in kept], names=columns)
    return candidates.mapInArrow(score, ", ".join(f"{c} long" for c in columns))


def _best(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Each key's first ``n`` rows with their ``rank``, trimmed before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _mine_block(anchors: list, candidates: DataFrame, positives: int, negatives: int,
                low: int, high: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    spark = candidates.sparkSession
    width = anchors[0].width
    planes = np.frombuffer(b"".join(a.planes for a in anchors), dtype=np.uint8).reshape(len(anchors), -1, width)
    ids = np.array([a.id for a in anchors])
    labels = np.array([a.label for a in anchors])
    shared = spark.sparkContext.broadcast((planes, ids, labels))

    def tables() -> np.ndarray:
        values = unpack_planes(shared.value[0])
        largest = int(np.abs(values).max(initial=0)) + 1
        return subset_sums(values.astype(np.int32 if 2 * largest ** 2 * values.shape[1] < 2 ** 31 else np.int64))

    def same_label(scores: np.ndarray, found: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        _, anchor_ids, anchor_labels = shared.value
        c, a = np.nonzero((label[:, None] == anchor_labels) & (found[:, None] != anchor_ids))
        kept = _first_per_key(a, scores[c, a], found[c], positives)
        return [a[kept], found[c[kept]], scores[c[kept], a[kept]]]

    best = _best(_scored(candidates, tables, same_label, ["anchor", "id", "score"]), ["anchor"], positives).collect()
    # The scores that a negative must reach and not pass, per anchor and positive.
    # Where there is no such positive, no score fits.
    least = np.ones((positives, len(anchors)), dtype=np.int64)
    most = np.zeros_like(least)
    for r in best:
        least[r["rank"] - 1, r.anchor] = -(-low * r.score // 100)
        most[r["rank"] - 1, r.anchor] = high * r.score // 100
    bounds = spark.sparkContext.broadcast((least, most))

    def other_label(scores: np.ndarray, found: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        least, most = bounds.value
        some = np.where(least <= most, least, np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max)
        c, a = np.nonzero((scores >= some) & (label[:, None] != shared.value[2]))
        score = scores[c, a]
        out = []
        for rank in range(positives):
            fits = np.flatnonzero((score >= least[rank, a]) & (score <= most[rank, a]))
            kept = fits[_first_per_key(a[fits], score[fits], found[c[fits]], negatives)]
            out.append([a[kept], np.full(len(kept), rank + 1), found[c[kept]], score[kept]])
        return [np.concatenate(columns) for columns in zip(*out)]

    mined = _best(_scored(candidates, tables, other_label, ["anchor", "positive", "id", "score"]),
                  ["anchor", "positive"], negatives)
    named = spark.createDataFrame(
        [(r.anchor, r["rank"], int(ids[r.anchor]), r.id, r.score) for r in best],
        "anchor long, positive long, anchor_id long, positive_id long, positive_score long")
    result = stored(mined.join(F.broadcast(named), ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "hard-negatives")
    # One block's anchors leave the cluster before the next ones are sent.
    shared.destroy()
    bounds.destroy()
    return result


def mine_hard_negatives(rows: DataFrame, anchors: Column, id: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same
    label, the ``negatives`` nearest rows of other labels whose score is
    between ``low`` and ``high`` percent of the positive's.

    ``anchors`` is a condition on ``id`` and ``label``.  Scores are exact inner
    products of ``floor(256 * x)``; the higher one comes first, then the
    smaller id.  Ids are meant to be unique: rows that repeat an id count one
    by one, but never as positives of an anchor with that id.  Rows that
    ``pack_vectors`` leaves out take no part; without rows the result is empty.

    Anchors are a set of queries: blocks of them are sent to all candidates,
    one block after another, and each task returns a few rows per anchor.
    """
    candidates = pack_vectors(rows, id, label, vector)
    queries = candidates.where(anchors).orderBy("label", "id")
    found, block = [], []
    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == ANCHORS:
            found.append(_mine_block(block, candidates, positives, negatives, low, high))
            block = []
    if block:
        found.append(_mine_block(block, candidates, positives, negatives, low, high))
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found)
