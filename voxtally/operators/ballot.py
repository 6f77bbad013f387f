"""Mentions of any number of candidates, as on a ballot with very many names.

``functions.entities`` compiles the candidates into the plan, which ends at some
hundred thousand.  Here they stay a table, and texts are joined with it: every
stretch of a text that is as long as some alias could be one.  A Bloom filter of
the aliases, a few MB that every task holds, drops nearly all of them before the
join, so what is shuffled are the mentions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.bounded import broadcast_if_small
from voxtally.functions.text import ascii_lower

#: Bits of the filter per alias, and all of its bits at most (32 MB).  Beyond
#: that more stretches pass, which costs time but changes no result.
BITS_PER_ALIAS, MAX_BITS = 16, 2 ** 28
MAX_ALIASES_BROADCAST = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
# With 16 bits per alias, six probes let one other stretch in 1,000 pass; three let five.
_PROBES = (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0x165667B19E3779F9,
           0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x27D4EB2F165667C5)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the texts, and where each text ends among them."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64), ends


def _place(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """One of the filter's bits that belong to each hash; ``bits`` is a power of two."""
    return ((hashes ^ (hashes >> np.uint64(31))) * np.uint64(probe)) >> np.uint64(65 - bits.bit_length())


def _alias_bits(aliases: DataFrame, bits: int) -> np.ndarray:
    """The filter as 64-bit words; its bits are set on the cluster and only
    its words, whose number is bounded, come together."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["alias"].to_pylist()
            points, ends = _code_points(names)
            sizes = np.diff(ends, prepend=0)
            powers = _powers(_BASE, int(sizes.max(initial=1)))
            starts = ends - sizes
            within = np.arange(len(points)) - np.repeat(starts, sizes)
            hashes = np.add.reduceat(points * powers[within], starts) if names else points
            place = np.concatenate([_place(hashes, p, bits) for p in _PROBES])
            yield pa.record_batch({"word": (place >> np.uint64(6)).astype(np.int64),
                                   "mask": (np.uint64(1) << (place & np.uint64(63))).view(np.int64)})

    words = aliases.select("alias").mapInArrow(hashed, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
    found = words.toArrow()
    out = np.zeros(max(1, bits // 64), dtype=np.uint64)
    out[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return out


def _counted(text: str, places: Iterable[tuple[int, int]]) -> dict[str, tuple[int, int, int]]:
    """Each stretch of a text with how often it occurs without overlap, where
    first, and where its last counted occurrence ends.  ``places`` are offsets
    and lengths, by offset."""
    found: dict[str, tuple[int, int, int]] = {}
    for at, length in places:
        stretch = text[at:at + length]
        n, first, free = found.get(stretch, (0, at, 0))
        if at >= free:
            found[stretch] = n + 1, first, at + length
    return found


def _possible_aliases(text: Column, words: np.ndarray, bits: int, lengths: list[int]) -> Column:
    """The stretches of a text that pass the filter, each once, with how often
    it occurs without overlap and where first."""
    @F.arrow_udf("array<struct<alias:string,mentions:int,first_offset:int>>")
    def possible(texts: pa.Array) -> pa.Array:
        values = texts.fill_null("").to_pylist()
        points, ends = _code_points(values)
        n = len(points)
        sums = np.append(np.uint64(0), np.cumsum(points * _powers(_BASE, n), dtype=np.uint64))
        back = _powers(_INVERSE, n)
        sizes = np.diff(ends, prepend=0)
        text_end = np.repeat(ends, sizes)
        found = []
        for length in lengths:
            start = np.flatnonzero(np.arange(n) + length <= text_end)
            hashes = (sums[start + length] - sums[start]) * back[start]
            for probe in _PROBES:  # each one looks at what the others let pass
                place = _place(hashes, probe, bits)
                held = (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                start, hashes = start[held], hashes[held]
            found.append(np.stack([start, np.full(len(start), length)], axis=1))
        rows = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.int64)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        owner = np.searchsorted(ends, rows[:, 0], side="right")
        at, length = (rows[:, 0] - (ends - sizes)[owner]).tolist(), rows[:, 1].tolist()
        bounds = np.searchsorted(owner, np.arange(len(values) + 1)).tolist()
        aliases, mentions, first, offsets = [], [], [], [0]
        for value, begin, end in zip(values, bounds, bounds[1:]):
            for alias, (n_apart, first_at, _) in _counted(value, zip(at[begin:end], length[begin:end])).items():
                aliases.append(alias)
                mentions.append(n_apart)
                first.append(first_at)
            offsets.append(len(aliases))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(aliases, pa.string()), pa.array(mentions, pa.int32()), pa.array(first, pa.int32())],
            ["alias", "mentions", "first_offset"]))
    return possible(text)


def ballot_mentions(posts: DataFrame, id: str, text: str, ballot: DataFrame) -> DataFrame:
    """``id, politician, entity_order, mentions, first_offset``: how often each
    candidate's aliases occur in each text, and where first.

    ``ballot`` has ``politician, entity_order, aliases`` and any number of rows.
    ``id`` must be unique.  Aliases match as in ``functions.entities``: anywhere,
    ignoring ASCII case, without overlap.
    """
    aliases = ballot.select("politician", "entity_order", F.explode(F.array_distinct("aliases")).alias("alias")).select(
        "politician", "entity_order", ascii_lower("alias").alias("alias")).where(F.col("alias") != "").distinct()
    sizes = aliases.groupBy(F.length("alias").alias("length")).count().collect()  # one row per length
    n = sum(r["count"] for r in sizes)
    bits = min(MAX_BITS, max(64, 1 << (BITS_PER_ALIAS * n).bit_length()))
    possible = _possible_aliases(ascii_lower(text), _alias_bits(aliases, bits), bits, sorted(r.length for r in sizes))
    found = posts.select(F.col(id).alias("id"), F.inline(possible))
    # Dealt and sorted by post once, the mentions serve every step over posts as
    # they stream by.  Groupings would each hold all posts of a task.
    candidate = Window.partitionBy("id", "politician", "entity_order").orderBy("first_offset")
    all_aliases = candidate.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (found.join(broadcast_if_small(aliases, MAX_ALIASES_BROADCAST), "alias").repartition("id")
            .select("id", "politician", "entity_order", F.sum("mentions").over(all_aliases).cast("int").alias("mentions"),
                    "first_offset", F.row_number().over(candidate).alias("k"))
            .where("k = 1").drop("k").withColumnRenamed("id", id))


def ballot_report(posts: DataFrame, id: str, text: str, ballot: DataFrame) -> DataFrame:
    """``politician, n_posts, n_attributed``: how many posts mention each
    candidate, and how many mention them most.  Ties go to the earliest mention,
    then to the smaller ``entity_order``, then by name."""
    rank = F.struct((-F.col("mentions")).alias("m"), "first_offset", "entity_order", "politician")
    main = F.min(rank).over(Window.partitionBy(id))["politician"]
    named = ballot_mentions(posts, id, text, ballot).select("politician", main.alias("main"))
    return (named.where(F.col("politician").isNotNull()).groupBy("politician")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("main") == F.col("politician")).alias("n_attributed")))
