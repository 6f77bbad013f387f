"""Merkle manifest of a data set: one digest that every row can be checked
against.

Rows are leaves.  Within each group (a source, say) the digests of three
consecutive nodes make the node above them, until one node is left; the groups'
last nodes make the root in the same way.  The built tree is stored as rows
``node, parent, at, siblings``: a node's digest does not stand in its own row,
but the digests of its siblings do, with the node's place among them.  So a row
is checked by a recursive query that climbs from its leaf to the root: at each
level it appends the siblings found there to the proof and folds them with the
digest that it carries.

Nodes are numbered by level and by the place of their first leaf in the order
of the data set, so groups and levels of any size need no lists on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.bounded import broadcast_if_small
from voxtally.llm.storage import stored

FAN_OUT = 3
#: Bits of a node's number below its level: 2 ** 52 leaves, 2 ** 11 levels.
_PLACE_BITS = 52
#: Levels of the tree over the groups' last nodes are counted from here.
_TOP = 1024
#: Nodes of the upper levels that each task of the climb may hold (up to 1 KB
#: each).  Below them no node has so many leaves that a join suffers.
UPPER_NODES = 30_000


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and
    the value, and as ``-`` if null, so no two records are written alike."""
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(c) for c in columns]), 256)


@dataclass
class Manifest:
    """A built tree.

    ``leaves``: ``leaf_id``, ``group``, ``subroot``, ``leaf`` and ``row``, a
    struct of all columns that were given.  ``lower`` and ``upper`` are the
    stored nodes; at most ``UPPER_NODES`` are upper ones.  ``root`` and its node
    are null for an empty data set.
    """

    leaves: DataFrame
    lower: DataFrame
    upper: DataFrame
    root: str | None
    root_node: int | None


def _node(level: int, place: Column) -> Column:
    return F.shiftleft(F.lit(level).cast("long"), _PLACE_BITS) + place


def _placed(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows with ``part`` and their ``place`` in it, in order of group,
    ``order`` and digest, and the places of each stretch of one group in one
    part.  Ranges cut large groups, also those made of one repeated row."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", *[f"row.`{c}`" for c in order], "leaf", "seq"]
    placed = stored(
        rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                    F.col(f"`{group}`").alias("group"), F.col(f"`{leaf}`").alias("leaf"),
                    F.monotonically_increasing_id().alias("seq"))
        .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .select("row", "group", "leaf", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND(2 ** 33 - 1).alias("place")), "leaves")
    counts = placed.groupBy("part", "group").agg(F.min("place").alias("from"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = counts.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    stretches = counts.join(F.broadcast(offsets), "part").select(
        "part", "group", "offset", F.min(F.col("offset") + F.col("from")).over(Window.partitionBy("group")).alias("first"))
    return placed, stretches


def _runs(nodes: DataFrame) -> DataFrame:
    """Consecutive nodes of a group (``first, place, hash``) joined to runs."""
    return (nodes.groupBy("first", F.floor(F.col("place") / FAN_OUT).alias("up"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "node", "hash"))).alias("run")))


def _digest(run: Column) -> Column:
    return F.sha2(F.array_join(run, ""), 256)


def _linked(runs: DataFrame, level: int) -> DataFrame:
    """``node, parent, at, siblings`` of every node of the runs of one level."""
    return runs.select(_node(level + 1, F.col("first") + F.col("up")).alias("parent"),
                       F.col("run.hash").alias("hashes"), F.posexplode("run").alias("at", "own")).select(
        F.col("own.node").alias("node"), "parent", "at",
        F.unhex(F.array_join(F.concat(F.slice("hashes", F.lit(1), F.col("at")),
                                      F.slice("hashes", F.col("at") + 2, F.lit(FAN_OUT))), "")).alias("siblings"))


def _build(nodes: DataFrame, level: int) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """Build levels until each group has one node.  Gives the linked nodes of
    each level with their greatest number, and each group's last node as
    ``first, node, hash``."""
    levels, last = [], []
    while True:
        runs = stored(_runs(nodes), "merkle-level")
        # A run of one node at a group's start is all that the group has left.
        alone = (F.col("up") == 0) & (F.size("run") == 1)
        last.append(runs.where(alone).select("first", F.col("run")[0]["node"].alias("node"),
                                             F.col("run")[0]["hash"].alias("hash")))
        runs = runs.where(~alone)
        n = runs.count()
        if not n:
            return levels, reduce(DataFrame.unionByName, last)
        levels.append((_linked(runs, level), FAN_OUT * n))
        level += 1
        nodes = runs.select("first", F.col("up").alias("place"), _node(level, F.col("first") + F.col("up")).alias("node"),
                            _digest(F.col("run.hash")).alias("hash"))
        if n <= UPPER_NODES:
            nodes = nodes.coalesce(1)  # few enough for one task, which needs no shuffle


def _split_levels(levels: list[tuple[DataFrame, int]], none: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes in two stored tables.  The second one holds as many of the
    highest levels as stay within ``UPPER_NODES``."""
    size, cut = 0, len(levels)
    while cut and size + levels[cut - 1][1] <= UPPER_NODES:
        cut -= 1
        size += levels[cut][1]
    lower, upper = (reduce(DataFrame.unionByName, [nodes for nodes, _ in part], none)
                    for part in (levels[:cut], levels[cut:]))
    return stored(lower, "merkle-lower"), stored(upper.coalesce(1), "merkle-upper")


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> Manifest:
    """Build and store the tree over ``rows``.

    ``leaf`` names the column of leaf digests, SHA-256 in lower-case hex digits
    (see ``record_digest``).  Leaves
    of a group go by the columns ``order`` and then by digest, null first;
    groups go by name, the null group first.  Repeated rows are leaves of
    their own.  Other columns pass through, whatever their names.
    """
    placed, stretches = _placed(rows, group, order, leaf)
    stretches = broadcast_if_small(stored(stretches, "merkle-groups"), UPPER_NODES)

    def with_stretch(found: DataFrame) -> DataFrame:
        s = found.withColumnsRenamed({"part": "_part", "group": "_group"})
        return placed.join(s, (placed["part"] == s["_part"]) & placed["group"].eqNullSafe(s["_group"]))

    leaf_id = F.col("offset") + F.col("place")
    levels, last = _build(with_stretch(stretches).select(
        "first", (leaf_id - F.col("first")).alias("place"), leaf_id.alias("node"), F.col("leaf").alias("hash")), 0)
    last = stored(last, "merkle-subroots")

    # The groups' last nodes in order: their numbers grow with their first leaves.
    subroots, _ = _placed(last.withColumn("all", F.lit(0)), "all", ["first"], "hash")
    parts = subroots.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("offset"))
    top, root = _build(subroots.join(F.broadcast(parts), "part").select(
        F.lit(0).cast("long").alias("first"), (F.col("offset") + F.col("place")).alias("place"),
        F.col("row.node").alias("node"), F.col("leaf").alias("hash")), _TOP)

    named = last.select("first", F.col("hash").alias("subroot"))
    known = broadcast_if_small(stored(stretches.join(named, "first"), "merkle-stretches"), UPPER_NODES)
    leaves = with_stretch(known).select(leaf_id.alias("leaf_id"), "group", "subroot", "leaf", "row")
    found = root.first()
    none = rows.sparkSession.createDataFrame([], "node long, parent long, at int, siblings binary")
    lower, upper = _split_levels(levels + top, none)
    return Manifest(leaves, lower, upper, *((found["hash"], found["node"]) if found else (None, None)))


_CLIMB = """
WITH RECURSIVE climb(leaf_id, step, node, folded, siblings) AS (
  SELECT leaf_id, 0, node, folded, CAST('' AS BINARY) FROM {start}
  UNION ALL
  SELECT c.leaf_id, c.step + 1, n.parent,
         unhex(sha2(lower(concat(hex(substring(n.siblings, 1, 32 * n.at)), hex(c.folded),
                                 hex(substring(n.siblings, 32 * n.at + 1)))), 256)),
         %s
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT leaf_id, step, node, folded, siblings FROM climb
"""
_SIBLINGS, _NO_SIBLINGS = "n.siblings", "CAST('' AS BINARY)"


def _climb(start: DataFrame, nodes: DataFrame, siblings: str) -> DataFrame:
    """One row per leaf and step: the node reached, its digest as it follows
    from the claim, and the siblings met there."""
    return start.sparkSession.sql(_CLIMB % siblings, start=start, nodes=nodes)


def _joined(step: str, siblings: str) -> Column:
    """All siblings from the lowest step up, as hex digits."""
    steps = F.array_sort(F.collect_list(F.struct(step, F.hex(siblings).alias("s"))))
    return F.unhex(F.array_join(steps["s"], ""))


def prove(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """Check claimed leaf digests (``leaf_id, claim``, one per leaf) against the tree.

    Result: ``leaf_id``, ``folded_root``, the root as it follows from the
    claim and the stored siblings, and ``proof_sha256``, the digest of all
    these siblings from the leaf up to the root, each level from left to right.

    The lower levels are joined by node number.  What lies above them fits
    into every task, and its siblings are gathered once per node, not per leaf.
    """
    spark = claims.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # a row per leaf and level, however many leaves there are
    try:
        start = claims.select("leaf_id", F.col("leaf_id").alias("node"), F.unhex("claim").alias("folded"))
        upper = manifest.upper
        above = stored(_climb(upper.select(F.col("node").alias("leaf_id"), "node", F.lit(b"").alias("folded")), upper, _SIBLINGS)
                       .groupBy("leaf_id").agg(_joined("step", "siblings").alias("above")).coalesce(1), "merkle-above")
        if manifest.lower.isEmpty():
            entered = start.withColumn("below", F.lit(b""))
        else:
            entered = (_climb(start, manifest.lower, _SIBLINGS).groupBy("leaf_id")
                       .agg(F.max(F.struct("step", "node", "folded")).alias("top"), _joined("step", "siblings").alias("below"))
                       .select("leaf_id", "top.node", "top.folded", "below"))
        above = above.withColumnRenamed("leaf_id", "node")
        proof = F.lower(F.concat(F.hex("below"), F.coalesce(F.hex("above"), F.lit(""))))
        entered = stored(entered.join(F.broadcast(above), "node", "left").select(
            "leaf_id", "node", "folded", F.sha2(proof, 256).alias("proof_sha256")), "merkle-entered")
        reached = stored(_climb(entered, F.broadcast(upper), _NO_SIBLINGS)
                         .where(F.col("node") == F.lit(manifest.root_node))
                         .select("leaf_id", F.lower(F.hex("folded")).alias("folded_root")), "merkle-reached")
        return reached.join(entered.select("leaf_id", "proof_sha256"), "leaf_id")
    finally:
        spark.conf.set(limit, before)
