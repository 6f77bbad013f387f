"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.storage import stored


def _lowest_neighbour(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return both, lowest.select("node", F.least("node", "low").alias("low"))


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a`` and ``b``, BIGINT):
    ``root`` is the smallest node that it is connected with.

    Rounds of two steps hook each node's neighbours to the smallest node next
    to it, first the larger neighbours and then the smaller ones, until only
    stars are left; the rounds needed grow with the logarithm of the longest
    chain.  Every round is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        both, low = _lowest_neighbour(links)
        links = (both.join(low, both["a"] == low["node"]).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        links = stored(links, "links")
        lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hooked = links.join(lowest, links["a"] == lowest["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(hooked.union(lowest.select("node", "low")).where("a <> b").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
