"""Ranking within groups that stays parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(g))`` sends each group to one
task.  With a handful of groups, one of them holding a third or more of the
rows, that single task would sort that whole share.  The operators here
split every group across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.bounded import broadcast_if_small
from voxtally.session import ensure_checkpoint_dir

MAX_SEGMENTS_BROADCAST = 2_000_000


def number_within_groups(df: DataFrame, group: str, order: Sequence[Column],
                         out: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order``, in parallel.

    The rows are range-partitioned on ``(group, *order)`` (the boundaries
    are sampled, so a large group is cut into many ranges) and sorted within
    each range.  Every range counts its rows per group; a prefix sum over
    those small counts gives each range its starting number, and each row's
    number is its position in its range plus that start.  The tagged rows
    are checkpointed to the shared checkpoint folder, so both passes see the
    same positions and a lost executor does not change them.

    ``order`` must be a total order up to identical rows for the numbering
    to be repeatable.  Identical rows are further ordered by a sequence
    number taken before the shuffle, so even a group made of one row copied
    very many times is cut into several ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_last(), *order, F.col("_vx_seq")]
    tagged = (df.withColumn("_vx_seq", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .select("*", F.spark_partition_id().alias("_vx_part"),
                      F.monotonically_increasing_id().alias("_vx_pos")))
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)

    segments = tagged.groupBy("_vx_part", group).agg(
        F.min("_vx_pos").alias("_vx_first"), F.count(F.lit(1)).alias("_vx_n"))
    earlier = (Window.partitionBy(group).orderBy("_vx_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    segments = segments.select(
        F.col("_vx_part").alias("_vx_seg_part"), F.col(group).alias("_vx_seg_group"),
        "_vx_first", F.coalesce(F.sum("_vx_n").over(earlier), F.lit(0)).alias("_vx_before"))
    segments = broadcast_if_small(segments, MAX_SEGMENTS_BROADCAST)

    joined = tagged.join(
        segments,
        (tagged["_vx_part"] == segments["_vx_seg_part"])
        & tagged[group].eqNullSafe(segments["_vx_seg_group"]))
    number = (F.col("_vx_pos") - F.col("_vx_first") + F.col("_vx_before") + 1).cast("int")
    return joined.select(*df.columns, number.alias(out))


def top_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int,
                    out: str = "row_num", spread: int | None = None) -> DataFrame:
    """Each group's first ``n`` rows in ``order``, numbered 1..n in ``out``.

    Two rounds of ``row_number() <= n``, each planned with partial
    ``WindowGroupLimit``s that trim rows before they are shuffled: first per
    (group, slice of input partitions), then per group.  A task of the
    final round receives at most ``n * spread`` rows of a group, and one of
    the first round ``n`` rows from each of its slice's input partitions,
    however skewed the group is.  ``spread`` defaults to the square root of
    the session's shuffle partitions or cores, whichever is larger; it is
    not read from the input, whose partition count would cost a job when
    the input is itself the result of a shuffle.
    """
    if df.isStreaming:
        raise ValueError("top_n_per_group works on batch DataFrames")
    if spread is None:
        spark = df.sparkSession
        width = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    spark.sparkContext.defaultParallelism)
        spread = max(1, math.isqrt(width))
    sliced = df.withColumn("_vx_slice", F.spark_partition_id() % F.lit(spread))
    first = Window.partitionBy(group, "_vx_slice").orderBy(*order)
    trimmed = (sliced.withColumn("_vx_rn", F.row_number().over(first))
               .where(F.col("_vx_rn") <= n).drop("_vx_rn", "_vx_slice"))
    final = Window.partitionBy(group).orderBy(*order)
    return trimmed.withColumn(out, F.row_number().over(final)).where(F.col(out) <= n)
