"""The latest-N mean per candidate, kept current as facts arrive.

Arrival order is not post order, so the newest N rows by post time can
change with any batch.  The state is each candidate's N newest rows so far,
stored as a version per batch: a batch merges its rows into the previous
version and keeps the N newest per candidate again, with the same
two-level top-N as the batch report, so a hot candidate is trimmed in
parallel.  A late row older than a candidate's N kept rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxtally.functions.entities import EntitySet
from voxtally.operators.ranking import top_n_per_group
from voxtally.operators.reports import LATEST_N, recency_order, tracked_posts
from voxtally.schemas import FACT_COLUMNS
from voxtally.streaming.versions import VersionedTable


def merge_latest(current: DataFrame | None, batch: DataFrame, entities: EntitySet,
                 n: int = LATEST_N) -> DataFrame:
    """At most ``n`` newest rows per candidate of ``current`` plus ``batch``."""
    rows = tracked_posts(batch, entities).select(*FACT_COLUMNS)
    pool = rows if current is None else current.select(*FACT_COLUMNS).unionByName(rows)
    return top_n_per_group(pool, "politician", recency_order(), n).drop("row_num")


def start_latest_n(facts: DataFrame, entities: EntitySet, state: str, checkpoint: str,
                   n: int = LATEST_N, trigger: dict | None = None,
                   name: str | None = None) -> StreamingQuery:
    versions = VersionedTable(facts.sparkSession, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        versions.replace(
            merge_latest(versions.read_latest(before=batch_id), batch, entities, n), batch_id)

    writer = (facts.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def latest_n_means(spark: SparkSession, state: str) -> DataFrame | None:
    """``politician, average_rating`` over the newest state version."""
    kept = VersionedTable(spark, state).read_latest()
    if kept is None:
        return None
    return kept.groupBy("politician").agg(
        F.avg(F.col("rating").cast("double")).alias("average_rating"))
