"""Running aggregates over fact, line and message streams.

No watermark is set: late rows are never dropped and no bucket is ever
closed.  The state is one row per key (candidate, candidate and bucket,
word, reject reason) and lives in the checkpoint's state store, spread over
its partitions by key.  Each trigger writes the complete result as a new
version (see ``versions``), except for word counts, whose vocabulary keeps growing:
each trigger adds the words that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voxtally.functions.entities import EntitySet
from voxtally.functions.messages import reject_reason
from voxtally.functions.text import split_spaces
from voxtally.functions.times import bucket_start
from voxtally.streaming.appended import AppendedTable, append_sink
from voxtally.streaming.versions import VersionedTable

DASHBOARD_INTERVAL = "5 seconds"


def running_mean_by_politician(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``politician, n_rows, rating_sum, average_rating`` over tracked rows."""
    tracked = facts.where(F.col("politician").isin(entities.names))
    return (tracked.groupBy("politician")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("rating").cast("double")).alias("rating_sum"))
            .withColumn("average_rating", F.col("rating_sum") / F.col("n_rows")))


def running_mean_by_period(facts: DataFrame, entities: EntitySet, grain: str) -> DataFrame:
    """``politician, bucket, n_rows, rating_sum, average_rating`` per UTC day
    or Monday week; a NULL timestamp is the NULL bucket."""
    tracked = facts.where(F.col("politician").isin(entities.names))
    return (tracked.groupBy("politician", bucket_start("timestamp", grain).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("rating").cast("double")).alias("rating_sum"))
            .withColumn("average_rating", F.col("rating_sum") / F.col("n_rows")))


def running_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count`` of single-space pieces, empty pieces included."""
    return (lines.select(F.explode(split_spaces(column)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def _newest_counts(changes: DataFrame) -> DataFrame:
    """Counts only grow, so a word's largest count is its newest."""
    return changes.groupBy("word").agg(F.max("count").alias("count"))


def start_word_counts(lines: DataFrame, output: str, checkpoint: str, column: str = "value",
                      trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep word counts current: each trigger appends the new counts of the
    words in its lines to ``output``, so its work grows with these lines and not
    with the vocabulary.  ``read_word_counts`` gives the counts.

    The counts live in RocksDB, outside the executors' heap, and only changes
    go to the checkpoint.
    """
    conf = lines.sparkSession.conf
    settings = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
    before = {key: conf.get(key, None) for key in settings}
    writer = (running_word_count(lines, column).writeStream.outputMode("update")
              .foreachBatch(append_sink(lines.sparkSession, output, condense=_newest_counts))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": DASHBOARD_INTERVAL})))
    if name:
        writer = writer.queryName(name)
    # A query keeps the settings that it starts with.
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """``word, count`` as of the last trigger of ``start_word_counts``."""
    changes = AppendedTable(spark, output).read()
    if changes is None:
        return spark.createDataFrame([], "word string, count long")
    return _newest_counts(changes)


def running_rejects_by_reason(messages: DataFrame) -> DataFrame:
    """``reason, n_messages`` of undecodable messages."""
    reasons = messages.select(reject_reason(F.col("value")).alias("reason"))
    return (reasons.where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def start_snapshots(result: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, writing each trigger's
    whole result to ``output/batch=<id>``.  ``trigger`` defaults to every
    five seconds; ``{"availableNow": True}`` drains the input and stops."""
    table = VersionedTable(result.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)

    writer = (result.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": DASHBOARD_INTERVAL})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_snapshot(result_dir: str, spark) -> DataFrame | None:
    """The newest complete result written by ``start_snapshots``."""
    return VersionedTable(spark, result_dir).read_latest()
