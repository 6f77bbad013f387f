"""The post topic: Kafka when a broker is configured, message files offline.

Both carry the same columns as Spark's Kafka source (``key, value, topic,
partition, offset, timestamp, timestampType``), so every operator downstream
of the source is the same.  The Kafka paths need the
``spark-sql-kafka`` package on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.schemas import MESSAGES

DEFAULT_TOPIC = "post-stream"
MAX_MESSAGES_PER_TRIGGER = 100


def kafka_source_options(brokers: str, topic: str,
                         max_per_trigger: int | None = MAX_MESSAGES_PER_TRIGGER) -> dict[str, str]:
    """Read ``topic`` from its earliest offset; progress is kept in the
    query checkpoint, not in a consumer group."""
    options = {"kafka.bootstrap.servers": brokers, "subscribe": topic,
               "startingOffsets": "earliest", "failOnDataLoss": "true"}
    if max_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return options


def read_topic_stream(spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC,
                      max_per_trigger: int | None = MAX_MESSAGES_PER_TRIGGER) -> DataFrame:
    """The topic as a streaming DataFrame (Kafka)."""
    return (spark.readStream.format("kafka")
            .options(**kafka_source_options(brokers, topic, max_per_trigger)).load())


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish ``value`` (and ``key`` if present) rows to a Kafka topic."""
    cols = [c for c in ("key", "value") if c in messages.columns]
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def as_topic_rows(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Give ``key, value`` rows the remaining topic columns: one topic
    partition per task and gap-free offsets from 0 within it."""
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    part = F.spark_partition_id()
    offset = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), part.alias("partition"),
        offset.alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def publish_to_files(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC) -> None:
    """Append messages to a folder of Parquet files that a file stream can
    replay as the topic."""
    as_topic_rows(messages, topic).write.mode("append").parquet(path)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Published message files as a batch DataFrame."""
    return spark.read.schema(MESSAGES).parquet(path)


def read_message_files_stream(spark: SparkSession, path: str,
                              files_per_trigger: int | None = 1) -> DataFrame:
    """Published message files as a stream, ``files_per_trigger`` files per
    micro-batch, oldest first."""
    reader = spark.readStream.schema(MESSAGES).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)
