"""Jobs over the post topic (``post_messages``) and the publish path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.messages import encode_message
from voxtally.operators import analysis, enrich, prepare, reports
from voxtally.plans.inputs import Inputs
from voxtally.session import scratch_path
from voxtally.sources.files import read_prepared_csv, write_prepared_csv
from voxtally.sources.topic import publish_to_files, read_message_files


def decode_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages split into time text, post text and label."""
    return enrich.decode_messages(Inputs(spark, folder).post_messages)


def quarantine_bad_messages(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the reason, written to their
    own Parquet table and read back."""
    target = output or scratch_path(spark, "rejected_messages")
    enrich.reject_messages(Inputs(spark, folder).post_messages) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def encode_prepared(prepared: DataFrame) -> DataFrame:
    """One ``value`` message per prepared row."""
    return prepared.select(encode_message(F.col("date"), F.col("text"),
                                          F.col("politician")).alias("value"))


def publish_prepared_posts(spark: SparkSession, folder: str,
                           prepared_csv: str | None = None,
                           topic_folder: str | None = None) -> DataFrame:
    """Prepare the raw export into a headerless CSV, read it back with its
    declared schema, and publish one message per row to the topic (message
    files here; ``sources.topic.publish_to_kafka`` on a cluster with a
    broker).  Returns the published ``value`` column."""
    t = Inputs(spark, folder)
    csv_path = prepared_csv or scratch_path(spark, "prepared_csv")
    write_prepared_csv(prepare.prepare_posts(t.raw_posts, t.codes), csv_path)
    topic_path = topic_folder or scratch_path(spark, "topic")
    publish_to_files(encode_prepared(read_prepared_csv(spark, csv_path)), topic_path)
    return read_message_files(spark, topic_path).select("value")


def enrich_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every accepted message of the topic, as one batch."""
    t = Inputs(spark, folder)
    return enrich.enrich_decoded(enrich.decode_messages(t.post_messages), t.entities, t.lexicon)


def mean_rating_of_facts(facts: DataFrame, inputs: Inputs) -> DataFrame:
    return reports.mean_by_politician(facts, inputs.entities)


def daily_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How many days late each day's posts reach the topic, which tells when
    a day's figures are final."""
    return analysis.arrival_lateness(Inputs(spark, folder).post_messages)
