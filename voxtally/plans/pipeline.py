"""The whole chain as its separate jobs run it: prepare the raw export into
a CSV file, publish it to the topic, consume and enrich the topic into the
fact table, and report the overall mean rating per candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators import prepare, reports
from voxtally.plans.inputs import Inputs
from voxtally.plans.messages import encode_prepared
from voxtally.session import scratch_path
from voxtally.sources.files import read_prepared_csv, write_prepared_csv
from voxtally.sources.topic import publish_to_files, read_message_files_stream
from voxtally.streaming import ingest
from voxtally.streaming.appended import AppendedTable, append_sink

# Message files the consumer takes per micro-batch: bounds a batch when a
# backlog has built up.
FILES_PER_TRIGGER = 64


def raw_to_report_end_to_end(spark: SparkSession, folder: str,
                             work: str | None = None) -> DataFrame:
    """Run prepare, publish, consume and report; return the report.

    ``work`` is the folder for the prepared file, the topic's message files,
    the fact table and the consumer's checkpoint (a fresh folder below the
    shared checkpoint folder by default)."""
    t = Inputs(spark, folder)
    root = work or scratch_path(spark, "end-to-end")
    csv_path, topic, facts, rejects, checkpoint = (
        f"{root}/{name}" for name in ("prepared", "topic", "facts", "rejects", "checkpoint"))

    write_prepared_csv(prepare.prepare_posts(t.raw_posts, t.codes), csv_path)
    publish_to_files(encode_prepared(read_prepared_csv(spark, csv_path)), topic)

    query = ingest.start_enrichment(
        read_message_files_stream(spark, topic, FILES_PER_TRIGGER), t.entities, t.lexicon,
        append_sink(spark, facts), append_sink(spark, rejects), checkpoint,
        trigger={"availableNow": True}, name=None)
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    stored = AppendedTable(spark, facts).read()
    return reports.mean_by_politician(stored, t.entities)
