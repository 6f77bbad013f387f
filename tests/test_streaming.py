import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from voxtally.operators.reports import latest_mean, mean_by_period
from voxtally.schemas import FACTS
from voxtally.streaming import aggregates, latest
from voxtally.streaming.versions import VersionedTable

DRAIN = {"availableNow": True}


def fact_rows():
    # Made-up facts; the later files hold rows older than earlier ones.
    day = 86400
    return [[("a", "velde", 3 * day, 0.5, "velde", True), ("b", "x", 4 * day, -0.5, "quist", False)],
            [("c", "x", day, 1.0, "velde", False), ("d", "x", None, 0.25, "velde", False)],
            [("e", "x", 2 * day, 0.0, "quist", False), ("f", "x", 0, -1.0, "velde", False)]]


def write_files(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def fact_stream(spark, folder):
    return (spark.readStream.schema(FACTS).option("maxFilesPerTrigger", "1")
            .parquet(f"{folder}/part*"))


def as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_daily_stream_equals_batch_across_restart(spark, scratch, entities):
    batches = fact_rows()
    write_files(spark, f"{scratch}/in", batches[:2], FACTS)
    result = aggregates.running_mean_by_period(fact_stream(spark, f"{scratch}/in"), entities, "day")
    checkpoint, out = f"{scratch}/cp", f"{scratch}/out"
    aggregates.start_snapshots(result, out, checkpoint, DRAIN).awaitTermination()
    write_files(spark, f"{scratch}/in2", batches[2:], FACTS)
    spark.read.parquet(f"{scratch}/in2/part0").coalesce(1).write.parquet(f"{scratch}/in/part2")
    result = aggregates.running_mean_by_period(fact_stream(spark, f"{scratch}/in"), entities, "day")
    aggregates.start_snapshots(result, out, checkpoint, DRAIN).awaitTermination()
    got = as_dict(aggregates.read_snapshot(out, spark), ("politician", "bucket"), "average_rating")
    everything = spark.createDataFrame([r for b in batches for r in b], FACTS)
    want = as_dict(mean_by_period(everything, entities, "day"), ("politician", "bucket"),
                   "average_rating")
    assert got == want


def test_latest_n_stream_keeps_n_rows_and_ignores_old_late_rows(spark, scratch, entities):
    batches = fact_rows()
    write_files(spark, f"{scratch}/in", batches, FACTS)
    state = f"{scratch}/state"
    latest.start_latest_n(fact_stream(spark, f"{scratch}/in"), entities, state, f"{scratch}/cp",
                          n=2, trigger=DRAIN).awaitTermination()
    kept = VersionedTable(spark, state).read_latest()
    assert kept.groupBy("politician").count().where("count > 2").count() == 0
    everything = spark.createDataFrame([r for b in batches for r in b], FACTS)
    want = as_dict(latest_mean(everything, entities, 2), ("politician",), "average_rating")
    assert as_dict(latest.latest_n_means(spark, state), ("politician",), "average_rating") == want


def message_rows(values, start=0):
    stamp = dt.datetime(2025, 8, 1)
    return [(f"{i % 3}".encode(), v, "post-stream", 0, start + i,
             stamp + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]


def test_states_keep_two_versions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/state")
    for batch in (0, 1, 2, 3, 3):
        table.replace(spark.range(batch), batch)
    assert table.versions() == [2, 3]
    assert table.read_latest().count() == 3
    assert table.read_latest(before=3).count() == 2


def test_dashboard_refresh_reads_the_whole_table(spark, scratch, entities):
    from voxtally.operators.reports import dashboard_panels
    from voxtally.streaming.dashboard import start_dashboard_refresh
    batches = fact_rows()
    write_files(spark, f"{scratch}/in", batches, FACTS)
    start_dashboard_refresh(
        fact_stream(spark, f"{scratch}/in"),
        lambda: spark.read.schema(FACTS).parquet(f"{scratch}/in/part*"),
        entities, f"{scratch}/panels", f"{scratch}/cp", n=2, trigger=DRAIN).awaitTermination()
    got = VersionedTable(spark, f"{scratch}/panels").read_latest()
    everything = spark.createDataFrame([r for b in batches for r in b], FACTS)
    key = ("panel", "politician", "bucket")
    assert as_dict(got, key, "average_rating") == as_dict(
        dashboard_panels(everything, entities, 2), key, "average_rating")
