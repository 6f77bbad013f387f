"""The fact table in a SQL database, through Spark's JDBC source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_facts(facts: DataFrame, url: str, table: str,
                 properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to ``table``, creating it on first use.  Each task writes
    its partition in batches of ``batch_size`` rows; inside ``foreachBatch``
    this is at-least-once, so pair it with a key for idempotence."""
    (facts.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def read_facts_by_ranges(spark: SparkSession, url: str, table: str, slices: int,
                         column: str = "timestamp",
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read the whole table in ``slices`` parallel range queries on
    ``column``.

    The bounds come from one ``MIN``/``MAX`` query run in the database.
    Spark's first slice also takes the rows whose ``column`` is NULL, so no
    row is lost, and the slicing only decides parallelism, never the rows.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, slices),
                           properties=props)
