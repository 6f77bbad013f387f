"""File sources and sinks: Parquet tables, the raw and prepared CSV files,
plain text files and word-count output."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from voxtally.schemas import PREPARED_POSTS, RAW_POSTS


class TableFolder:
    """A folder holding one Parquet data set per table name.

    ``TableFolder(spark, path).read("raw_posts")`` reads
    ``<path>/raw_posts.parquet``.  Reads are lazy, so column pruning and
    filter pushdown reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.location(name))
        return df.select(*columns) if columns else df


# CSV dialect shared by the raw export and the prepared file: double quotes
# quote fields and escape themselves, quoted fields may span lines, and
# nothing is trimmed.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


#: A CSV file with line breaks inside fields is read by one task, so none
#: may grow with the data.
RECORDS_PER_FILE = 1_000_000
#: Bytes read at once to find a file's header line.
HEADER_BYTES = 4096


def _first_lines(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """The first line of each file with its line end, compressed files
    included.  Some bytes per file are read, on several threads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(conf).open(path)
        try:
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
            content = codec.createInputStream(stream) if codec else stream
            line = b""
            while b"\n" not in line:
                more = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(
                    jvm.org.apache.commons.io.input.BoundedInputStream(content, HEADER_BYTES)))
                if not more:
                    break
                line += more
            return line[:line.find(b"\n") + 1 or None].decode("utf-8-sig", "replace")
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, files))


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None, na_values: Sequence[str] = ()) -> DataFrame:
    """Read a headed raw export, one or many files, as one table.

    Each file's header says where its columns are: their order may differ
    between files, and further columns are ignored.  A file without one of the
    declared columns is refused; one without any line is skipped.  Repeated
    rows are kept.  An empty field reads as NULL.  Words listed in ``na_values``
    (for example ``NA``) also become NULL in the text column; by default no word
    does.  Rows end as the header does, with LF or CRLF; line breaks inside
    texts stay as they are.

    Files with equal headers are read together.  A multi-line CSV file cannot
    be split, so the result is repartitioned by the caller when a file is large.
    """
    # Spark lists the files without reading them, and escapes their names.
    files = [unquote(f) for f in spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()]
    alike: dict[str, list[str]] = {}
    for file, line in zip(files, _first_lines(spark, files)):
        if line:
            alike.setdefault(line, []).append(file)
    parts = [_read_alike(spark, line, same) for line, same in alike.items()]
    df = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_POSTS)
    if na_values:
        df = df.withColumn(
            "tweet_text",
            F.when(F.col("tweet_text").isin(list(na_values)), F.lit(None))
            .otherwise(F.col("tweet_text")))
    return df.select(*columns) if columns else df


def _read_alike(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    """Read files that begin with the same header line."""
    names = next(csv.reader([header.rstrip("\r\n")]))
    missing = set(RAW_POSTS.names) - set(names)
    if missing:
        raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
    fields = [RAW_POSTS[n] if n in RAW_POSTS.names and n not in names[:i] else StructField(f"_vx_{i}", StringType())
              for i, n in enumerate(names)]
    line_sep = "\r\n" if header.endswith("\r\n") else "\n"
    return (spark.read.options(header="true", lineSep=line_sep, **CSV_OPTIONS)
            .schema(StructType(fields)).csv(files).select(*RAW_POSTS.names))


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write rows as a headed CSV export in the raw dialect."""
    df.write.mode("overwrite").options(header="true", lineSep="\n", **CSV_OPTIONS).csv(path)


def write_prepared_csv(prepared: DataFrame, path: str) -> None:
    """Write prepared posts as a headerless CSV data set, overwriting ``path``.

    The rows must already be in date order (see ``sort_by_time``); the
    part files are numbered in that order, so reading them in name order
    gives the rows in date order.
    """
    (prepared.select("date", "text", "politician")
     .write.mode("overwrite").options(header="false", lineSep="\n", **CSV_OPTIONS)
     .option("maxRecordsPerFile", RECORDS_PER_FILE)
     .csv(path))


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the prepared CSV back with its declared schema and no header,
    so the first row is kept.  A prepared text is never NULL, so an empty
    field is an empty text; line breaks inside texts stay as they are."""
    rows = (spark.read.options(header="false", lineSep="\n", **CSV_OPTIONS)
            .schema(PREPARED_POSTS).csv(path))
    return rows.withColumn("text", F.coalesce("text", F.lit("")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value STRING``."""
    return spark.read.text(path)


def format_word_counts(counts: DataFrame, template: str = "%s\t%d",
                       word: str = "word", count: str = "count") -> DataFrame:
    """Render word counts as text lines, by default ``word<TAB>count``."""
    return counts.select(F.format_string(template, F.col(word), F.col(count)).alias("value"))


def write_word_counts(counts: DataFrame, path: str, template: str = "%s\t%d") -> None:
    """Write one text line per word; refuses to write into an existing folder."""
    format_word_counts(counts, template).write.mode("errorifexists").text(path, lineSep="\n")


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back into ``word STRING, count BIGINT``.

    The count follows the last tab, so a word that holds a tab survives.
    """
    tail = F.substring_index("value", "\t", -1)
    return spark.read.text(path, lineSep="\n").select(
        F.expr("left(value, length(value) - length(substring_index(value, '\t', -1)) - 1)")
        .alias("word"),
        tail.cast("bigint").alias("count"),
    )
