"""The tables a job reads, and the dictionaries compiled from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voxtally.functions.entities import EntitySet
from voxtally.functions.sentiment import Lexicon
from voxtally.operators.codes import CodeBook
from voxtally.session import ensure_utc
from voxtally.sources.files import TableFolder


_COMPILED: dict[tuple, object] = {}


def _stamp(spark: SparkSession, path: str) -> tuple:
    """Modification time, size and file count of a table's files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(p)
    if status.isDirectory():
        summary = fs.getContentSummary(p)
        return status.getModificationTime(), summary.getLength(), summary.getFileCount()
    return status.getModificationTime(), status.getLen(), 1


class Inputs:
    """Lazy access to the tables of one folder; the session is set to UTC.

    Dictionaries compiled from small tables (aliases, codes, lexicon) are
    kept for the life of the application and reused by later jobs, as long
    as the tables' files are unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables = TableFolder(spark, folder)

    def table(self, name: str) -> DataFrame:
        return self.tables.read(name)

    @property
    def raw_posts(self) -> DataFrame:
        return self.table("raw_posts")

    @property
    def scored_posts(self) -> DataFrame:
        return self.table("scored_posts")

    @property
    def post_messages(self) -> DataFrame:
        return self.table("post_messages")

    @property
    def text_lines(self) -> DataFrame:
        return self.table("text_lines")

    @property
    def scored_sentences(self) -> DataFrame:
        return self.table("scored_sentences")

    def _compiled(self, names: tuple[str, ...], build):
        locations = tuple(self.tables.location(n) for n in names)
        key = (self.spark.sparkContext.applicationId, build.__qualname__, locations,
               tuple(_stamp(self.spark, loc) for loc in locations))
        if key not in _COMPILED:
            _COMPILED[key] = build(*[self.table(n) for n in names])
        return _COMPILED[key]

    @cached_property
    def entities(self) -> EntitySet:
        return self._compiled(("entity_aliases",), EntitySet.from_table)

    @cached_property
    def codes(self) -> CodeBook:
        return self._compiled(("candidate_codes",), CodeBook.from_table)

    @cached_property
    def lexicon(self) -> Lexicon:
        return self._compiled(("sentiment_lexicon", "sentiment_modifiers"), Lexicon.from_tables)
