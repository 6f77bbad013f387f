"""Jobs over plain text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators import words
from voxtally.plans.inputs import Inputs
from voxtally.session import scratch_path
from voxtally.sources.files import read_text_lines, read_word_counts, write_word_counts


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every single-space piece of every line, empty pieces kept."""
    return words.tokenize_lines(Inputs(spark, folder).text_lines)


def count_words(spark: SparkSession, folder: str, output: str | None = None,
                text: str | None = None) -> DataFrame:
    """Count single-space words, write ``word<TAB>count`` lines into a new
    folder (an existing one is refused) and read the counts back.  ``text``
    names a text file or folder to count instead of the ``text_lines`` table."""
    target = output or scratch_path(spark, "word_counts")
    lines = read_text_lines(spark, text) if text else Inputs(spark, folder).text_lines
    write_word_counts(words.count_words(lines), target)
    return read_word_counts(spark, target)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with bounded-memory approximate counts."""
    return words.approx_top_words(Inputs(spark, folder).text_lines)
