"""Word counts of text files and frequent tokens of candidate posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.entities import EntitySet
from voxtally.functions.text import sentiment_tokens, split_spaces
from voxtally.operators.parallel import spread_for_cpu
from voxtally.operators.ranking import top_n_per_group
from voxtally.operators.reports import tracked_posts


def tokenize_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word``: one row per piece of each line split on the single space;
    empty pieces are kept, nothing is trimmed or changed."""
    return lines.select(F.explode(split_spaces(column)).alias("word"))


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count``: pieces per distinct word, with a partial (map-side)
    count before the shuffle."""
    return tokenize_lines(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_tokens_by_politician(facts: DataFrame, entities: EntitySet, k: int = 20) -> DataFrame:
    """``politician, rank, token, count``: each tracked candidate's ``k``
    most frequent lower-cased sentiment tokens, count descending, then token
    ascending."""
    tokens = spread_for_cpu(tracked_posts(facts, entities)).select(
        "politician",
        F.explode(F.transform(sentiment_tokens(F.col("tweet")), F.lower)).alias("token"))
    counts = tokens.groupBy("politician", "token").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counts, "politician",
                             [F.col("count").desc(), F.col("token").asc()], k, out="rank")
    return ranked.select("politician", "rank", "token", "count")


# An estimated count is off by at most N / (capacity + 1), N being the number
# of words.
HEAVY_HITTER_CAPACITY = 2_000


def approx_top_words(lines: DataFrame, column: str = "value", report_share: float = 0.0075,
                     capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``word, est_count`` for the frequent single-space words of a text.

    A frequent-items sketch of bounded size counts the words in one pass, so
    memory does not grow with the vocabulary.  Words whose estimate reaches
    ``report_share`` of all N words are reported, so with the default
    capacity every word of share 1% or more appears, no word under 0.5%
    does, and every estimate is within 0.1% of N.
    """
    # The sketch's error is 3.5 / (its table size), and a table holds at least
    # 4/3 of the tracked items; no more than 2 / report_share words can pass.
    tracked = 3 * (capacity + 1)
    most = min(tracked, math.ceil(2 / report_share))
    found = tokenize_lines(lines, column).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.inline("top"))
            .where(F.col("count") >= F.lit(report_share) * F.col("n"))
            .select(F.col("item").alias("word"), F.col("count").alias("est_count")))
