"""Comparisons of sentiment scorers on the same texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.sentiment import Lexicon, score_sentiment
from voxtally.operators.parallel import spread_for_cpu


def compare_scores(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row over the rows where both scores are present: ``n``, ``bias``
    (mean of b - a), ``mae``, ``rmse``, ``corr`` (Pearson; NULL when either
    score is constant or n < 2), ``n_same_sign``, ``n_opposite_sign`` and
    ``n_zero``.

    A single partial aggregate.  Rows with a missing score are masked inside
    the aggregates rather than filtered out, because a filter on a computed
    score would be pushed below its projection and compute the score twice.
    """
    pairs = df.select(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
    present = F.col("a").isNotNull() & F.col("b").isNotNull()
    x = F.when(present, F.col("a"))
    y = F.when(present, F.col("b"))
    diff = y - x
    product = x * y
    return pairs.agg(
        F.count_if(present).alias("n"),
        F.avg(diff).alias("bias"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("corr"),
        F.count_if(product > 0).alias("n_same_sign"),
        F.count_if(product < 0).alias("n_opposite_sign"),
        F.count_if((x == 0) | (y == 0)).alias("n_zero"),
    ).select("n", "bias", "mae", "rmse",
             F.when(F.col("n") >= 2, F.col("corr")).alias("corr"),
             "n_same_sign", "n_opposite_sign", "n_zero")


def sign_disagreements(sentences: DataFrame, a: str = "score_a", b: str = "score_b") -> DataFrame:
    """Rows whose two scores have opposite signs, with ``gap = b - a``."""
    return (sentences.where(F.col(a) * F.col(b) < 0)
            .select("sentence_id", "sentence", a, b, (F.col(b) - F.col(a)).alias("gap")))


def own_scorer_vs_sample(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Our scorer (``b``) against external scorer B (``a``) on the sample."""
    rows = score_sentiment(sentences.where(F.col("score_b").isNotNull()),
                           "sentence", "own", lexicon)
    return compare_scores(rows, "score_b", "own")


def scorer_variants(raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The full rule-based score (``b``) against the plain lexicon sum
    (``a``) over every raw post with text."""
    rows = spread_for_cpu(raw.where(F.col("tweet_text").isNotNull()).select("tweet_text"))
    rows = score_sentiment(rows, "tweet_text", "full", lexicon)
    rows = score_sentiment(rows, "tweet_text", "plain", lexicon, rules_on=False)
    return compare_scores(rows, "plain", "full")


def own_scorer_vs_facts(facts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """A fresh score of each fact's text (``b``) against its stored rating
    (``a``)."""
    rows = score_sentiment(spread_for_cpu(facts).select("tweet", F.col("rating").cast("double").alias("stored")),
                           "tweet", "own", lexicon)
    return compare_scores(rows, "stored", "own")
