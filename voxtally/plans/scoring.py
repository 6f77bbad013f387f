"""Jobs over the two-scorer sentence sample (``scored_sentences``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import analysis, learning, scorers
from voxtally.plans.inputs import Inputs


def compare_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement measures of external scorers A and B."""
    return scorers.compare_scores(Inputs(spark, folder).scored_sentences, "score_a", "score_b")


def scorer_sign_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences on which scorers A and B give opposite signs."""
    return scorers.sign_disagreements(Inputs(spark, folder).scored_sentences)


def compare_own_scorer_to_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Our lexicon scorer against external scorer B."""
    t = Inputs(spark, folder)
    return scorers.own_scorer_vs_sample(t.scored_sentences, t.lexicon)


def train_sentiment_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Learn scorer A from sentence text; predict held-out sentences (ids
    divisible by 5)."""
    t = Inputs(spark, folder)
    sentences = t.scored_sentences
    held_out = (F.col("sentence_id") % 5) == 0
    return learning.train_sentiment_regressor(sentences.where(~held_out),
                                              sentences.where(held_out), t.lexicon)


def find_lexicon_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words missing from the dictionaries, with how far our score departs
    from scorer A in their sentences."""
    t = Inputs(spark, folder)
    return analysis.lexicon_gaps(t.scored_sentences, t.lexicon)
