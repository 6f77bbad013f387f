"""Report jobs over the stored fact table (``scored_posts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators import analysis, quality, reports, scorers, sketches, words
from voxtally.plans.inputs import Inputs
from voxtally.session import scratch_path


def tracked_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows attributed to a tracked candidate."""
    t = Inputs(spark, folder)
    return reports.tracked_posts(t.scored_posts, t.entities)


def mean_rating_by_politician(spark: SparkSession, folder: str) -> DataFrame:
    """All-time mean rating per tracked candidate."""
    t = Inputs(spark, folder)
    return reports.mean_by_politician(t.scored_posts, t.entities)


def daily_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per tracked candidate and UTC day."""
    t = Inputs(spark, folder)
    return reports.mean_by_period(t.scored_posts, t.entities, "day")


def weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per tracked candidate and UTC week starting Monday."""
    t = Inputs(spark, folder)
    return reports.mean_by_period(t.scored_posts, t.entities, "week")


def daily_series_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Daily candidate series side by side, one column per candidate."""
    t = Inputs(spark, folder)
    return reports.series_wide(t.scored_posts, t.entities, "day")


def weekly_series_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly candidate series side by side, one column per candidate."""
    t = Inputs(spark, folder)
    return reports.series_wide(t.scored_posts, t.entities, "week")


def politician_daily_series(spark: SparkSession, folder: str,
                            politician: str = "kettle") -> DataFrame:
    """Daily mean rating series of one named candidate."""
    return reports.politician_series(Inputs(spark, folder).scored_posts, politician, "day")


def rank_posts_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracked row numbered from newest to oldest per candidate."""
    t = Inputs(spark, folder)
    return reports.rank_by_recency(t.scored_posts, t.entities)


def latest_500_posts(spark: SparkSession, folder: str, n: int = reports.LATEST_N) -> DataFrame:
    """Each tracked candidate's newest ``n`` rows."""
    t = Inputs(spark, folder)
    return reports.latest_posts(t.scored_posts, t.entities, n)


def latest_500_mean_rating(spark: SparkSession, folder: str,
                           n: int = reports.LATEST_N) -> DataFrame:
    """Mean rating of each tracked candidate's newest ``n`` rows."""
    t = Inputs(spark, folder)
    return reports.latest_mean(t.scored_posts, t.entities, n)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel, recomputed over the whole fact table."""
    t = Inputs(spark, folder)
    return reports.dashboard_panels(t.scored_posts, t.entities)


def daily_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, neutral and negative posts per tracked candidate and day."""
    t = Inputs(spark, folder)
    return reports.daily_sentiment_mix(t.scored_posts, t.entities)


def daily_post_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct texts per tracked candidate and UTC day."""
    t = Inputs(spark, folder)
    return reports.daily_volume(t.scored_posts, t.entities)


def trailing_7day_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day moving mean rating per tracked candidate and day."""
    t = Inputs(spark, folder)
    return reports.trailing_mean(t.scored_posts, t.entities, 7)


def attribution_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Collected-for label against detected candidate, counted."""
    return reports.attribution_confusion(Inputs(spark, folder).scored_posts)


def label_agreement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows per given label whose stored flag is true."""
    return reports.label_agreement_rate(Inputs(spark, folder).scored_posts)


def deduplicate_scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fact rows with their number of copies."""
    return reports.deduplicate_facts(Inputs(spark, folder).scored_posts)


def daily_mean_rating_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean rating per tracked candidate over distinct fact rows."""
    t = Inputs(spark, folder)
    return reports.daily_mean_deduplicated(t.scored_posts, t.entities)


def top_words_by_politician(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Each tracked candidate's ``k`` most frequent tokens."""
    t = Inputs(spark, folder)
    return words.top_tokens_by_politician(t.scored_posts, t.entities, k)


def approx_median_rating_by_politician(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per tracked candidate."""
    t = Inputs(spark, folder)
    return sketches.approx_median_rating(t.scored_posts, t.entities)


def approx_distinct_texts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct texts per tracked candidate and UTC day."""
    t = Inputs(spark, folder)
    return sketches.approx_distinct_texts_by_day(t.scored_posts, t.entities)


def compare_own_scorer_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings against a fresh lexicon score of the same texts."""
    t = Inputs(spark, folder)
    return scorers.own_scorer_vs_facts(t.scored_posts, t.lexicon)


def recheck_fact_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose stored candidate differs from a fresh attribution."""
    t = Inputs(spark, folder)
    return quality.recheck_attribution(t.scored_posts, t.entities)


def validate_scored_posts(spark: SparkSession, folder: str,
                          output: str | None = None) -> DataFrame:
    """Fact rows breaking a rule, written to their own Parquet table
    (``output``, or a fresh folder under the shared checkpoint folder) and
    read back."""
    t = Inputs(spark, folder)
    target = output or scratch_path(spark, "invalid_facts")
    quality.validate_facts(t.scored_posts, t.entities).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def sentiment_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """The day on which each tracked candidate's rating changed its level most."""
    t = Inputs(spark, folder)
    return analysis.turning_points(t.scored_posts, t.entities)


def sentiment_driver_words(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon words that go with higher or lower ratings of each candidate."""
    t = Inputs(spark, folder)
    return analysis.driver_words(t.scored_posts, t.entities, t.lexicon, t.table("sentiment_lexicon"))
