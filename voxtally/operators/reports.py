"""Reports over the stored fact table: mean sentiment per tracked candidate
overall, per day, per week, over the latest posts, and related counts.

Tracked rows are the fact rows whose ``politician`` is, exactly, one of the
tracked candidates.  The test is an ``IN`` list, which reaches the Parquet
scan as a pushed filter.  Ratings are FLOAT and are widened to DOUBLE
before averaging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.entities import EntitySet
from voxtally.functions.times import bucket_start, utc_date
from voxtally.operators.ranking import number_within_groups, top_n_per_group
from voxtally.schemas import FACT_COLUMNS

LATEST_N = 500


def rating_double() -> Column:
    return F.col("rating").cast("double")


def tracked_posts(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """Fact rows attributed to a tracked candidate; repeats kept."""
    return facts.where(F.col("politician").isin(entities.names))


def mean_by_politician(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``politician, average_rating`` over all tracked rows."""
    return (tracked_posts(facts, entities).groupBy("politician")
            .agg(F.avg(rating_double()).alias("average_rating")))


def mean_by_period(facts: DataFrame, entities: EntitySet, grain: str) -> DataFrame:
    """``politician, bucket, average_rating`` per UTC day or Monday week;
    a NULL timestamp forms the NULL bucket.  Ordered by politician, then
    bucket with NULL last."""
    rows = tracked_posts(facts, entities).select(
        "politician", bucket_start("timestamp", grain).alias("bucket"), "rating")
    return (rows.groupBy("politician", "bucket")
            .agg(F.avg(rating_double()).alias("average_rating"))
            .orderBy("politician", F.col("bucket").asc_nulls_last()))


def politician_series(facts: DataFrame, politician: str, grain: str = "day") -> DataFrame:
    """``bucket, average_rating`` of one candidate, as one dashboard
    statement computes it; ordered by bucket, NULL last."""
    rows = facts.where(F.col("politician") == F.lit(politician)).select(
        bucket_start("timestamp", grain).alias("bucket"), "rating")
    return (rows.groupBy("bucket").agg(F.avg(rating_double()).alias("average_rating"))
            .orderBy(F.col("bucket").asc_nulls_last()))


def series_wide(facts: DataFrame, entities: EntitySet, grain: str) -> DataFrame:
    """``bucket`` and one mean-rating column per candidate, NULL where the
    candidate has no row in the bucket.  Rows without a timestamp are left
    out.  One shuffle: a conditional mean per candidate, not a pivot."""
    rows = (tracked_posts(facts, entities).where(F.col("timestamp").isNotNull())
            .select(bucket_start("timestamp", grain).alias("bucket"), "politician", "rating"))
    means = [F.avg(F.when(F.col("politician") == F.lit(name), rating_double())).alias(name)
             for name in entities.names]
    return rows.groupBy("bucket").agg(*means).orderBy("bucket")


def recency_order() -> list[Column]:
    """Newest first (NULL time counts as newest), then text by code point,
    rating descending, label ascending; the agreement flag makes the order
    total up to identical rows."""
    return [F.col("timestamp").desc_nulls_first(), F.col("tweet").asc_nulls_first(),
            F.col("rating").desc_nulls_last(), F.col("given_politician").asc_nulls_first(),
            F.col("is_correct_politician").asc_nulls_first()]


def rank_by_recency(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """Every tracked row with ``row_num``, its place among its candidate's
    rows from newest to oldest."""
    return number_within_groups(tracked_posts(facts, entities).select(*FACT_COLUMNS),
                                "politician", recency_order())


def latest_posts(facts: DataFrame, entities: EntitySet, n: int = LATEST_N) -> DataFrame:
    """Each candidate's ``n`` newest rows (all if fewer), with ``row_num``."""
    return top_n_per_group(tracked_posts(facts, entities).select(*FACT_COLUMNS),
                           "politician", recency_order(), n)


def latest_mean(facts: DataFrame, entities: EntitySet, n: int = LATEST_N) -> DataFrame:
    """``politician, average_rating`` over each candidate's ``n`` newest rows."""
    return (latest_posts(facts, entities, n).groupBy("politician")
            .agg(F.avg(rating_double()).alias("average_rating")))


def dashboard_panels(facts: DataFrame, entities: EntitySet, n: int = LATEST_N) -> DataFrame:
    """All dashboard panels in long form: ``panel, bucket, politician,
    average_rating`` for ``latest_500``, ``overall``, ``daily`` and
    ``weekly``.

    The daily, weekly and overall means are one aggregation over grouping
    sets: one scan and one shuffle serve the three panels.  The latest-rows
    panel needs its own ranked read.
    """
    rows = tracked_posts(facts, entities).select(
        "politician", bucket_start("timestamp", "day").alias("day"),
        bucket_start("timestamp", "week").alias("week"), rating_double().alias("rating"))
    means = (rows.groupingSets([["politician", "day"], ["politician", "week"], ["politician"]],
                               "politician", "day", "week")
             .agg(F.avg("rating").alias("average_rating"), F.grouping_id().alias("_vx_set")))
    panel = (F.when(F.col("_vx_set") == 1, F.lit("daily"))
             .when(F.col("_vx_set") == 2, F.lit("weekly")).otherwise(F.lit("overall")))
    bucket = (F.when(F.col("_vx_set") == 1, F.col("day"))
              .when(F.col("_vx_set") == 2, F.col("week")))
    calendar = means.select(panel.alias("panel"), bucket.alias("bucket"), "politician",
                            "average_rating")
    latest = latest_mean(facts, entities, n).select(
        F.lit("latest_500").alias("panel"), F.lit(None).cast("timestamp").alias("bucket"),
        "politician", "average_rating")
    return latest.unionByName(calendar)


# Conventional cut-offs of a normalised lexicon score: at least +0.05 is
# positive, at most -0.05 negative, anything between neutral.
POSITIVE_FROM = 0.05
NEGATIVE_TO = -0.05


def daily_sentiment_mix(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``politician, bucket, n_rows, n_positive, n_neutral, n_negative,
    share_positive, share_negative`` per tracked candidate and UTC day."""
    rows = tracked_posts(facts, entities).select(
        "politician", bucket_start("timestamp", "day").alias("bucket"), rating_double().alias("r"))
    counts = rows.groupBy("politician", "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("r") >= POSITIVE_FROM).alias("n_positive"),
        F.count_if((F.col("r") > NEGATIVE_TO) & (F.col("r") < POSITIVE_FROM)).alias("n_neutral"),
        F.count_if(F.col("r") <= NEGATIVE_TO).alias("n_negative"))
    return counts.select("*", (F.col("n_positive") / F.col("n_rows")).alias("share_positive"),
                         (F.col("n_negative") / F.col("n_rows")).alias("share_negative"))


def daily_volume(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``politician, bucket, n_rows, n_distinct_texts`` per UTC day."""
    rows = tracked_posts(facts, entities).select(
        "politician", bucket_start("timestamp", "day").alias("bucket"), "tweet")
    return rows.groupBy("politician", "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tweet").alias("n_distinct_texts"))


def trailing_mean(facts: DataFrame, entities: EntitySet, days: int = 7) -> DataFrame:
    """``politician, day, n_rows_7d, average_rating_7d``: for each day with
    rows, the rows of that day and the ``days - 1`` before it.

    Rows are first reduced to one (count, sum) per candidate and day, so the
    window runs over a calendar-sized table, not over posts."""
    rows = tracked_posts(facts, entities).where(F.col("timestamp").isNotNull())
    daily = (rows.groupBy("politician", utc_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(rating_double()).alias("total")))
    span = (Window.partitionBy("politician").orderBy(F.unix_date("day"))
            .rangeBetween(-(days - 1), 0))
    return daily.select(
        "politician", "day",
        F.sum("n").over(span).alias("n_rows_7d"),
        (F.sum("total").over(span) / F.sum("n").over(span)).alias("average_rating_7d"))


def attribution_confusion(facts: DataFrame) -> DataFrame:
    """``given_politician, politician, n_rows`` for every pair that occurs."""
    return facts.groupBy("given_politician", "politician").agg(
        F.count(F.lit(1)).alias("n_rows"))


def label_agreement_rate(facts: DataFrame) -> DataFrame:
    """``given_politician, n_rows, n_correct, share`` from the stored flag."""
    return (facts.groupBy("given_politician")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("is_correct_politician")).alias("n_correct"))
            .withColumn("share", F.col("n_correct") / F.col("n_rows")))


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct fact row with ``n_copies``; NULL equals NULL."""
    return facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def daily_mean_deduplicated(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """``politician, bucket, n_rows, average_rating`` per UTC day over the
    distinct fact rows."""
    distinct_rows = tracked_posts(facts, entities).select(*FACT_COLUMNS).distinct()
    rows = distinct_rows.select("politician", bucket_start("timestamp", "day").alias("bucket"),
                                "rating")
    return (rows.groupBy("politician", "bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg(rating_double()).alias("average_rating")))
