"""Approximate aggregates with stated error bounds, all mergeable sketches
that aggregate partially before the shuffle, so a hot group costs no more
than a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.functions.entities import EntitySet
from voxtally.functions.times import bucket_start
from voxtally.operators.codes import CodeBook
from voxtally.operators.reports import tracked_posts

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound at five
# standard deviations.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_median_rating(facts: DataFrame, entities: EntitySet,
                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``politician, n_rows, median_rating``: a rating of the candidate's
    rows whose rank is within ``n_rows / accuracy`` of the middle."""
    return tracked_posts(facts, entities).groupBy("politician").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(F.col("rating").cast("double"), 0.5, accuracy).alias("median_rating"))


def approx_distinct_texts_by_day(facts: DataFrame, entities: EntitySet,
                                 rsd: float = DISTINCT_RSD) -> DataFrame:
    """``politician, bucket, n_rows, approx_distinct_texts`` per UTC day."""
    rows = tracked_posts(facts, entities).select(
        "politician", bucket_start("timestamp", "day").alias("bucket"), "tweet")
    return rows.groupBy("politician", "bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("tweet", rsd).alias("approx_distinct_texts"))


def approx_distinct_authors(raw: DataFrame, codes: CodeBook,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """``politician, n_rows, approx_authors`` per collected-for candidate;
    unknown and NULL codes form the NULL group."""
    rows = codes.with_name(raw.select("candidate_id", "user_handle"), "candidate_id", "politician")
    return rows.groupBy("politician").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_handle", rsd).alias("approx_authors"))
