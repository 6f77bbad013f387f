"""Jobs over the raw post export (``raw_posts``)."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.sentiment import score_sentiment
from voxtally.operators import analysis, enrich, learning, prepare, scorers, sketches
from voxtally.operators.parallel import spread_for_cpu
from voxtally.plans.inputs import Inputs
from voxtally.session import scratch_path
from voxtally.sources.files import read_prepared_csv, read_raw_csv, write_prepared_csv

log = logging.getLogger(__name__)


def drop_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that have text, unchanged."""
    return prepare.drop_null_text(Inputs(spark, folder).raw_posts)


def map_candidate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's candidate code with the candidate's name."""
    t = Inputs(spark, folder)
    return prepare.map_candidate_codes(t.raw_posts, t.codes)


def clean_post_text(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without commas, and without commas, CR and LF."""
    return prepare.clean_post_text(Inputs(spark, folder).raw_posts)


def parse_post_times(spark: SparkSession, folder: str) -> DataFrame:
    """Post times parsed to timestamps, epoch seconds and canonical text."""
    return prepare.parse_post_times(Inputs(spark, folder).raw_posts)


def deduplicate_raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id, the most recently scraped copy."""
    return prepare.deduplicate_raw_posts(Inputs(spark, folder).raw_posts)


def top_authors_by_candidate(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most active authors per collected-for candidate."""
    t = Inputs(spark, folder)
    return prepare.top_authors(t.raw_posts, t.codes, k)


def profile_prepared_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and first and last post time of the prepared posts."""
    t = Inputs(spark, folder)
    return prepare.profile_prepared(prepare.prepare_posts(t.raw_posts, t.codes, ordered=False))


def validate_raw_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Raw rows with problems, one row per problem, written to their own
    Parquet table and read back."""
    t = Inputs(spark, folder)
    target = output or scratch_path(spark, "raw_problems")
    prepare.validate_raw_posts(t.raw_posts, t.codes).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def prepare_raw_posts(spark: SparkSession, folder: str, output: str | None = None,
                      export: str | Sequence[str] | None = None) -> DataFrame:
    """Clean the raw export, write it as a headerless CSV data set in date
    order (overwriting ``output``), log its profile, and return the rows
    read back from the file in date order.  ``export`` names headed CSV files
    to prepare instead of the ``raw_posts`` table."""
    t = Inputs(spark, folder)
    target = output or scratch_path(spark, "prepared_csv")
    raw = read_raw_csv(spark, export) if export else t.raw_posts
    profile = Observation()
    prepared = prepare.prepare_posts(raw, t.codes).observe(profile, *prepare.profile_columns())
    write_prepared_csv(prepared, target)
    log.info("prepared %(n_rows)s posts from %(first_date)s to %(last_date)s", profile.get)
    return prepare.sort_by_time(read_prepared_csv(spark, target))


def store_prepared_posts_by_day(spark: SparkSession, folder: str,
                                output: str | None = None) -> DataFrame:
    """Store the prepared posts as Parquet partitioned by UTC day (rows
    without a date in their own partition) and read the table back.  A
    re-run replaces only the days it writes."""
    t = Inputs(spark, folder)
    target = output or scratch_path(spark, "prepared_by_day")
    rows = prepare.prepare_posts(t.raw_posts, t.codes, ordered=False)
    rows = rows.withColumn("day", F.to_date("date"))
    # Range-partition on (day, time, row sequence): each task writes a few
    # consecutive days, and a day with very many posts, or very many posts
    # without a date or at one instant, is cut across several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.withColumn("_vx_seq", F.monotonically_increasing_id())
     .repartitionByRange(n, F.col("day").asc_nulls_last(), F.col("date").asc_nulls_last(),
                         F.col("_vx_seq"))
     .drop("_vx_seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    stored = spark.read.parquet(target)
    return stored.select("date", "text", "politician", F.col("day").cast("date").alias("day"))


def detect_dominant_politician(spark: SparkSession, folder: str) -> DataFrame:
    """The most-mentioned tracked candidate of every raw post."""
    t = Inputs(spark, folder)
    return enrich.detect_politicians(t.raw_posts, t.entities)


def politician_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Alias occurrences and first offset per raw post and candidate."""
    t = Inputs(spark, folder)
    return enrich.politician_mentions(t.raw_posts, t.entities)


def politician_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posts mentioning each pair of tracked candidates together."""
    t = Inputs(spark, folder)
    return enrich.co_mentions(t.raw_posts, t.entities)


def label_agreement_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Collected-for candidate against detected candidate per raw post."""
    t = Inputs(spark, folder)
    return enrich.label_agreement_flags(t.raw_posts, t.codes, t.entities)


def score_post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """The sentiment rating of every raw post."""
    t = Inputs(spark, folder)
    rows = spread_for_cpu(t.raw_posts.select("tweet_id", "tweet_text"))
    return score_sentiment(rows, "tweet_text", "rating", t.lexicon).select("tweet_id", "rating")


def compare_scorer_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Full rule-based scores against plain lexicon sums over raw posts."""
    t = Inputs(spark, folder)
    return scorers.scorer_variants(t.raw_posts, t.lexicon)


def approx_distinct_authors_by_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct authors per collected-for candidate."""
    t = Inputs(spark, folder)
    return sketches.approx_distinct_authors(t.raw_posts, t.codes)


def backfill_facts_from_raw(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Build the facts of the whole raw export in one batch run, append them
    to a Parquet fact table and return what was appended."""
    t = Inputs(spark, folder)
    target = output or scratch_path(spark, "backfilled_facts")
    enrich.backfill_facts(t.raw_posts, t.codes, t.entities, t.lexicon) \
        .write.mode("append").parquet(target)
    return spark.read.parquet(target)


def train_candidate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the collected-for candidate from post text; predict held-out
    posts (ids divisible by 5)."""
    t = Inputs(spark, folder)
    raw = t.codes.with_name(t.raw_posts, "candidate_id", "label")
    has_text = prepare.has_text()
    held_out = (F.col("tweet_id") % 5) == 0
    train = raw.where(has_text & F.col("label").isNotNull() & ~held_out)
    test = raw.where(has_text & held_out)
    return learning.train_text_classifier(train, test, "tweet_text", "label", "tweet_id",
                                          "predicted_politician")


def author_stance_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """How often, how kindly and over what time each author writes about each
    tracked candidate."""
    t = Inputs(spark, folder)
    return analysis.author_stances(t.raw_posts, t.entities, t.lexicon)


def load_raw_csv_export(spark: SparkSession, export: str | Sequence[str], output: str | None = None) -> DataFrame:
    """Load headed CSV files into a typed Parquet table, from which the other
    jobs can start, and read it back."""
    target = output or scratch_path(spark, "raw_posts")
    read_raw_csv(spark, export).write.parquet(target)
    return spark.read.parquet(target)
