"""Analyses behind the reports: when ratings changed their level, which words
go with them, what the lexicon lacks, how late posts arrive, and how authors
write about each candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.bounded import broadcast_if_small
from voxtally.functions.entities import EntitySet, dominant_entity_of
from voxtally.functions.sentiment import Lexicon, dictionary_tokens, score_sentiment
from voxtally.functions.times import parse_post_time, utc_date
from voxtally.operators.enrich import decode_messages
from voxtally.operators.parallel import spread_for_cpu
from voxtally.operators.prepare import deduplicate_raw_posts
from voxtally.operators.reports import rating_double, tracked_posts
from voxtally.schemas import FACT_COLUMNS

#: Decimals to which two splits explain the same share of the variation.
SHARE_DIGITS = 12
MAX_LEXICON_BROADCAST = 200_000


def turning_points(facts: DataFrame, entities: EntitySet) -> DataFrame:
    """The day on which each tracked candidate's rating changed its level most:
    ``politician, turning_day, n_before, n_after, average_before,
    average_after, explained_share``.

    Of all splits of a candidate's rows into earlier days and the others, it
    is the one that explains most of the ratings' variation, the earliest if
    tied.  Rows that are equal in all columns count once, and rows without a
    time not at all.  A candidate whose rows lie on one day or are rated alike
    has no such day.

    Rows are summed per day first; the splits are compared by running sums
    over a candidate's days.
    """
    rows = tracked_posts(facts, entities).where(F.col("timestamp").isNotNull()).select(*FACT_COLUMNS).distinct()
    x = rating_double()
    days = rows.groupBy("politician", utc_date("timestamp").alias("turning_day")).agg(
        F.count(x).alias("n"), F.sum(x).alias("s"), F.avg(x).alias("m"), F.var_pop(x).alias("v"),
        F.min(x).alias("low"), F.max(x).alias("high"))
    whole = Window.partitionBy("politician")
    earlier = whole.orderBy("turning_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.sum("n").over(earlier).alias("n_before"), F.sum("s").over(earlier).alias("s_before"),
                       F.sum("n").over(whole).alias("n_all"), F.sum("s").over(whole).alias("s_all"),
                       (F.min("low").over(whole) < F.max("high").over(whole)).alias("varied"))
    # All deviations: those within the days, and those of the days' means.
    mean = F.col("s_all") / F.col("n_all")
    days = days.withColumn("deviations", F.sum(F.col("n") * (F.col("v") + (F.col("m") - mean) ** 2)).over(whole))
    splits = days.where(F.col("varied") & (F.col("n_before") > 0)).select(
        "politician", "turning_day", "n_before", (F.col("n_all") - F.col("n_before")).alias("n_after"),
        (F.col("s_before") / F.col("n_before")).alias("average_before"),
        ((F.col("s_all") - F.col("s_before")) / (F.col("n_all") - F.col("n_before"))).alias("average_after"),
        "n_all", "deviations")
    between = F.col("n_before") * F.col("n_after") * (F.col("average_after") - F.col("average_before")) ** 2
    splits = splits.withColumn("explained_share", F.least(between / F.col("n_all") / F.col("deviations"), F.lit(1.0)))
    best = whole.orderBy(F.round("explained_share", SHARE_DIGITS).desc(), "turning_day")
    return splits.withColumn("k", F.row_number().over(best)).where("k = 1").drop("k", "n_all", "deviations")


def driver_words(facts: DataFrame, entities: EntitySet, lexicon: Lexicon, words: DataFrame) -> DataFrame:
    """The lexicon words in each tracked candidate's posts, with the mean
    rating of the posts that hold the word and of the candidate's others:
    ``politician, token, valence, n_posts, average_with, average_without``.

    ``words`` is the lexicon's table (``token, valence``).  Facts that are equal
    in all columns count once.  A post's distinct words and one mark for the
    post itself are summed together, so the means of the other posts follow
    from the candidate's totals without reading the facts again.
    """
    rows = tracked_posts(facts, entities).select(*FACT_COLUMNS).distinct()
    tokens = dictionary_tokens(rows.select("politician", "rating", "tweet"), "tweet", "found", lexicon)
    known = F.filter("found", lambda t: t["entry"].isNotNull())
    marked = F.array_append(F.array_distinct(F.transform(known, lambda t: t["token"])), F.lit(None).cast("string"))
    sums = (tokens.select("politician", rating_double().alias("rating"), F.explode(marked).alias("token"))
            .groupBy("politician", "token").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("rating").alias("s")))

    def total(c: str):
        return F.max(F.when(F.col("token").isNull(), F.col(c))).over(Window.partitionBy("politician"))

    sums = sums.select("*", total("n_posts").alias("n_all"), total("s").alias("s_all"))
    valences = words.select(F.lower("token").alias("token"), "valence")
    return (sums.join(broadcast_if_small(valences, MAX_LEXICON_BROADCAST), "token")
            .select("politician", "token", "valence", "n_posts", (F.col("s") / F.col("n_posts")).alias("average_with"),
                    F.try_divide(F.col("s_all") - F.col("s"), F.col("n_all") - F.col("n_posts")).alias("average_without")))


def lexicon_gaps(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Words that no dictionary holds, with how far our score departs from
    external scorer A in their sentences: ``token, n_sentences, average_gap,
    gap_error`` (its standard error; NULL for one sentence).

    A word whose sentences A rates higher seems to lack a positive valence.
    """
    rated = sentences.where(F.col("score_a").isNotNull()).select("sentence", "score_a")
    scored = score_sentiment(spread_for_cpu(rated), "sentence", "own", lexicon)
    tokens = dictionary_tokens(scored, "sentence", "found", lexicon)
    unknown = F.array_distinct(F.transform(F.filter("found", lambda t: t["entry"].isNull()), lambda t: t["token"]))
    return (tokens.select((F.col("score_a") - F.col("own")).alias("gap"), F.explode(unknown).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_sentences"), F.avg("gap").alias("average_gap"),
                                  (F.stddev_samp("gap") / F.sqrt(F.count(F.lit(1)))).alias("gap_error")))


def arrival_lateness(messages: DataFrame) -> DataFrame:
    """How many days after their own day posts reach the topic: ``day,
    days_late, n_posts, arrived_share``, the share of the day's posts that
    had arrived by then.

    Messages that cannot be decoded or have no valid time are left out.  A
    redelivered post counts once, when it first arrived.
    """
    posts = decode_messages(messages, keep=("key", "value", "timestamp"))
    posted = F.to_date(parse_post_time("timestamp_str", accept_iso_z=False))
    posts = (posts.select("key", "value", "timestamp", posted.alias("day")).where(F.col("day").isNotNull())
             .groupBy("key", "value", "day").agg(F.min("timestamp").alias("arrived")))
    counts = posts.groupBy("day", F.date_diff(F.to_date("arrived"), "day").alias("days_late")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    day = Window.partitionBy("day")
    return counts.withColumn("arrived_share", F.sum("n_posts").over(day.orderBy("days_late"))
                             / F.sum("n_posts").over(day))


def author_stances(raw: DataFrame, entities: EntitySet, lexicon: Lexicon) -> DataFrame:
    """How each author writes about each tracked candidate: ``user_handle,
    politician, n_posts, average_rating, n_positive, n_negative, first_post,
    last_post``.  Each post id counts once; unreadable times are skipped.
    """
    posts = deduplicate_raw_posts(raw).select("user_handle", "created_at", "tweet_text",
                                              dominant_entity_of("tweet_text", entities).alias("named"))
    # The filter stays above this one-row generator.  Pushed below it, the filter
    # would lower and search the text anew for each alias.
    posts = (posts.select("user_handle", "created_at", "tweet_text", F.explode(F.array("named")).alias("politician"))
             .where(F.col("politician").isNotNull()))
    rated = score_sentiment(posts, "tweet_text", "rating", lexicon)
    posted = parse_post_time("created_at")
    return rated.groupBy("user_handle", "politician").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("rating").alias("average_rating"),
        F.count_if(F.col("rating") > 0).alias("n_positive"), F.count_if(F.col("rating") < 0).alias("n_negative"),
        F.min(posted).alias("first_post"), F.max(posted).alias("last_post"))
