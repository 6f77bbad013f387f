"""Preparation of the raw post export: cleaning, code mapping, time parsing,
ordering, profiling, de-duplication and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.text import strip_commas, strip_separators
from voxtally.functions.times import epoch_seconds, format_time, parse_post_time
from voxtally.operators.codes import CodeBook
from voxtally.operators.ranking import top_n_per_group


def has_text(column: str = "tweet_text"):
    c = F.col(column)
    return c.isNotNull() & (c != "")


def drop_null_text(raw: DataFrame, column: str = "tweet_text") -> DataFrame:
    """Drop rows whose text is NULL or empty; every other row and column
    stays as it is.  Words such as ``NA`` or ``null`` are text."""
    return raw.where(has_text(column))


def map_candidate_codes(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """``tweet_id, candidate_id, politician``: the name of each code, NULL
    for an unknown or NULL code; no row is lost or added."""
    return codes.with_name(raw.select("tweet_id", "candidate_id"), "candidate_id", "politician")


def prepared_columns(raw: DataFrame, codes: CodeBook, keep: tuple[str, ...] = ()) -> DataFrame:
    """The unordered prepared rows: ``date, text, politician`` (plus ``keep``)."""
    named = codes.with_name(drop_null_text(raw), "candidate_id", "_vx_name")
    return named.select(
        *keep,
        parse_post_time("created_at").alias("date"),
        strip_commas("tweet_text").alias("text"),
        F.col("_vx_name").alias("politician"),
    )


def sort_by_time(df: DataFrame, column: str = "date") -> DataFrame:
    """Global ascending order on time, missing times last; equal times in
    no particular order.

    Planned as a range-partitioned sort.  A per-row sequence number breaks
    ties, so the range boundaries can also cut through a time shared by
    very many rows (missing times, or one row copied very often) instead of
    sending all of them to one task."""
    return (df.withColumn("_vx_seq", F.monotonically_increasing_id())
            .orderBy(F.col(column).asc_nulls_last(), F.col("_vx_seq"))
            .drop("_vx_seq"))


def prepare_posts(raw: DataFrame, codes: CodeBook, ordered: bool = True) -> DataFrame:
    """The cleaning job: drop rows without text, parse the post time, delete
    commas from the text, name the candidate code, order by time.

    Nothing is de-duplicated: repeated rows and ids are all kept.
    """
    prepared = prepared_columns(raw, codes)
    return sort_by_time(prepared) if ordered else prepared


def profile_prepared(prepared: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and the first and last non-NULL ``date``."""
    return prepared.agg(*profile_columns())


def profile_columns() -> list[Column]:
    """The aggregates of ``profile_prepared``, also usable while writing."""
    return [F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")]


def clean_post_text(raw: DataFrame) -> DataFrame:
    """``tweet_id, text_no_commas, wire_text`` for rows with text."""
    return raw.where(F.col("tweet_text").isNotNull()).select(
        "tweet_id",
        strip_commas("tweet_text").alias("text_no_commas"),
        strip_separators("tweet_text").alias("wire_text"),
    )


def parse_post_times(raw: DataFrame) -> DataFrame:
    """``tweet_id, created_at, date, epoch_seconds, date_text`` per row."""
    parsed = raw.select("tweet_id", "created_at",
                        parse_post_time("created_at").alias("date"))
    return parsed.select("*", epoch_seconds("date").alias("epoch_seconds"),
                         format_time("date").alias("date_text"))


def top_authors(raw: DataFrame, codes: CodeBook, k: int = 10) -> DataFrame:
    """``politician, rank, user_handle, n_posts``: the ``k`` authors with
    the most raw rows per collected-for candidate (unknown codes form the
    NULL group); ties by handle.  Counts are partial before the shuffle, so
    a very active author is one row per task, not one task."""
    counts = (codes.with_name(raw.select("candidate_id", "user_handle"), "candidate_id", "politician")
              .groupBy("politician", "user_handle").agg(F.count(F.lit(1)).alias("n_posts")))
    ranked = top_n_per_group(counts, "politician",
                             [F.col("n_posts").desc(), F.col("user_handle").asc_nulls_last()],
                             k, out="rank")
    return ranked.select("politician", "rank", "user_handle", "n_posts")


RAW_TIEBREAK = ("created_at", "user_handle", "candidate_id", "tweet_text", "lang")


def deduplicate_raw_posts(raw: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: the copy with the highest ``retweet_count``
    (NULL lowest), then the least ``created_at, user_handle, candidate_id,
    tweet_text, lang`` (each ascending, NULL last).

    A single ``min`` over an ordering struct per id: the aggregate is
    partial, so copies collapse map-side before the shuffle.  The row is
    rebuilt from the struct, so every column is shuffled once.
    """
    retweets = F.col("retweet_count")
    parts = [retweets.isNull().alias("no_retweets"), (-retweets.cast("long")).alias("fewer_retweets")]
    for name in RAW_TIEBREAK:
        parts += [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]
    parts += [c for c in raw.columns if c not in ("tweet_id", "retweet_count", *RAW_TIEBREAK)]
    best = raw.groupBy("tweet_id").agg(F.min(F.struct(*parts)).alias("pick"))
    kind = raw.schema["retweet_count"].dataType
    return best.select(*[
        F.col(c) if c == "tweet_id" else
        (-F.col("pick.fewer_retweets")).cast(kind).alias(c) if c == "retweet_count" else
        F.col(f"pick.{c}") for c in raw.columns])


def validate_raw_posts(raw: DataFrame, codes: CodeBook) -> DataFrame:
    """``tweet_id, reason``: one row per raw row and problem among
    ``missing_text``, ``bad_time``, ``unknown_code`` and ``repeated_id``.

    Texts and times are judged where they are read; only ids and reasons
    are shuffled.  Repeated ids are found with a partial count per id and
    joined back; adaptive execution splits a hot id instead of sending it to
    one task.
    """
    repeated = (raw.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("tweet_id", F.lit("repeated_id").alias("_repeated")))
    judged = codes.with_name(raw, "candidate_id", "_vx_name").select(
        "tweet_id",
        F.when(~has_text(), F.lit("missing_text")).alias("_text"),
        F.when(parse_post_time("created_at").isNull(), F.lit("bad_time")).alias("_time"),
        F.when(F.col("_vx_name").isNull(), F.lit("unknown_code")).alias("_code"))
    return judged.join(repeated, "tweet_id", "left").select(
        "tweet_id", F.explode(F.array_compact(F.array("_text", "_time", "_code", "_repeated"))).alias("reason"))
