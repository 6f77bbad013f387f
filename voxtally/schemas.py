"""Declared schemas of the data model.  No schema is ever inferred."""

from pyspark.sql import types as T

RAW_POSTS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("candidate_id", T.IntegerType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
])

PREPARED_POSTS = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("politician", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FACTS = T.StructType([
    T.StructField("tweet", T.StringType()),
    T.StructField("given_politician", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("politician", T.StringType()),
    T.StructField("is_correct_politician", T.BooleanType()),
])

FACT_COLUMNS = [f.name for f in FACTS.fields]

TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

SCORED_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("score_a", T.DoubleType()),
    T.StructField("score_b", T.DoubleType()),
])
