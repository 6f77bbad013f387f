import datetime as dt

import pytest

from pyspark.sql import functions as F
from voxtally.functions.times import bucket_start, parse_post_time


def messages(spark, values):
    rows = [(None, v, "post-stream", 0, i, dt.datetime(2025, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestampType int")


def test_parse_post_time_forms(spark):
    texts = ["2016-08-30 14:41:22", "2016-08-30T14:41:22Z", "nan", "2016-02-30 00:00:00",
             "2025-09-31 10:00:00", "2025-01-01 25:61:00", "", None, "2016-08-30 14:41:22 ",
             "2016-08-30T14:41:22", "2016-08-30 14:41"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_seconds(parse_post_time(F.col("t"))))
           .collect()]
    assert got == [1472568082, 1472568082] + [None] * 9


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(1473033599,), (1473033600,), (1483228800,), (None,)], "e long")
    got = [r[0] for r in df.select(bucket_start("e", "week")).collect()]
    assert got == [dt.datetime(2016, 8, 29), dt.datetime(2016, 9, 5), dt.datetime(2016, 12, 26),
                   None]


def test_times_with_a_trailing_line_break_are_refused(spark):
    from pyspark.sql import functions as F
    from voxtally.functions.times import parse_post_time
    df = spark.createDataFrame([("2025-08-04 10:00:00\n",), ("2025-08-04T10:00:00Z\n",)], "t string")
    assert [r[0] for r in df.select(parse_post_time(F.col("t"))).collect()] == [None, None]
