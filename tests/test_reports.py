import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from voxtally.operators.ranking import number_within_groups, top_n_per_group
from voxtally.operators.reports import (
    dashboard_panels,
    latest_mean,
    mean_by_period,
    rank_by_recency,
    series_wide,
    trailing_mean,
)
from voxtally.schemas import FACTS


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def test_latest_n_counts_null_time_as_newest(spark, entities):
    rows = [("a", "x", 10, 0.1, "velde", False), ("b", "x", 20, 0.3, "velde", False),
            ("c", "x", 20, 0.5, "velde", False), ("d", "x", None, 0.9, "velde", False)]
    (row,) = latest_mean(facts(spark, rows), entities, n=2).collect()
    # The NULL time ranks first; the tie at 20 goes to the smaller text "b".
    assert abs(row["average_rating"] - (0.9 + 0.3) / 2) < 1e-6


def test_wide_series_leaves_gaps_null(spark, entities):
    rows = [("a", "x", 86400, 0.5, "velde", False), ("b", "x", 2 * 86400, 0.25, "quist", False),
            ("c", "x", None, 0.75, "quist", False), ("d", "x", 86400, 0.5, "nobody", False)]
    got = series_wide(facts(spark, rows), entities, "day").collect()
    assert [(r["velde"], r["quist"], r["hartwig"]) for r in got] == [(0.5, None, None),
                                                                    (None, 0.25, None)]


def test_null_bucket_sorts_last(spark, entities):
    rows = [("a", "x", None, 0.5, "velde", False), ("b", "x", 86400, 0.25, "velde", False)]
    got = mean_by_period(facts(spark, rows), entities, "day").collect()
    assert [r["bucket"] is None for r in got] == [False, True]


def test_trailing_window_counts_empty_days(spark, entities):
    day = 86400
    rows = [("a", "x", 0, 1.0, "velde", False), ("b", "x", 6 * day, 0.0, "velde", False),
            ("c", "x", 7 * day, 0.5, "velde", False)]
    got = {r["day"].day: (r["n_rows_7d"], r["average_rating_7d"])
           for r in trailing_mean(facts(spark, rows), entities).collect()}
    assert got == {1: (1, 1.0), 7: (2, 0.5), 8: (2, 0.25)}


def skewed(spark, n=3000, seed=7):
    # Made-up posts; one candidate holds most rows, with many tied times.
    rng = random.Random(seed)
    names = ["velde"] * 8 + ["hartwig", "quist"]
    rows = [(f"t{rng.randrange(50)}", rng.choice(["x", "y"]), rng.choice([None, *range(40)]),
             float(rng.randrange(-4, 5)) / 4, rng.choice(names), rng.random() < 0.5)
            for _ in range(n)]
    return facts(spark, rows).repartition(9)


def test_distributed_numbering_matches_window(spark, entities):
    df = skewed(spark)
    got = rank_by_recency(df, entities)
    order = [F.col("timestamp").desc_nulls_first(), "tweet", F.col("rating").desc(),
             "given_politician", "is_correct_politician"]
    want = df.withColumn("row_num", F.row_number().over(
        Window.partitionBy("politician").orderBy(*order)))
    assert multiset(got) == multiset(want)


def test_two_level_top_n_matches_brute_force(spark):
    df = skewed(spark).withColumn("k", F.lit(1))
    order = [F.col("timestamp").desc_nulls_first(), F.col("tweet"), F.col("rating").desc(),
             F.col("given_politician"), F.col("is_correct_politician")]
    got = top_n_per_group(df, "politician", order, 37, spread=3)
    want = df.withColumn("row_num", F.row_number().over(
        Window.partitionBy("politician").orderBy(*order))).where("row_num <= 37")
    assert multiset(got) == multiset(want)


def test_plain_numbering_of_a_single_group(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("g", F.lit("only"))
    got = number_within_groups(df, "g", [F.col("id").desc()])
    assert {(r["id"], r["row_num"]) for r in got.collect()} == {(i, 1000 - i) for i in range(1000)}


def test_dashboard_panels_agree_with_direct_reports(spark, entities):
    df = skewed(spark)
    panels = dashboard_panels(df, entities, n=20).collect()
    daily = {(r["politician"], r["bucket"]): r["average_rating"]
             for r in mean_by_period(df, entities, "day").collect()}
    got = {(r["politician"], r["bucket"]): r["average_rating"] for r in panels
           if r["panel"] == "daily"}
    assert got.keys() == daily.keys()
    assert all(abs(got[k] - daily[k]) < 1e-9 for k in got)
    latest = {r["politician"]: r["average_rating"] for r in latest_mean(df, entities, 20).collect()}
    got_latest = {r["politician"]: r["average_rating"] for r in panels if r["panel"] == "latest_500"}
    assert got_latest == latest
