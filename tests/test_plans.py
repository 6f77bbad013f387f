"""Plan shape: pushdown, no shuffle or Python in enrichment, top-k limits."""

from collections import Counter

from pyspark.sql import functions as F
from voxtally.operators.quality import recheck_attribution
from voxtally.operators.reports import latest_posts, mean_by_politician


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tracked_filter_reaches_the_scan(spark, data_dir, entities):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/scored_posts.parquet")
    plan = plan_of(mean_by_politician(facts, entities))
    assert "PushedFilters: [In(politician" in plan
    assert "ReadSchema: struct<rating:float,politician:string>" in plan


def test_latest_posts_limits_before_shuffling(spark, data_dir, entities):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/scored_posts.parquet")
    df = latest_posts(facts, entities, 500)
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert df.where(F.col("row_num") > 500).count() == 0


def test_recheck_attributes_in_a_compiled_projection(spark, entities):
    rows = [("Velde met quist", "velde"), ("Velde met quist", "quist"), ("Velde met quist", "quist"), ("WENDLER", None),
            ("nobody", None), ("nobody", "velde"), ("", None), (None, None), (None, "quist")]
    differing = recheck_attribution(spark.createDataFrame(rows, "tweet string, politician string").repartition(8), entities)
    searches = [line for line in plan_of(differing).splitlines() if "translate(" in line]
    assert searches and all(line.lstrip(" +-:").startswith("Project") for line in searches)
    assert Counter(map(tuple, differing.collect())) == {
        ("Velde met quist", "quist", "velde"): 2, ("WENDLER", None, "wendler"): 1, ("nobody", "velde", None): 1,
        (None, "quist", None): 1}
