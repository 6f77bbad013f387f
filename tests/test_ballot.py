import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voxtally.functions.entities import EntitySet, mention_array
from voxtally.operators import ballot
from voxtally.operators.ballot import ballot_mentions, ballot_report

SCHEMA = "politician string, entity_order int, aliases array<string>"


def compiled(posts, names):
    found = posts.select("id", F.inline(mention_array(F.col("t"), EntitySet.from_table(names))))
    return Counter(tuple(r) for r in found.select("id", "politician", "entity_order", "mentions", "first_offset").collect())


@pytest.mark.parametrize("bits", [ballot.MAX_BITS, 64], ids=["filtered", "filter full"])
def test_same_as_compiled_candidates(spark, monkeypatch, bits):
    monkeypatch.setattr(ballot, "MAX_BITS", bits)
    rng = random.Random(5)
    names = [("aa", 1, ["aa", "aba"]), ("b", 2, ["b", "é😀"]), ("none", 3, []), ("b2", 4, ["b"]), ("long", 5, ["a" * 30])]
    texts = ["".join(rng.choices("aAbBéÉ😀 ", k=rng.randint(0, 40))) for _ in range(300)] + [None, "", "a" * 95]
    posts = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    table = spark.createDataFrame(names, SCHEMA)
    got = Counter(tuple(r) for r in ballot_mentions(posts, "id", "t", table).collect())
    assert got == compiled(posts, table) and len(got) > 300


def test_more_candidates_than_can_be_compiled(spark):
    many = spark.range(300_000).select(F.concat(F.lit("name"), "id").alias("politician"), F.col("id").cast("int").alias("entity_order"),
                                       F.array(F.concat(F.lit("name"), "id", F.lit("."))).alias("aliases"))
    posts = spark.createDataFrame([(1, "NAME299999. and name7."), (2, "name7. name7. name12."), (3, "name7"), (4, None)], "id long, t string")
    got = {tuple(r) for r in ballot_report(posts, "id", "t", many).collect()}
    assert got == {("name299999", 1, 1), ("name7", 2, 1), ("name12", 1, 0)}


def test_no_candidates_or_posts(spark):
    posts = spark.createDataFrame([(1, "a")], "id long, t string")
    names = spark.createDataFrame([("a", 1, ["a"])], SCHEMA)
    assert ballot_report(posts, "id", "t", names.limit(0)).count() == 0
    assert ballot_report(posts.limit(0), "id", "t", names).count() == 0


def test_mentions_are_sorted_once_and_not_held_in_groups(spark):
    """Groups of posts would grow with a task's posts, until they are spilled."""
    names = spark.createDataFrame([("a", 1, ["a", "aa"]), ("b", 2, ["b"]), (None, 3, ["c"])], SCHEMA)
    posts = spark.createDataFrame([(1, "aaa b"), (2, "b b a"), (3, "c c b"), (4, ""), (5, None)], "id long, t string")
    report = ballot_report(posts, "id", "t", names)
    assert {tuple(r) for r in report.collect()} == {("a", 2, 1), ("b", 3, 1)}
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_post = plan[:plan.index("REPARTITION_BY_COL")]
    assert by_post.count(" Sort ") == 1 and by_post.count(" Window ") == 2
    assert "keys=[id" not in by_post and "ObjectHashAggregate" not in by_post


def test_few_other_stretches_pass_the_filter(spark):
    rng = random.Random(7)
    n, bits, length = 4000, 4096 * ballot.BITS_PER_ALIAS, 8
    aliases = spark.createDataFrame([("".join(rng.choices("abcdefghij", k=length)),) for _ in range(n)], "alias string")
    texts = spark.createDataFrame([("".join(rng.choices("klmnopqrst", k=1000)),) for _ in range(100)], "t string")
    found = texts.select(F.size(ballot._possible_aliases(F.col("t"), ballot._alias_bits(aliases, bits), bits, [length])).alias("n"))
    assert found.agg(F.sum("n")).first()[0] < 0.002 * 100 * 993
