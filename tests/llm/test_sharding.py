import zlib
from collections import Counter

from pyspark.sql import functions as F

from voxtally.llm.sharding import read_shards, rendezvous_shard, shard_documents, write_shards


def shards_of(spark, n, weights):
    rows = spark.range(n).select("id", rendezvous_shard(F.col("id"), weights).alias("s"))
    return {r.id: r.s for r in rows.collect()}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    before, after = shards_of(spark, 5000, [1.0] * 10), shards_of(spark, 5000, [1.0] * 11)
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {10}
    assert 300 < len(moved) < 620
    assert set(before.values()) == set(range(10))


def test_shares_follow_the_weights(spark):
    counts = Counter(shards_of(spark, 20000, [1.0, 1.0, 2.0]).values())
    assert abs(counts[2] / 20000 - 0.5) < 0.02 and abs(counts[0] / 20000 - 0.25) < 0.02


def test_round_trip_with_odd_rows_and_clashing_names(spark, scratch):
    data = [(None, None, 1), (None, "x", 2), (7, "", 3), (7, "", 3), (8, "Straße", 4)] + [(9, "same", 5)] * 50
    df = spark.createDataFrame(data, "doc_id long, text string, slot int")
    write_shards(df, scratch + "/s", "doc_id", [1.0] * 4)
    back = read_shards(spark, scratch + "/s", df.schema).collect()
    assert Counter(tuple(r.row) for r in back) == Counter(data)
    for shard in {r.shard for r in back}:
        slots = sorted(r.slot for r in back if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in back if r.row.doc_id == 9}) == 1


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_shards(df, scratch + "/s", "doc_id", [1.0] * 4)
    assert read_shards(spark, scratch + "/s", df.schema).count() == 0


def test_documents_report(spark, scratch):
    rows = [(i, t) for i, t in enumerate(["abc", "Zürich", "", None, "abc"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = {r.doc_id: r for r in shard_documents(spark, scratch).collect()}
    assert len(got) == 5
    for i, text in rows:
        raw = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        assert got[i].grown_shard in (got[i].shard, 40)
