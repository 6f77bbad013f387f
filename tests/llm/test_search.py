import math
import random
from collections import Counter

import pytest

from voxtally.llm import search
from voxtally.llm.search import search_documents, top_k


def plain_search(docs, queries, k):
    bags = [(i, Counter((t or "").encode().lower().split())) for i, t in docs]
    n, mean = len(bags), sum(sum(b.values()) for _, b in bags) / len(bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for q, text in queries:
        scored = []
        for i, bag in bags:
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            s = round(sum(math.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + norm)
                          for w in set((text or "").encode().lower().split()) if bag[w]), 6)
            if s > 0:
                scored.append((-s, i is None, i or 0, i))
        out += [(q, r + 1, i, -s) for r, (s, _, _, i) in enumerate(sorted(scored)[:k])]
    return out


def close(got, want):
    key = lambda r: (r[0], r[1])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 1e-5 for a, b in zip(got, want))


@pytest.mark.parametrize("shard, block", [(3_000_000, 2_000_000), (600, 40)])
def test_results_equal_a_plain_search(spark, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD_WORDS", shard)
    monkeypatch.setattr(search, "QUERY_WORDS", block)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(6000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 60, 300])))) for i in range(250)]
    docs += [(250, None), (251, ""), (252, docs[7][1]), (253, docs[7][1].upper()), (7, docs[7][1])]
    queries = [(i, docs[i][1]) for i in (0, 7, 30, 31, 32)] + [(900, "unseen"), (901, None), (902, "")]
    got = top_k(spark.createDataFrame(docs, "doc_id long, text string"),
                spark.createDataFrame(queries, "query_id long, text string"), k=7)
    close([tuple(r) for r in got.collect()], plain_search(docs, queries, 7))


def test_given_documents(spark, data_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()]
    queries = [(i, t) for i, t in docs if i is not None and i % 100 == 0]
    if len({i for i, _ in queries}) == len(queries):
        close([tuple(r) for r in search_documents(spark, f"{data_dir}/odd").collect()], plain_search(docs, queries, 10))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert top_k(docs, queries.limit(0)).count() == 0
    assert top_k(docs.limit(0), queries).count() == 0


def test_tasks_hand_on_few_hits(spark, monkeypatch):
    """However many tasks search the documents, few hits per query leave them."""
    monkeypatch.setattr(search, "SHARD_WORDS", 200)
    kept, stored = {}, search.stored
    monkeypatch.setattr(search, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices([f"w{w}" for w in range(60)], k=20))) for i in range(4000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(64)
    found = top_k(table, table.where("doc_id < 5").withColumnRenamed("doc_id", "query_id"), k=5)
    close([tuple(r) for r in found.collect()], plain_search(docs, docs[:5], 5))
    # 64 tasks with the best 5 each would hand on 1600.
    assert kept["first-hits"].count() + kept["hits"].count() < 5 * 5 * (spark.sparkContext.defaultParallelism + 3 * search.FIRST_PART)
