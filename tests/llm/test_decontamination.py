import random

from tests.llm.brute import plain_shingles
from voxtally.llm.decontamination import find_leaks, without_leaks


def made_up_case():
    """Invented items and documents; some documents hold an item, whole or changed."""
    rng = random.Random(5)
    vocabulary = [f"v{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 5, 8, 14, 40, 59])))) for i in range(40)]
    items += [(40, None), (41, ""), (42, items[3][1])]
    docs = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.choice([2, 50, 3000]))
        item = (items[rng.randrange(40)][1]).split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            item[rng.randrange(len(item))] = "changed"
        if i % 2:
            words[len(words) // 2:len(words) // 2] = item
        docs.append((i, " ".join(words).upper()))
    return docs + [(150, None), (151, ""), (None, items[3][1]), (152, items[0][1]), (152, items[0][1])], items


def test_leaks_equal_a_plain_search(spark):
    docs, items = made_up_case()
    want = []
    for d, text in docs:
        words = (text or "").encode().lower().split()
        for i, item in items:
            need = plain_shingles(item)
            n = min(5, len((item or "").split()))
            have = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}
            if need and 100 * len(need & have) >= 80 * len(need):
                want.append((d, i, len(need & have), len(need)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: tuple(-1 if v is None else v for v in r)
    got = find_leaks(frame, bench, block_bytes=3000)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert len(want) > 30
    bad = [d for d, *_ in want]
    kept = without_leaks(frame, bench, block_bytes=3000)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in bad)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert without_leaks(docs, none).count() == 1
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
