import random

import numpy as np

from tests.llm.brute import plain_components, plain_shingles
from voxtally.llm import ngram_join
from voxtally.llm.components import connected_components
from voxtally.llm.ngram_join import near_duplicate_groups, ngram_components, one_per_group
from voxtally.llm.shingles import shingle_set
from voxtally.llm.signature_tree import similar_groups
from voxtally.llm.storage import stored


def made_up_rows(seed=1):
    """Invented texts: families of copies with a few changed words, and odd ones."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(300)]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 30, 90, 400]))
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(words)))
    odd = [None, "", "  \n", "one", "ONE", "one two", "É é", "é É", "long " * 20000]
    return rows + [(len(rows) + i, t) for i, t in enumerate(odd)]


def test_shingle_counts():
    for _, text in made_up_rows():
        assert len(shingle_set(text)) == len(plain_shingles(text))


def test_tree_finds_the_links_of_a_plain_search():
    rng = np.random.default_rng(3)
    universe = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    base = universe[:100]
    sets = []
    for _ in range(300):
        keep = rng.random(100) > rng.choice([0.05, 0.12])
        sets.append(np.unique(np.concatenate([base[keep], rng.choice(universe, rng.integers(0, 12))])))
    got = similar_groups(sets)
    want = list(range(300))
    plain = [set(s.tolist()) for s in sets]
    for i in range(300):
        for j in range(i):
            if 100 * len(plain[i] & plain[j]) >= 80 * len(plain[i] | plain[j]):
                a, b = want[i], want[j]
                want = [min(a, b) if w in (a, b) else w for w in want]
    assert got.tolist() == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_groups_equal_a_plain_search(spark, scratch):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(spark, scratch).collect()}
    assert got == plain_components(rows)


def test_odd_rows_and_clashing_names(spark):
    same = "a b c d e f g"
    data = [(None, same, 1), (5, same, 2), (5, same, 2), (None, None, 3), (6, "x y", 4), (None, "solo text", 5)]
    df = spark.createDataFrame(data, "doc_id long, text string, node int")
    got = sorted((r.row.node, r.component_id) for r in near_duplicate_groups(df).collect())
    assert got == sorted([(1, 5), (2, 5), (2, 5), (3, None), (4, 6), (5, None)], key=lambda t: t[0])
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.node for r in kept.collect()) == [2, 3, 4, 5]


def test_whole_rows_are_stored_once(spark, monkeypatch):
    tables = []

    def noted(df, name):
        tables.append(df.schema.simpleString())
        return stored(df, name)
    monkeypatch.setattr(ngram_join, "stored", noted)
    rows = [(i, text, "kept as it is") for i, text in made_up_rows()]
    df = spark.createDataFrame(rows, "doc_id long, text string, note string")
    kept = one_per_group(df)
    assert sum("note" in t for t in tables) == 1
    firsts = {first for _, first in plain_components([r[:2] for r in rows]).values()}
    assert sorted(kept.collect()) == sorted((r for r in rows if r[0] in firsts), key=lambda r: r[0])


def test_empty_table(spark):
    assert one_per_group(spark.createDataFrame([], "doc_id long, text string")).count() == 0
