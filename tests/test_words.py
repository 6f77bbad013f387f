import random
from collections import Counter

import pytest

from voxtally.operators.words import approx_top_words, count_words, tokenize_lines
from voxtally.sources.files import read_word_counts, write_word_counts


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_single_space_split_keeps_empty_words(spark):
    df = lines(spark, ["a  b ", "", "tab\there", "a"])
    words = [r["word"] for r in tokenize_lines(df).collect()]
    assert sorted(words) == sorted(["a", "", "b", "", "", "tab\there", "a"])
    counts = {r["word"]: r["count"] for r in count_words(df).collect()}
    assert counts == {"a": 2, "": 3, "b": 1, "tab\there": 1}


def test_word_count_file_round_trip(spark, scratch):
    df = lines(spark, ["amet amet", "x\ty amet", " "])
    write_word_counts(count_words(df), f"{scratch}/out")
    back = {r["word"]: r["count"] for r in read_word_counts(spark, f"{scratch}/out").collect()}
    assert back == {"amet": 3, "x\ty": 1, "": 2}
    with pytest.raises(Exception):
        write_word_counts(count_words(df), f"{scratch}/out")


def test_heavy_hitters_against_exact_counts(spark):
    # Made-up text: a few frequent words over a long tail of rare ones.
    rng = random.Random(3)
    words = ["the"] * 400 + ["and"] * 150 + ["rare"] * 30 + [f"w{i}" for i in range(3000)]
    rng.shuffle(words)
    text = [" ".join(words[i:i + 9]) for i in range(0, len(words), 9)]
    df = lines(spark, text).repartition(5)
    exact = Counter(w for line in text for w in line.split(" "))
    total = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in approx_top_words(df, capacity=200).collect()}
    for word, n in exact.items():
        if n >= 0.01 * total:
            assert word in got
        if n < 0.005 * total:
            assert word not in got
    assert all(abs(got[w] - exact[w]) <= total / 201 for w in got)


def test_word_counts_keep_carriage_returns(spark, scratch):
    write_word_counts(count_words(lines(spark, ["a\rb a\rb c"])), f"{scratch}/out")
    back = {r["word"]: r["count"] for r in read_word_counts(spark, f"{scratch}/out").collect()}
    assert back == {"a\rb": 2, "c": 1}


def test_words_of_a_text_file(spark, scratch):
    from voxtally.plans.text import count_words as count_file
    lines(spark, ["b a b", "", "a b"]).coalesce(1).write.text(f"{scratch}/in")
    back = {r["word"]: r["count"] for r in count_file(spark, scratch, f"{scratch}/out", f"{scratch}/in").collect()}
    assert back == {"a": 2, "b": 3, "": 1}
