"""The analyses against plain Python over small made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from voxtally.operators import analysis
from voxtally.schemas import FACTS, MESSAGES, RAW_POSTS, SCORED_SENTENCES

DAY = 86400


def best_split(rows):
    """Every split of ``(day, rating)`` rows, tried in turn."""
    best, n = None, len(rows)
    mean = sum(x for _, x in rows) / n
    deviations = sum((x - mean) ** 2 for _, x in rows)
    for day in sorted({d for d, _ in rows})[1:]:
        a, b = [x for d, x in rows if d < day], [x for d, x in rows if d >= day]
        share = len(a) * len(b) * (sum(b) / len(b) - sum(a) / len(a)) ** 2 / n / deviations if deviations else 0
        if deviations and (best is None or share > best[-1] + 1e-12):
            best = (day, len(a), len(b), sum(a) / len(a), sum(b) / len(b), share)
    return best


def test_turning_points(spark, entities):
    rng = random.Random(3)
    rows = {"velde": [(rng.randint(0, 12), rng.choice([-1.0, -0.5, 0.25, 0.5])) for _ in range(60)],
            "hartwig": [(0, 1.0), (1, 0.0), (2, 0.0), (3, 1.0)],      # days 1 and 3 tie
            "quist": [(0, 0.5), (0, -0.5)], "wendler": [(0, 0.5), (3, 0.5)], "other": [(0, 1.0), (1, 0.0)]}
    facts = [(f"t{i}", "nan", d * DAY + i, x, p, False) for p, found in rows.items() for i, (d, x) in enumerate(found)]
    facts += facts[:20] + [("untimed", "nan", None, 1.0, "velde", False)]
    got = {r[0]: r[1:] for r in analysis.turning_points(spark.createDataFrame(facts, FACTS), entities).collect()}
    assert set(got) == {"velde", "hartwig"}
    for name, found in got.items():
        day, *numbers = best_split(rows[name])
        assert found[0] == dt.date(1970, 1, 1) + dt.timedelta(day)
        assert found[1:] == pytest.approx(numbers)
    assert got["hartwig"][0] == dt.date(1970, 1, 2)


def test_driver_words(spark, entities, lexicon):
    posts = [("velde", "good GOOD day", 1.0), ("velde", "bad, day", -0.5), ("velde", "day", 0.25), ("quist", "(good)", 0.5),
             ("quist", "good very", 0.0), ("other", "good", 1.0)]
    facts = [(t, "nan", i, x, p, False) for i, (p, t, x) in enumerate(posts)]
    words = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("great", 3.0)], "token string, valence double")
    got = analysis.driver_words(spark.createDataFrame(facts + facts[:1], FACTS), entities, lexicon, words)
    assert {tuple(r) for r in got.collect()} == {
        ("velde", "good", 2.0, 1, 1.0, -0.125), ("velde", "bad", -2.0, 1, -0.5, 0.625), ("quist", "good", 2.0, 2, 0.25, None)}


@pytest.mark.parametrize("most", [1000, 0], ids=["compiled", "joined"])
def test_lexicon_gaps(spark, most):
    from voxtally.functions.sentiment import Lexicon, score_sentiment
    words = Lexicon.from_tables(spark.createDataFrame([("good", 2.0), (":)", 1.0)], "token string, valence double"),
                                spark.createDataFrame([("not", "negator", -0.74)], "token string, kind string, weight double"),
                                max_compiled=most)
    rows = [(1, "Splendid good splendid :)", 0.9, None), (2, "splendid not ;)", 0.5, None), (3, "splendid", None, 0.1),
            (4, "dull", -0.4, None), (5, "dull", -0.4, None), (6, "", 0.1, None)]
    sentences = spark.createDataFrame(rows, SCORED_SENTENCES)
    own = {r.sentence_id: r.own for r in score_sentiment(sentences, "sentence", "own", words).collect()}
    gaps = defaultdict(list)
    for i, text, a, _ in rows:
        if a is not None:
            for token in {t for t in text.lower().split() if t in ("splendid", "dull")}:
                gaps[token].append(a - own[i])
    got = {r.token: r for r in analysis.lexicon_gaps(sentences, words).collect()}
    assert set(got) == {"splendid", "dull"}
    for token, found in gaps.items():
        mean = sum(found) / len(found)
        error = math.sqrt(sum((g - mean) ** 2 for g in found) / (len(found) - 1) / len(found))
        assert (got[token].n_sentences, got[token].average_gap, got[token].gap_error) == pytest.approx((len(found), mean, error))


def test_arrival_lateness_ignores_redeliveries(spark):
    posted = "2025-08-01 23:00:00,text,nan"
    arrivals = [("1", posted, 0), ("1", posted, 5), (None, posted, 2), (None, posted, 1), ("2", posted, 9), ("3", posted, -1),
                ("4", "2025-08-01,text,nan", 0), ("5", "2025-02-30 10:00:00,text,nan", 0), ("6", "2025-08-01 10:00:00,a,b,c", 0)]
    rows = [(k and k.encode(), v.encode(), "t", 0, i, dt.datetime(2025, 8, 1, 12) + dt.timedelta(d), 0)
            for i, (k, v, d) in enumerate(arrivals)]
    got = sorted(tuple(r)[1:] for r in analysis.arrival_lateness(spark.createDataFrame(rows, MESSAGES)).collect())
    assert got == [(-1, 1, 0.25), (0, 1, 0.5), (1, 1, 0.75), (9, 1, 1.0)]


def test_author_stances(spark, entities, lexicon):
    rows = [(1, "2025-08-01 10:00:00", "a", 1, "velde is good", 1, "en"), (1, "bad", "a", 1, "velde is good", 5, "en"),
            (2, "2025-08-03T10:00:00Z", "a", 1, "velde is bad", 1, "en"), (3, "x", "A", 1, "velde", 1, "en"),
            (4, "2025-08-01 10:00:00", "a", 1, "nobody", 1, "en"), (5, None, "a", 1, None, 1, "en")]
    got = {r[:2]: r[2:] for r in map(tuple, analysis.author_stances(
        spark.createDataFrame(rows + rows, RAW_POSTS), entities, lexicon).collect())}
    late = dt.datetime(2025, 8, 3, 10)
    assert got == {("a", "velde"): (2, pytest.approx(0.0), 1, 1, late, late), ("A", "velde"): (1, 0.0, 0, 0, None, None)}


def test_author_stances_search_each_text_once(spark, entities, lexicon):
    """A filter would search a text again for every alias."""
    plan = analysis.author_stances(spark.createDataFrame([], RAW_POSTS), entities, lexicon)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert "translate(" in plan and filters
    assert not any("translate(" in line for line in filters)
