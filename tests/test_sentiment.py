import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voxtally.functions.sentiment import score_sentiment

# Phrases and expected ratings computed by hand from the rules with the
# test lexicon (invented valences).
CASES = [
    ("is good", 0.4588), ("is not good", -0.3570), ("is very bad", -0.5095),
    ("is GREAT", 0.6940), ("is good, but awful", -0.6705), ("spoke today", 0.0),
    ("is great!!", 0.6792), ("is slightly bad", -0.4033), ("is never awful", 0.4973),
    ("has my love", 0.5423), ('is "bad"', -0.4588),
]


def score(spark, lexicon, texts, rules_on=True):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = score_sentiment(df, "t", "r", lexicon, rules_on).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_rule_cases(spark, lexicon):
    got = score(spark, lexicon, [t for t, _ in CASES])
    assert got == pytest.approx([r for _, r in CASES], abs=1e-9)


def test_null_and_empty(spark, lexicon):
    assert score(spark, lexicon, [None, "", "   ", "!!!", ":)"]) == [None, 0.0, 0.0, 0.0, 0.0]


def test_capitals_need_lower_case_elsewhere(spark, lexicon):
    # An all-capital text gets no boost; a mixed one does.
    shout, mixed = score(spark, lexicon, ["GREAT", "GREAT day"])
    assert shout == pytest.approx(round(3.0 / (9 + 15) ** 0.5, 4))
    assert mixed == pytest.approx(round(3.733 / (3.733 ** 2 + 15) ** 0.5, 4))


def test_questions_and_exclamations(spark, lexicon):
    got = score(spark, lexicon, ["good?", "good??", "good????", "good!!!!!!"])
    expected = [2.0, 2.0 + 0.36, 2.0 + 0.96, 2.0 + 4 * 0.292]
    assert got == pytest.approx([round(s / (s * s + 15) ** 0.5, 4) for s in expected])


def test_degree_decay_and_stacked_negators(spark, lexicon):
    got = score(spark, lexicon, ["very x y good", "not never good"])
    s1 = 2.0 + 0.293 * 0.9
    s2 = 2.0 * 0.74 * 0.74
    assert got == pytest.approx([round(s / (s * s + 15) ** 0.5, 4) for s in (s1, s2)])


def test_only_the_first_but_splits(spark, lexicon):
    got = score(spark, lexicon, ["good but bad but great"])
    s = 2.0 * 0.5 + (-2.0 + 3.0) * 1.5
    assert got == pytest.approx([round(s / (s * s + 15) ** 0.5, 4)])


def test_plain_variant_ignores_rules(spark, lexicon):
    got = score(spark, lexicon, ["NOT GOOD!!!", "very bad"], rules_on=False)
    assert got == pytest.approx([round(2 / 19 ** 0.5, 4), round(-2 / 19 ** 0.5, 4)])


def test_white_space_and_punctuation_tokens(spark, lexicon):
    got = score(spark, lexicon, ["good\tgood\r\ngood", "(good)...", "goodness"])
    s = 6.0
    assert got == pytest.approx([round(s / (s * s + 15) ** 0.5, 4), 0.4588, 0.0])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["good", "BAD", "not", "very", "but", "awful", "x", "!", "??",
                                 "Great!", "never", "slightly", "é", ""]), max_size=12))
def test_scores_stay_in_range(spark, lexicon, words):
    (r,) = score(spark, lexicon, [" ".join(words)])
    assert -1.0 <= r <= 1.0


def test_awkward_dictionary_tokens_survive(spark):
    from voxtally.functions.sentiment import Lexicon
    # Made-up dictionary rows with quotes, a backslash and non-ASCII text.
    lex = Lexicon.from_tables(
        spark.createDataFrame([("isn't", 1.5), ("a\\b", -1.0), ("ünï", 2.0), ("x'y'z", 0.5)],
                              "token string, valence double"),
        spark.createDataFrame([], "token string, kind string, weight double"))
    got = score(spark, lex, ["isn't", "a\\b", "ÜNÏ ok", "x'y'z"], rules_on=False)
    assert got == pytest.approx([round(v / (v * v + 15) ** 0.5, 4) for v in (1.5, -1.0, 2.0, 0.5)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_backed_dictionary_scores_the_same(spark, data_dir, folder):
    # A dictionary over the compile cap is joined instead of compiled; both
    # ways must give the same score for every post, repeated, NULL and
    # empty texts included.
    from voxtally.functions.sentiment import Lexicon
    from voxtally.plans.inputs import Inputs
    t = Inputs(spark, f"{data_dir}/{folder}")
    lex_tables = (t.table("sentiment_lexicon"), t.table("sentiment_modifiers"))
    compiled = Lexicon.from_tables(*lex_tables)
    joined = Lexicon.from_tables(*lex_tables, max_compiled=0)
    assert compiled.entries is not None and joined.entries is None
    posts = t.raw_posts.select("tweet_id", "tweet_text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "good but NOT great!!"),
                               (-4, "good but NOT great!!")], "tweet_id long, tweet_text string"))
    for rules_on in (True, False):
        a = score_sentiment(posts, "tweet_text", "r", compiled, rules_on)
        b = score_sentiment(posts, "tweet_text", "r", joined, rules_on)
        assert a.count() == b.count() == posts.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_valences_that_cancel_take_no_boost(spark):
    from voxtally.functions.sentiment import Lexicon
    words = Lexicon.from_tables(
        spark.createDataFrame([("up", 0.3), ("more", 0.1), ("down", -0.4)], "token string, valence double"),
        spark.createDataFrame([], "token string, kind string, weight double"))
    assert score(spark, words, ["more up down!!", "up more down??", "down up more!"]) == [0.0, 0.0, 0.0]


def test_filter_on_the_score_stays_above_scoring(spark, lexicon):
    texts = [(t * 40,) for t, _ in CASES] * 5
    df = score_sentiment(spark.createDataFrame(texts, "t string"), "t", "r", lexicon)
    positive = df.where("r > 0.1")
    plan = positive._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")
    assert positive.count() == sum(r["r"] > 0.1 for r in df.collect())


@pytest.mark.parametrize("most", [100, 0], ids=["compiled", "joined"])
def test_emoticons_are_scored_whole(spark, most):
    from voxtally.functions.sentiment import Lexicon
    words = Lexicon.from_tables(
        spark.createDataFrame([(":)", 2.0), (":(", -1.8), ("<3", 2.2), (":d", 2.1), ("good", 2.0), ("a b", 1.0)],
                              "token string, valence double"),
        spark.createDataFrame([("not", "negator", -0.74)], "token string, kind string, weight double"),
        max_compiled=most)
    sums = {"see you :)": 2.0, "see you :(": -1.8, "i <3 it": 2.2, "ok :D": 2.833, "OK :D": 2.1,
            ":)\t:)": 4.0, ":)) ;) a:) :).": 0.0, "3 d <33": 0.0, "not :) (good)": -0.74 * 2 - 0.74 * 2.0,
            ":) but :(": 2.0 * 0.5 - 1.8 * 1.5, "a b": 0.0}
    got = score(spark, words, list(sums))
    assert got == pytest.approx([round(s / (s * s + 15) ** 0.5, 4) for s in sums.values()])
    plain = score(spark, words, ["ok :D", "NOT <3"], rules_on=False)
    assert plain == pytest.approx([round(s / (s * s + 15) ** 0.5, 4) for s in (2.1, 2.2)])
