"""DuckDB SQL stating what the scorer-comparison jobs return."""

from voxtally.plans.preparation_sql import COMPARE_FORMULA, sentiment_sql, tokens_sql

COMPARE_SCORERS_SQL = f"""
{COMPARE_FORMULA}
FROM (SELECT score_a AS a, score_b AS b FROM scored_sentences
      WHERE score_a IS NOT NULL AND score_b IS NOT NULL) s
"""

SCORER_SIGN_DISAGREEMENTS_SQL = """
SELECT sentence_id, sentence, score_a, score_b, score_b - score_a AS gap
FROM scored_sentences WHERE score_a * score_b < 0
"""

COMPARE_OWN_SCORER_TO_SAMPLE_SQL = f"""
WITH src AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM scored_sentences
                          WHERE score_b IS NOT NULL)
{COMPARE_FORMULA}
FROM (SELECT src.score_b AS a, o.rating AS b
      FROM ({sentiment_sql("sentence", "src")}) o JOIN src USING (rid)) j
"""

COMPARE_OWN_SCORER_TO_FACTS_SQL = f"""
WITH src AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM scored_posts)
{COMPARE_FORMULA}
FROM (SELECT src.rating::DOUBLE AS a, o.rating AS b
      FROM ({sentiment_sql("tweet", "src")}) o JOIN src USING (rid)) j
"""

FIND_LEXICON_GAPS_SQL = f"""
WITH src AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM scored_sentences WHERE score_a IS NOT NULL),
-- DuckDB's lower() drops the dot that full lower-casing keeps.
held AS (SELECT DISTINCT rid, lower(replace(tok, chr(304), 'i' || chr(775))) AS token FROM ({tokens_sql("sentence", "src")}) t)
SELECT h.token, count(*) AS n_sentences, avg(s.score_a - o.rating) AS average_gap,
       stddev_samp(s.score_a - o.rating) / sqrt(count(*)) AS gap_error
FROM held h JOIN src s USING (rid) JOIN ({sentiment_sql("sentence", "src")}) o USING (rid)
WHERE h.token NOT IN (SELECT token FROM sentiment_lexicon) AND h.token NOT IN (SELECT token FROM sentiment_modifiers)
GROUP BY h.token
"""
