"""DuckDB SQL stating what the report jobs return, over the tables
registered as views under their own names.  The tests compare each job
with its statement; the SQL shares no code with the Spark jobs."""

from voxtally.plans.preparation_sql import dominant_sql, tokens_sql

TRACKED = "(SELECT * FROM scored_posts WHERE politician IN (SELECT politician FROM entity_aliases))"

DAY = "date_trunc('day', make_timestamp(\"timestamp\" * 1000000))"
WEEK = "date_trunc('week', make_timestamp(\"timestamp\" * 1000000))"

MEAN_RATING_BY_POLITICIAN_SQL = f"""
SELECT politician, avg(rating::DOUBLE) AS average_rating
FROM {TRACKED} t GROUP BY politician
"""

DAILY_MEAN_RATING_SQL = f"""
SELECT politician, {DAY} AS bucket, avg(rating::DOUBLE) AS average_rating
FROM {TRACKED} t GROUP BY ALL ORDER BY politician, bucket NULLS LAST
"""

WEEKLY_MEAN_RATING_SQL = f"""
SELECT politician, {WEEK} AS bucket, avg(rating::DOUBLE) AS average_rating
FROM {TRACKED} t GROUP BY ALL ORDER BY politician, bucket NULLS LAST
"""

POLITICIAN_DAILY_SERIES_SQL = f"""
SELECT {DAY} AS bucket, avg(rating::DOUBLE) AS average_rating
FROM scored_posts WHERE politician = 'kettle' GROUP BY ALL ORDER BY bucket NULLS LAST
"""


def _wide(grain_sql: str) -> str:
    return f"""
SELECT {grain_sql} AS bucket,
  avg(CASE WHEN politician = 'kettle' THEN rating::DOUBLE END) AS kettle,
  avg(CASE WHEN politician = 'ashby' THEN rating::DOUBLE END) AS ashby,
  avg(CASE WHEN politician = 'orsini' THEN rating::DOUBLE END) AS orsini,
  avg(CASE WHEN politician = 'pell' THEN rating::DOUBLE END) AS pell
FROM {TRACKED} t WHERE "timestamp" IS NOT NULL GROUP BY ALL ORDER BY bucket
"""


DAILY_SERIES_WIDE_SQL = _wide(DAY)
WEEKLY_SERIES_WIDE_SQL = _wide(WEEK)

TRACKED_POSTS_SQL = f"SELECT * FROM {TRACKED} t"

RECENCY_ORDER = ('"timestamp" DESC NULLS FIRST, tweet ASC, rating DESC, '
                 'given_politician ASC, is_correct_politician ASC')

RANK_POSTS_BY_RECENCY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY politician ORDER BY {RECENCY_ORDER})::INTEGER AS row_num
FROM {TRACKED} t
"""

LATEST_500_POSTS_SQL = f"SELECT * FROM ({RANK_POSTS_BY_RECENCY_SQL}) r WHERE row_num <= 500"

LATEST_500_MEAN_RATING_SQL = f"""
SELECT politician, avg(rating::DOUBLE) AS average_rating
FROM ({LATEST_500_POSTS_SQL}) l GROUP BY politician
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT 'latest_500' AS panel, NULL::TIMESTAMP AS bucket, politician, average_rating
FROM ({LATEST_500_MEAN_RATING_SQL}) a
UNION ALL SELECT 'overall', NULL::TIMESTAMP, politician, average_rating
FROM ({MEAN_RATING_BY_POLITICIAN_SQL}) b
UNION ALL SELECT 'daily', bucket, politician, average_rating FROM ({DAILY_MEAN_RATING_SQL}) c
UNION ALL SELECT 'weekly', bucket, politician, average_rating FROM ({WEEKLY_MEAN_RATING_SQL}) d
"""

DAILY_POST_VOLUME_SQL = f"""
SELECT politician, {DAY} AS bucket, count(*) AS n_rows, count(DISTINCT tweet) AS n_distinct_texts
FROM {TRACKED} t GROUP BY ALL
"""

TRAILING_7DAY_MEAN_RATING_SQL = f"""
WITH d AS (
  SELECT politician, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
         count(*) AS n, sum(rating::DOUBLE) AS total
  FROM {TRACKED} t WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT a.politician, a.day, sum(b.n)::BIGINT AS n_rows_7d, sum(b.total) / sum(b.n) AS average_rating_7d
FROM d a JOIN d b ON a.politician = b.politician AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.politician, a.day
"""

ATTRIBUTION_CONFUSION_SQL = """
SELECT given_politician, politician, count(*) AS n_rows FROM scored_posts GROUP BY ALL
"""

LABEL_AGREEMENT_RATE_SQL = """
SELECT given_politician, count(*) AS n_rows,
       count(*) FILTER (WHERE is_correct_politician) AS n_correct,
       (count(*) FILTER (WHERE is_correct_politician)) / count(*) AS share
FROM scored_posts GROUP BY ALL
"""

DEDUPLICATE_SCORED_POSTS_SQL = """
SELECT tweet, given_politician, "timestamp", rating, politician, is_correct_politician,
       count(*) AS n_copies
FROM scored_posts GROUP BY ALL
"""

DAILY_MEAN_RATING_DEDUPLICATED_SQL = f"""
SELECT politician, {DAY} AS bucket, count(*) AS n_rows, avg(rating::DOUBLE) AS average_rating
FROM (SELECT DISTINCT * FROM {TRACKED} t) u GROUP BY ALL
"""

VALIDATE_SCORED_POSTS_SQL = """
WITH f AS (
  SELECT *, coalesce(lower(given_politician) = lower(politician), false) AS expected,
         politician IN (SELECT politician FROM entity_aliases) AS known
  FROM scored_posts)
SELECT tweet, given_politician, "timestamp", rating, politician, is_correct_politician,
       'null_timestamp' AS reason FROM f WHERE "timestamp" IS NULL
UNION ALL SELECT tweet, given_politician, "timestamp", rating, politician, is_correct_politician,
       'rating_out_of_range' FROM f WHERE isnan(rating) OR rating < -1 OR rating > 1
UNION ALL SELECT tweet, given_politician, "timestamp", rating, politician, is_correct_politician,
       'untracked_politician' FROM f WHERE politician IS NULL OR NOT known
UNION ALL SELECT tweet, given_politician, "timestamp", rating, politician, is_correct_politician,
       'flag_mismatch' FROM f WHERE is_correct_politician IS DISTINCT FROM expected
"""

APPROX_DISTINCT_TEXTS_BY_DAY_EXACT_SQL = DAILY_POST_VOLUME_SQL

TOP_WORDS_BY_POLITICIAN_SQL = f"""
WITH pieces AS (
  SELECT politician, lower(trim(unnest(regexp_split_to_array(tweet, '[ \\t\\r\\n\\x0B\\f]+')),
         '!"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~')) AS token
  FROM {TRACKED} t),
counts AS (SELECT politician, token, count(*) AS count FROM pieces WHERE token <> '' GROUP BY ALL)
SELECT politician, rank::INTEGER AS rank, token, count FROM (
  SELECT *, row_number() OVER (PARTITION BY politician ORDER BY count DESC, token) AS rank
  FROM counts) r WHERE rank <= 20
"""

RECHECK_FACT_ATTRIBUTION_SQL = f"""
WITH src AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM scored_posts)
SELECT src.tweet, src.politician, d.politician AS detected
FROM ({dominant_sql("tweet", "src")}) d JOIN src USING (rid)
WHERE src.politician IS DISTINCT FROM d.politician
"""

DAILY_SENTIMENT_MIX_SQL = f"""
SELECT politician, {DAY} AS bucket, count(*) AS n_rows,
       count(*) FILTER (WHERE rating::DOUBLE >= 0.05) AS n_positive,
       count(*) FILTER (WHERE rating::DOUBLE > -0.05 AND rating::DOUBLE < 0.05) AS n_neutral,
       count(*) FILTER (WHERE rating::DOUBLE <= -0.05) AS n_negative,
       (count(*) FILTER (WHERE rating::DOUBLE >= 0.05)) / count(*) AS share_positive,
       (count(*) FILTER (WHERE rating::DOUBLE <= -0.05)) / count(*) AS share_negative
FROM {TRACKED} t GROUP BY ALL
"""

# Every day of a candidate is tried as the split, by joining the rows with it.
SENTIMENT_TURNING_POINTS_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT politician, rating::DOUBLE AS x, {DAY}::DATE AS day
  FROM (SELECT DISTINCT * FROM {TRACKED} t WHERE "timestamp" IS NOT NULL) u),
splits AS (
  SELECT d.politician, d.day AS turning_day,
         count(*) FILTER (WHERE r.day < d.day) AS n_before, count(*) FILTER (WHERE r.day >= d.day) AS n_after,
         avg(x) FILTER (WHERE r.day < d.day) AS average_before, avg(x) FILTER (WHERE r.day >= d.day) AS average_after,
         count(*) * var_pop(x) AS deviations
  FROM (SELECT DISTINCT politician, day FROM r) d JOIN r USING (politician) GROUP BY d.politician, d.day
  HAVING min(r.day) < d.day AND min(x) < max(x)),
shares AS (SELECT *, n_before * n_after * (average_after - average_before) ** 2 / (n_before + n_after) / deviations
           AS explained_share FROM splits)
SELECT politician, turning_day, n_before, n_after, average_before, average_after, explained_share
FROM (SELECT *, row_number() OVER (PARTITION BY politician
                                   ORDER BY round(explained_share, 12) DESC, turning_day) AS k FROM shares) x
WHERE k = 1
"""

SENTIMENT_DRIVER_WORDS_SQL = f"""
WITH r AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM {TRACKED} t) u),
held AS (SELECT DISTINCT t.rid, l.token, l.valence FROM ({tokens_sql("tweet", "r")}) t
         JOIN sentiment_lexicon l ON l.token = lower(t.tok)),
pairs AS (SELECT DISTINCT r.politician, h.token, h.valence FROM held h JOIN r USING (rid))
SELECT p.politician, p.token, p.valence, count(h.rid) AS n_posts,
       avg(r.rating::DOUBLE) FILTER (WHERE h.rid IS NOT NULL) AS average_with,
       avg(r.rating::DOUBLE) FILTER (WHERE h.rid IS NULL) AS average_without
FROM pairs p JOIN r USING (politician) LEFT JOIN held h ON h.rid = r.rid AND h.token = p.token
GROUP BY ALL
"""
