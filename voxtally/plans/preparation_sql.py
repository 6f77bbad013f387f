"""DuckDB SQL stating what the raw-export jobs return, over the tables
registered as views under their own names.  Entity attribution and
sentiment are written relationally (unnest, join, window), independent of
the Spark column expressions."""

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

PARSED_TIME = """
CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?')
      AND (substr(created_at, 11, 1) = ' ') = (length(created_at) = 19)
     THEN try_strptime(substr(created_at, 1, 10) || ' ' || substr(created_at, 12, 8), '%Y-%m-%d %H:%M:%S')
END"""

DROP_NULL_TEXT_SQL = "SELECT * FROM raw_posts WHERE tweet_text IS NOT NULL AND tweet_text <> ''"

MAP_CANDIDATE_CODES_SQL = """
SELECT r.tweet_id, r.candidate_id, c.politician
FROM raw_posts r LEFT JOIN candidate_codes c ON r.candidate_id = c.candidate_id
"""

CLEAN_POST_TEXT_SQL = """
SELECT tweet_id, replace(tweet_text, ',', '') AS text_no_commas,
       replace(replace(replace(tweet_text, ',', ''), chr(13), ''), chr(10), '') AS wire_text
FROM raw_posts WHERE tweet_text IS NOT NULL
"""

PARSE_POST_TIMES_SQL = f"""
SELECT tweet_id, created_at, d AS date, epoch(d)::BIGINT AS epoch_seconds,
       strftime(d, '%Y-%m-%d %H:%M:%S') AS date_text
FROM (SELECT *, {PARSED_TIME} AS d FROM raw_posts) r
"""

PREPARED = f"""
(SELECT r.tweet_id, {PARSED_TIME} AS date, replace(r.tweet_text, ',', '') AS text, c.politician
 FROM raw_posts r LEFT JOIN candidate_codes c ON r.candidate_id = c.candidate_id
 WHERE r.tweet_text IS NOT NULL AND r.tweet_text <> '')"""

PREPARE_RAW_POSTS_SQL = f"SELECT date, text, politician FROM {PREPARED} p ORDER BY date NULLS LAST"

PROFILE_PREPARED_POSTS_SQL = f"""
SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM {PREPARED} p
"""

STORE_PREPARED_POSTS_BY_DAY_SQL = f"""
SELECT date, text, politician, CAST(date AS DATE) AS day FROM {PREPARED} p
"""

DEDUPLICATE_RAW_POSTS_SQL = """
SELECT tweet_id, created_at, user_handle, candidate_id, tweet_text, retweet_count, lang FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY retweet_count DESC NULLS LAST,
      created_at NULLS LAST, user_handle NULLS LAST, candidate_id NULLS LAST,
      tweet_text NULLS LAST, lang NULLS LAST) AS rn
  FROM raw_posts) r WHERE rn = 1
"""

VALIDATE_RAW_POSTS_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY tweet_id) AS copies, {PARSED_TIME} AS d FROM raw_posts)
SELECT tweet_id, 'missing_text' AS reason FROM r WHERE tweet_text IS NULL OR tweet_text = ''
UNION ALL SELECT tweet_id, 'bad_time' FROM r WHERE d IS NULL
UNION ALL SELECT tweet_id, 'unknown_code' FROM r
  WHERE candidate_id IS NULL OR candidate_id NOT IN (SELECT candidate_id FROM candidate_codes)
UNION ALL SELECT tweet_id, 'repeated_id' FROM r WHERE copies > 1
"""


def mentions_sql(text_sql: str, source: str) -> str:
    """Per row of ``source`` (which carries a unique ``rid``) and entity:
    alias occurrence count and first offset, by joining every row with
    every alias."""
    return f"""
SELECT p.rid, a.politician, a.entity_order,
       sum((length(p.low) - length(replace(p.low, a.alias, ''))) // length(a.alias))::INTEGER AS mentions,
       (min(CASE WHEN strpos(p.low, a.alias) > 0 THEN strpos(p.low, a.alias) END) - 1)::INTEGER AS first_offset
FROM (SELECT rid, translate({text_sql}, '{UPPER}', '{LOWER}') AS low FROM {source}) p
JOIN (SELECT politician, entity_order, unnest(aliases) AS alias FROM entity_aliases) a
  ON p.low IS NOT NULL
GROUP BY ALL HAVING sum((length(p.low) - length(replace(p.low, a.alias, ''))) // length(a.alias)) > 0
"""


def dominant_sql(text_sql: str, source: str) -> str:
    """``rid, politician``: the winner per row of ``source``, NULL if none."""
    return f"""
SELECT s.rid, b.politician FROM {source} s LEFT JOIN (
  SELECT rid, politician, row_number() OVER (PARTITION BY rid
         ORDER BY mentions DESC, first_offset, entity_order) AS k
  FROM ({mentions_sql(text_sql, source)}) m) b ON s.rid = b.rid AND b.k = 1
"""


RAW = "raw AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM raw_posts)"

POLITICIAN_MENTIONS_SQL = f"""
WITH {RAW}
SELECT r.tweet_id, m.politician, m.mentions, m.first_offset
FROM ({mentions_sql("tweet_text", "raw")}) m JOIN raw r USING (rid)
"""

DETECT_DOMINANT_POLITICIAN_SQL = f"""
WITH {RAW}
SELECT r.tweet_id, d.politician FROM ({dominant_sql("tweet_text", "raw")}) d JOIN raw r USING (rid)
"""

POLITICIAN_CO_MENTIONS_SQL = f"""
WITH {RAW}, m AS ({mentions_sql("tweet_text", "raw")})
SELECT a.politician AS politician_a, b.politician AS politician_b, count(*) AS n_posts
FROM m a JOIN m b ON a.rid = b.rid AND a.entity_order < b.entity_order
GROUP BY ALL
"""

LABEL_AGREEMENT_FLAGS_SQL = f"""
WITH named AS MATERIALIZED (
  SELECT r.tweet_id, replace(r.tweet_text, ',', '') AS text, c.politician AS given_politician,
         row_number() OVER () AS rid
  FROM raw_posts r LEFT JOIN candidate_codes c ON r.candidate_id = c.candidate_id
  WHERE r.tweet_text IS NOT NULL AND r.tweet_text <> '')
SELECT n.tweet_id, n.given_politician, d.politician,
       coalesce(translate(n.given_politician, '{UPPER}', '{LOWER}')
                = translate(d.politician, '{UPPER}', '{LOWER}'), false) AS is_correct_politician
FROM ({dominant_sql("text", "named")}) d JOIN named n USING (rid)
"""

# Sentiment, token by token: split on ASCII white space, trim ASCII
# punctuation from all but lexicon tokens (emoticons), number the surviving tokens, join the lexicon and modifiers,
# and read the three previous tokens with window functions.
PUNCT = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"


def tokens_sql(text_sql: str, source: str) -> str:
    """``rid, i, tok`` for every token of ``source``; emoticons of the lexicon
    stay whole."""
    return f"""
SELECT rid, i, tok FROM (
  SELECT rid, i, CASE WHEN lower(parts[i]) IN (SELECT token FROM sentiment_lexicon)
                 THEN parts[i] ELSE trim(parts[i], '{PUNCT}') END AS tok
  FROM (SELECT rid, regexp_split_to_array({text_sql}, '[ \\t\\r\\n\\x0B\\f]+') AS parts FROM {source}
        WHERE {text_sql} IS NOT NULL) x,
       generate_series(1, len(parts)) AS g(i)) pieces
WHERE tok <> ''
"""


def sentiment_sql(text_sql: str, source: str, rules: bool = True) -> str:
    """``rid, rating`` for every row of ``source`` (which carries ``rid``)."""
    adjust = """
      CASE WHEN v = 0 THEN 0 ELSE sign(v) * (abs(v)
           + CASE WHEN caps AND has_lower THEN 0.733 ELSE 0 END
           + coalesce(d1, 0) + coalesce(d2, 0) * 0.95 + coalesce(d3, 0) * 0.9)
        * coalesce(n1, 1) * coalesce(n2, 1) * coalesce(n3, 1)
        * CASE WHEN but_at IS NULL THEN 1 WHEN pos < but_at THEN 0.5 WHEN pos > but_at THEN 1.5 ELSE 1 END
      END""" if rules else "v"
    punct = """
      CASE WHEN s = 0 THEN 0 ELSE sign(s) * (abs(s)
        + least(length(txt) - length(replace(txt, '!', '')), 4) * 0.292
        + CASE WHEN length(txt) - length(replace(txt, '?', '')) > 3 THEN 0.96
               WHEN length(txt) - length(replace(txt, '?', '')) >= 2
               THEN (length(txt) - length(replace(txt, '?', ''))) * 0.18 ELSE 0 END) END""" \
        if rules else "s"
    return f"""
WITH p AS (SELECT rid, {text_sql} AS txt FROM {source}),
toks AS (
  SELECT rid, tok, lower(tok) AS low, row_number() OVER (PARTITION BY rid ORDER BY i) AS pos
  FROM ({tokens_sql("txt", "p")}) t),
looked AS (
  SELECT t.*, coalesce(l.valence, 0) AS v, dg.weight AS dw, ng.weight AS nw,
         regexp_matches(t.tok, '\\p{{L}}') AND NOT regexp_matches(t.tok, '\\p{{Ll}}') AS caps
  FROM toks t
  LEFT JOIN sentiment_lexicon l ON l.token = t.low
  LEFT JOIN sentiment_modifiers dg ON dg.token = t.low AND dg.kind = 'degree'
  LEFT JOIN sentiment_modifiers ng ON ng.token = t.low AND ng.kind = 'negator'),
ctx AS (
  SELECT l.*, regexp_matches(p.txt, '\\p{{Ll}}') AS has_lower,
    min(CASE WHEN low = 'but' THEN pos END) OVER (PARTITION BY l.rid) AS but_at,
    lag(dw, 1) OVER w AS d1, lag(dw, 2) OVER w AS d2, lag(dw, 3) OVER w AS d3,
    lag(nw, 1) OVER w AS n1, lag(nw, 2) OVER w AS n2, lag(nw, 3) OVER w AS n3
  FROM looked l JOIN p ON p.rid = l.rid
  WINDOW w AS (PARTITION BY l.rid ORDER BY pos)),
sums AS (SELECT rid, sum({adjust}) AS s FROM ctx GROUP BY rid),
final AS (SELECT p.rid, p.txt, coalesce(round(s.s, 9), 0) AS s FROM p LEFT JOIN sums s ON s.rid = p.rid)
SELECT rid, CASE WHEN txt IS NULL THEN NULL ELSE round(b / sqrt(b * b + 15), 4) END AS rating
FROM (SELECT rid, txt, {punct} AS b FROM final) boosted
"""


SCORE_POST_SENTIMENT_SQL = f"""
WITH {RAW}
SELECT r.tweet_id, s.rating FROM ({sentiment_sql("tweet_text", "raw")}) s JOIN raw r USING (rid)
"""

COMPARE_FORMULA = """
SELECT count(*) AS n, avg(b - a) AS bias, avg(abs(b - a)) AS mae, sqrt(avg((b - a) * (b - a))) AS rmse,
  CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0
       THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS corr,
  count(*) FILTER (WHERE a * b > 0) AS n_same_sign, count(*) FILTER (WHERE a * b < 0) AS n_opposite_sign,
  count(*) FILTER (WHERE a = 0 OR b = 0) AS n_zero
"""

COMPARE_SCORER_VARIANTS_SQL = f"""
WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM raw_posts
                          WHERE tweet_text IS NOT NULL)
{COMPARE_FORMULA}
FROM (SELECT q.rating AS a, f.rating AS b
      FROM ({sentiment_sql("tweet_text", "raw")}) f
      JOIN ({sentiment_sql("tweet_text", "raw", rules=False)}) q USING (rid)) j
"""

TOP_AUTHORS_BY_CANDIDATE_SQL = """
SELECT politician, rank::INTEGER AS rank, user_handle, n_posts FROM (
  SELECT politician, user_handle, n_posts,
         row_number() OVER (PARTITION BY politician ORDER BY n_posts DESC, user_handle NULLS LAST) AS rank
  FROM (SELECT c.politician, r.user_handle, count(*) AS n_posts
        FROM raw_posts r LEFT JOIN candidate_codes c ON r.candidate_id = c.candidate_id
        GROUP BY ALL) g) x
WHERE rank <= 10
"""

BACKFILL_FACTS_FROM_RAW_SQL = f"""
WITH facts AS MATERIALIZED (
  SELECT p.tweet_id, replace(replace(p.text, chr(13), ''), chr(10), '') AS tweet,
         coalesce(p.politician, 'nan') AS given_politician,
         epoch(p.date)::BIGINT AS "timestamp", row_number() OVER () AS rid
  FROM {PREPARED} p)
SELECT f.tweet_id, f.tweet, f.given_politician, f."timestamp", s.rating::FLOAT AS rating,
       d.politician,
       coalesce(translate(f.given_politician, '{UPPER}', '{LOWER}')
                = translate(d.politician, '{UPPER}', '{LOWER}'), false) AS is_correct_politician
FROM facts f JOIN ({sentiment_sql("tweet", "facts")}) s USING (rid)
JOIN ({dominant_sql("tweet", "facts")}) d USING (rid)
"""

AUTHOR_STANCE_PROFILES_SQL = f"""
WITH kept AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM ({DEDUPLICATE_RAW_POSTS_SQL}) d)
SELECT k.user_handle, d.politician, count(*) AS n_posts, avg(s.rating) AS average_rating,
       count(*) FILTER (WHERE s.rating > 0) AS n_positive, count(*) FILTER (WHERE s.rating < 0) AS n_negative,
       min({PARSED_TIME}) AS first_post, max({PARSED_TIME}) AS last_post
FROM kept k JOIN ({dominant_sql("tweet_text", "kept")}) d USING (rid)
JOIN ({sentiment_sql("tweet_text", "kept")}) s USING (rid)
WHERE d.politician IS NOT NULL GROUP BY ALL
"""
