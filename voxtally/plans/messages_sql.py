"""DuckDB SQL stating what the topic jobs return."""

_FIELDS = """
(SELECT "partition", "offset", key, value, try(decode(value)) AS txt FROM post_messages) m"""

DECODE_POST_MESSAGES_SQL = f"""
SELECT "partition", "offset", try(decode(key)) AS post_key,
       string_split(txt, ',')[1] AS timestamp_str, string_split(txt, ',')[2] AS tweet,
       string_split(txt, ',')[3] AS given_politician
FROM {_FIELDS} WHERE txt IS NOT NULL AND len(string_split(txt, ',')) = 3
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'invalid_utf8'
            ELSE 'field_count' END AS reason,
       CASE WHEN txt IS NOT NULL THEN len(string_split(txt, ','))::INTEGER END AS n_fields,
       value AS raw
FROM {_FIELDS} WHERE value IS NULL OR txt IS NULL OR len(string_split(txt, ',')) <> 3
"""

DAILY_ARRIVAL_LATENESS_SQL = """
WITH posts AS (
  SELECT key, value, try_strptime(string_split(txt, ',')[1], '%Y-%m-%d %H:%M:%S')::DATE AS day, min("timestamp") AS arrived
  FROM (SELECT *, try(decode(value)) AS txt FROM post_messages) m
  WHERE txt IS NOT NULL AND len(string_split(txt, ',')) = 3
    AND regexp_full_match(string_split(txt, ',')[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  GROUP BY ALL),
counts AS (SELECT day, (arrived::DATE - day)::INTEGER AS days_late, count(*) AS n_posts FROM posts
           WHERE day IS NOT NULL GROUP BY ALL)
SELECT c.day, c.days_late, c.n_posts, sum(d.n_posts) FILTER (WHERE d.days_late <= c.days_late) / sum(d.n_posts) AS arrived_share
FROM counts c JOIN counts d ON c.day = d.day GROUP BY ALL
"""
