"""Reference SQL (DuckDB dialect) for the feed and stream queries."""

from polarity.plans.model_sql import SAVED_SCORES_CTE

DISTINCT_TEXTS_CTE = """
texts AS (SELECT DISTINCT status_id, text FROM status_feed WHERE text IS NOT NULL)
"""

FILTER_LANGUAGE_SQL = "SELECT status_id, text FROM status_feed WHERE lang = 'en'"

WORD_TOKENS_SQL = "WITH " + DISTINCT_TEXTS_CTE + r""",
toks AS (
  SELECT status_id,
         string_split(regexp_replace(text, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ' ') AS t
  FROM texts
)
SELECT status_id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token FROM toks
"""

CHAR_BIGRAMS_SQL = "WITH " + DISTINCT_TEXTS_CTE + """,
chars AS (
  SELECT status_id, list_filter(string_split(text, ''), lambda c: c <> '') AS c FROM texts
),
grams AS (
  SELECT status_id, CASE WHEN len(c) = 1 THEN [c[1]]
                         ELSE list_transform(range(1, len(c)), lambda i: c[i] || c[i + 1]) END AS g
  FROM chars WHERE len(c) > 0
)
SELECT status_id, (generate_subscripts(g, 1) - 1)::INTEGER AS pos, unnest(g) AS bigram FROM grams
"""

APPROX_TEXT_LENGTH_EXACT_SQL = "WITH " + DISTINCT_TEXTS_CTE + """
SELECT q, quantile_disc(length(text), q) AS length_estimate, max(length(text)) AS max_length
FROM texts, (VALUES (0.5), (0.9), (0.99)) v(q) GROUP BY q
"""

STREAM_SCORES_CTE = """
models AS (SELECT * FROM saved_models WHERE model_id = 1002),
msgs AS (
  SELECT row_number() OVER () AS rid, * FROM status_feed WHERE lang = 'en' AND text IS NOT NULL
),
""" + SAVED_SCORES_CTE

STREAM_CLASSIFIER_SQL = "WITH " + STREAM_SCORES_CTE + """
SELECT x.status_id, x.text, p.prediction FROM msgs x JOIN predicted p USING (rid)
"""

BATCH_SCORE_FEED_SQL = "WITH " + STREAM_SCORES_CTE + """
SELECT x.status_id, x.created_at, x.text, p.prediction FROM msgs x JOIN predicted p USING (rid)
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT DISTINCT status_id, created_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM status_feed WHERE ingested_at - created_at > INTERVAL 2 HOUR
"""

STREAM_USER_SENTIMENT_SQL = """
WITH models AS (SELECT * FROM saved_models WHERE model_id = 1002),
msgs AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT DISTINCT ON (status_id) * FROM status_feed WHERE lang = 'en' AND text IS NOT NULL)
),
""" + SAVED_SCORES_CTE + """
SELECT x.user_id, count(*) FILTER (WHERE p.prediction = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE p.prediction = 0)::BIGINT AS n_negative, count(*)::BIGINT AS n_total
FROM msgs x JOIN predicted p USING (rid) GROUP BY x.user_id
"""

DISTINCT_USERS_PER_HOUR_EXACT_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, count(DISTINCT user_id)::DOUBLE AS users_exact
FROM status_feed WHERE ingested_at - created_at <= INTERVAL 2 HOUR GROUP BY 1
"""
