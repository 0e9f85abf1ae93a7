"""Reference SQL (DuckDB dialect) for the reports on the scored feed."""

from polarity.plans.model_sql import SAVED_SCORES_CTE

SCORED_MESSAGES_CTE = """
models AS (SELECT * FROM saved_models WHERE model_id IN (1002, 1003)),
msgs AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT DISTINCT ON (status_id) * FROM status_feed WHERE lang = 'en' AND text IS NOT NULL)
),
""" + SAVED_SCORES_CTE

MODEL_DRIFT_SQL = "WITH " + SCORED_MESSAGES_CTE + """,
pairs AS (SELECT rid, min(prediction) = max(prediction) AS agree FROM predicted GROUP BY rid)
SELECT created_at::DATE AS day, count(*)::BIGINT AS n_statuses, count(*) FILTER (WHERE agree)::BIGINT AS n_agree,
       count(*) FILTER (WHERE agree) / count(*) AS agreement
FROM msgs JOIN pairs USING (rid) GROUP BY 1
"""

HASHTAG_SENTIMENT_SQL = "WITH " + SCORED_MESSAGES_CTE + r""",
uses AS (
  SELECT DISTINCT rid, created_at::DATE AS day, lower(unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag
  FROM msgs
),
counted AS (
  SELECT day, hashtag, count(*)::BIGINT AS n_statuses, count(*) FILTER (WHERE prediction = 1)::BIGINT AS n_positive,
         count(*) FILTER (WHERE prediction = 0)::BIGINT AS n_negative
  FROM uses JOIN predicted USING (rid) WHERE model_id = 1002 GROUP BY 1, 2
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_statuses DESC, hashtag))::INTEGER AS rank, hashtag,
       n_statuses, n_positive, n_negative
FROM counted QUALIFY rank <= 20
"""

REPOST_REACH_SQL = "WITH " + SCORED_MESSAGES_CTE + """,
reposts AS (SELECT DISTINCT status_id, user_id, repost_of FROM status_feed WHERE repost_of IS NOT NULL)
SELECT m.status_id, any_value(p.prediction) AS prediction, count(*)::BIGINT AS n_reposts,
       count(DISTINCT r.user_id)::BIGINT AS n_users
FROM msgs m JOIN predicted p USING (rid) JOIN reposts r ON r.repost_of = m.status_id
WHERE p.model_id = 1002 GROUP BY m.status_id
"""

STREAM_LATE_ARRIVALS_BY_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*)::BIGINT AS n_statuses,
       count(*) FILTER (WHERE ingested_at - created_at > INTERVAL 2 HOUR)::BIGINT AS n_late
FROM (SELECT DISTINCT status_id, created_at, ingested_at FROM status_feed) GROUP BY 1
"""
