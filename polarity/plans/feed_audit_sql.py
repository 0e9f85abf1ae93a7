"""Reference SQL (DuckDB dialect) for the audits of the feed."""

from polarity.plans.model_sql import SAVED_SCORES_CTE

SCORE_WITH_MODEL_IN_FORCE_SQL = """
WITH versions AS (SELECT model_id, max(saved_at) AS saved_at FROM saved_models GROUP BY model_id),
arrived AS (
  SELECT DISTINCT ON (status_id) status_id, ingested_at, text FROM status_feed WHERE lang = 'en' AND text IS NOT NULL
),
dated AS (
  SELECT a.*, (SELECT arg_max(model_id, struct_pack(t := saved_at, id := model_id)) FROM versions v
               WHERE v.saved_at <= a.ingested_at) AS in_force
  FROM arrived a
),
models AS (SELECT * FROM saved_models),
msgs AS (SELECT row_number() OVER () AS rid, * FROM dated WHERE in_force IS NOT NULL),
""" + SAVED_SCORES_CTE + """
SELECT d.status_id, d.in_force AS model_id, p.prediction
FROM dated d LEFT JOIN msgs m USING (status_id) LEFT JOIN predicted p ON p.rid = m.rid AND p.model_id = d.in_force
"""

REPOST_CHAINS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT status_id, repost_of FROM status_feed),
walk AS (
  SELECT status_id, repost_of AS target, 1 AS depth, [status_id] AS seen FROM nodes WHERE repost_of IS NOT NULL
  UNION ALL
  SELECT w.status_id, n.repost_of, w.depth + 1, list_append(w.seen, w.target)
  FROM walk w JOIN nodes n ON n.status_id = w.target WHERE n.repost_of IS NOT NULL AND NOT list_contains(w.seen, w.target)
),
last AS (SELECT status_id, arg_max(target, depth) AS target, max(depth) AS depth, arg_max(seen, depth) AS seen FROM walk GROUP BY status_id),
judged AS (
  SELECT l.*, CASE WHEN list_contains(l.seen, l.target) THEN 'circular' WHEN n.status_id IS NULL THEN 'broken' ELSE 'complete' END AS outcome
  FROM last l LEFT JOIN nodes n ON n.status_id = l.target
)
SELECT status_id, outcome, CASE WHEN outcome <> 'circular' THEN target END AS first_id,
       CASE WHEN outcome <> 'circular' THEN depth END::BIGINT AS depth
FROM judged
"""
