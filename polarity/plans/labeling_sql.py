"""Reference SQL (DuckDB dialect) for retraining, emoticon labels, the labeling queue and suspect labels."""

from polarity.plans.corpus_sql import BIGRAM_UNITS_CTE, CORPUS_FIELDS_CTE, bigram_predictions_cte
from polarity.plans.model_sql import SAVED_SCORES_CTE

RETRAIN_AND_PROMOTE_SQL = "WITH " + bigram_predictions_cte() + """,
trained AS (
  SELECT (SELECT coalesce(max(model_id), 0) + 1 FROM saved_models) AS model_id, true AS is_new,
         count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct
  FROM predictions
),
saved AS (
  WITH models AS (
    SELECT * FROM saved_models
    WHERE model_id = (SELECT arg_max(model_id, struct_pack(t := saved_at, id := model_id)) FROM saved_models)
  ),
  msgs AS (SELECT row_number() OVER () AS rid, * FROM split WHERE NOT is_train),
""" + SAVED_SCORES_CTE + """
  SELECT (SELECT max(model_id) FROM models) AS model_id, false AS is_new,
         count(*) AS n_test, count(*) FILTER (WHERE p.prediction = x.label) AS n_correct
  FROM predicted p JOIN msgs x USING (rid)
),
both_models AS (SELECT * FROM trained UNION ALL SELECT * FROM saved)
SELECT model_id::BIGINT AS model_id, is_new, n_test::BIGINT AS n_test, n_correct::BIGINT AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy,
       is_new = ((SELECT n_correct FROM trained) > (SELECT n_correct FROM saved)) AS in_use
FROM both_models
"""

# The labeled corpus is the test side and the messages are the training side of one bigram model.
_EMOTICON_SPLIT = """
messages AS (
  SELECT DISTINCT ON (status_id) status_id, text FROM status_feed WHERE lang = 'en' AND text IS NOT NULL
),
marked AS (
  SELECT *, contains(text, ':)') OR contains(text, ':D') OR contains(text, '<3') AS good,
         contains(text, ':(') OR contains(text, ':''(') AS bad
  FROM messages
),
split AS (
  SELECT file_name, line_no, doc_key, label, source, text, false AS is_train FROM parsed
  UNION ALL
  SELECT 'feed', status_id, '', good::INTEGER::DOUBLE, '', regexp_replace(text, ':\\)|:D|<3|:\\(|:''\\(', '', 'g'), true
  FROM marked WHERE good <> bad
),
"""

_PREDICTIONS = bigram_predictions_cte()

TRAIN_FROM_EMOTICONS_SQL = ("WITH " + CORPUS_FIELDS_CTE + "," + _EMOTICON_SPLIT + _PREDICTIONS[_PREDICTIONS.index("units AS ("):] + """
SELECT (SELECT count(*) FROM split WHERE is_train AND label = 1)::BIGINT AS n_positive,
       (SELECT count(*) FROM split WHERE is_train AND label = 0)::BIGINT AS n_negative,
       count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0) AS accuracy
FROM predictions
""")

# The texts of lines read with CSV quoting are passed in as the view quoted_rows.
LABELING_QUEUE_SQL = """
WITH models AS (SELECT * FROM saved_models WHERE model_id = 1002),
msgs AS (
  SELECT min(status_id) AS rid, text FROM status_feed
  WHERE lang = 'en' AND text IS NOT NULL AND repost_of IS NULL
    AND text NOT IN (SELECT text FROM quoted_rows WHERE text IS NOT NULL)
  GROUP BY text
),
""" + SAVED_SCORES_CTE + """,
margins AS (
  SELECT rid, round(max(score) - min(score), 6) AS margin FROM scored GROUP BY rid
)
SELECT row_number() OVER (ORDER BY margin, rid)::INTEGER AS rank, rid AS status_id, text, prediction, margin
FROM margins JOIN predicted USING (rid) JOIN msgs USING (rid) QUALIFY rank <= 1000
"""

SUSPECT_LABELS_SQL = "WITH " + CORPUS_FIELDS_CTE + """,
split AS (
  SELECT *, floor(5 * (('0x' || substr(md5('11:' || doc_key), 1, 8))::BIGINT / 4294967296.0))::INTEGER AS fold FROM parsed
),
""" + BIGRAM_UNITS_CTE.replace("{width}", "1000") + """,
folds AS (SELECT range AS held_out FROM range(0, 5)),
classes AS (
  SELECT held_out, label, count(*) AS n FROM split JOIN folds ON fold <> held_out GROUP BY ALL
),
priors AS (
  SELECT held_out, label, ln((n + 1) / (sum(n) OVER (PARTITION BY held_out) + count(*) OVER (PARTITION BY held_out))) AS log_prior
  FROM classes
),
occurrences AS (SELECT file_name, line_no, fold, label, unnest(buckets) AS bucket FROM bucketed),
counts AS (
  SELECT held_out, label, bucket, count(*) AS s FROM occurrences JOIN folds ON fold <> held_out GROUP BY ALL
),
totals AS (
  SELECT held_out, p.label, coalesce(sum(s), 0) AS t FROM priors p LEFT JOIN counts c USING (held_out, label) GROUP BY ALL
),
weights AS (
  SELECT t.held_out, t.label, g.bucket, ln((coalesce(c.s, 0) + 1) / (t.t + 1000)) AS log_prob
  FROM totals t CROSS JOIN (SELECT range AS bucket FROM range(0, 1000)) g
  LEFT JOIN counts c ON c.held_out = t.held_out AND c.label = t.label AND c.bucket = g.bucket
),
sums AS (
  SELECT o.file_name, o.line_no, w.label AS class_label, sum(log_prob) AS s
  FROM occurrences o JOIN weights w ON w.held_out = o.fold AND w.bucket = o.bucket GROUP BY ALL
),
scored AS (
  SELECT r.file_name, r.line_no, r.label, p.label AS class_label, p.log_prior + coalesce(s.s, 0) AS score
  FROM split r JOIN priors p ON p.held_out = r.fold
  LEFT JOIN sums s ON s.file_name = r.file_name AND s.line_no = r.line_no AND s.class_label = p.label
),
shares AS (
  SELECT file_name, line_no, label, exp(score - max(score) OVER one_row) AS share, class_label, score FROM scored
  WINDOW one_row AS (PARTITION BY file_name, line_no)
)
SELECT file_name, line_no, label, arg_max(class_label, struct_pack(score := score, neg := -class_label)) AS prediction, 1 / sum(share) AS probability
FROM shares GROUP BY file_name, line_no, label HAVING prediction <> label AND probability >= 0.95
"""
