"""Reference SQL (DuckDB dialect) for the sweep, posterior and saved-model queries."""

from polarity.plans.corpus_sql import CORPUS_FIELDS_CTE, bigram_predictions_cte

SWEEP_SMOOTHINGS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)
SWEEP_WIDTHS = (100, 1000, 10000, 100000)


def _sweep_part(width: int, lam: float, key: str) -> str:
    return ("(WITH " + bigram_predictions_cte(width, lam) + f"""
SELECT {key} AS param, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions)""")


SMOOTHING_SWEEP_SQL = "SELECT param AS smoothing, n_test, n_correct, accuracy FROM (" + " UNION ALL ".join(
    _sweep_part(1000, lam, f"{float(lam)!r}::DOUBLE") for lam in SWEEP_SMOOTHINGS) + ")"

FEATURE_WIDTH_SWEEP_SQL = ("SELECT param::INTEGER AS num_features, n_test, n_correct, accuracy FROM ("
                           + " UNION ALL ".join(_sweep_part(w, 1.0, str(w)) for w in SWEEP_WIDTHS) + ")")

CLASS_POSTERIORS_SQL = "WITH " + bigram_predictions_cte() + """,
best AS (
  SELECT file_name, line_no, max(score) AS m, sum(1) AS k FROM scored GROUP BY file_name, line_no
),
norm AS (
  SELECT s.file_name, s.line_no, sum(exp(s.score - b.m)) AS z
  FROM scored s JOIN best b USING (file_name, line_no) GROUP BY s.file_name, s.line_no
)
SELECT p.file_name, p.line_no, p.label, p.prediction, 1.0 / n.z AS probability
FROM predictions p JOIN norm n USING (file_name, line_no)
"""

# Bigram buckets of any text under the width of the saved model it is scored by.
SAVED_SCORES_CTE = """
units AS (
  SELECT *, flatten(list_transform(
           list_filter(string_split(text, ''), lambda c: c <> ''),
           lambda c: CASE WHEN unicode(c) > 65535
                          THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                          ELSE [unicode(c)] END)) AS u
  FROM msgs
),
scored AS (
  SELECT x.*, m.model_id, m.label AS class_label,
         m.log_prior + coalesce(list_sum(list_transform(
           CASE WHEN len(x.u) = 0 THEN []::INTEGER[]
                WHEN len(x.u) = 1 THEN [x.u[1] % m.num_features]
                ELSE list_transform(range(1, len(x.u)), lambda i: (31 * x.u[i] + x.u[i + 1]) % m.num_features) END,
           lambda b: m.log_likelihood[b + 1])), 0) AS score
  FROM units x JOIN models m ON true
),
predicted AS (
  SELECT rid, model_id, arg_max(class_label, struct_pack(score := score, neg := -class_label)) AS prediction
  FROM scored GROUP BY rid, model_id
)
"""

NB_PREDICT_SQL = "WITH " + CORPUS_FIELDS_CTE + """,
models AS (SELECT * FROM saved_models WHERE model_id = 1002),
msgs AS (SELECT row_number() OVER () AS rid, * FROM parsed),
""" + SAVED_SCORES_CTE + """
SELECT x.file_name, x.line_no, x.label, p.prediction FROM msgs x JOIN predicted p USING (rid)
"""

SAVED_MODEL_ACCURACY_SQL = "WITH " + CORPUS_FIELDS_CTE + """,
models AS (SELECT * FROM saved_models),
msgs AS (SELECT row_number() OVER () AS rid, * FROM parsed),
""" + SAVED_SCORES_CTE + """
SELECT p.model_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE p.prediction = x.label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE p.prediction = x.label) / count(*) AS accuracy
FROM predicted p JOIN msgs x USING (rid) GROUP BY p.model_id
"""

COMPARE_SAVED_MODELS_SQL = """
WITH models AS (SELECT * FROM saved_models WHERE model_id IN (1001, 1002)),
msgs AS (
  SELECT row_number() OVER () AS rid, status_id, text
  FROM (SELECT DISTINCT status_id, text FROM status_feed WHERE lang = 'en' AND text IS NOT NULL)
),
""" + SAVED_SCORES_CTE + """,
pairs AS (
  SELECT rid, max(prediction) FILTER (WHERE model_id = 1001) AS prediction_a,
         max(prediction) FILTER (WHERE model_id = 1002) AS prediction_b
  FROM predicted GROUP BY rid
)
SELECT prediction_a, prediction_b, count(*)::BIGINT AS n_statuses FROM pairs GROUP BY 1, 2
"""

INDICATIVE_BUCKETS_SQL = """
WITH cells AS (
  SELECT label, unnest(log_likelihood) AS lp, generate_subscripts(log_likelihood, 1) - 1 AS bucket
  FROM saved_models WHERE model_id = 1002
),
ratios AS (
  SELECT bucket, max(lp) FILTER (WHERE label = 1) - max(lp) FILTER (WHERE label = 0) AS log_ratio
  FROM cells GROUP BY bucket
),
ranked AS (
  SELECT 1.0 AS label, row_number() OVER (ORDER BY log_ratio DESC, bucket) AS rank, bucket, log_ratio FROM ratios
  UNION ALL
  SELECT 0.0 AS label, row_number() OVER (ORDER BY log_ratio ASC, bucket) AS rank, bucket, log_ratio FROM ratios
)
SELECT label, rank::INTEGER AS rank, bucket::INTEGER AS bucket, log_ratio FROM ranked WHERE rank <= 20
"""

LOAD_MODEL_SQL = """
SELECT label, (generate_subscripts(log_likelihood, 1) - 1)::INTEGER AS bucket, log_prior,
       unnest(log_likelihood) AS log_prob, num_features, smoothing
FROM saved_models WHERE model_id = 1002
"""
