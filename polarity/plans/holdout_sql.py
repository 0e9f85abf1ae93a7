"""Reference SQL (DuckDB dialect) for the views of the hold-out and the collocations."""

from polarity.plans.corpus_sql import CORPUS_FIELDS_CTE, bigram_predictions_cte
from polarity.plans.tfidf_sql import WHITE_SPACE

_WORDS = f"string_split(regexp_replace(text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), ' ')"

RANKING_QUALITY_SQL = "WITH " + bigram_predictions_cte() + """,
margins AS (
  SELECT file_name, line_no, label,
         round(sum(score) FILTER (WHERE class_label = 1) - sum(score) FILTER (WHERE class_label <> 1), 6) AS v
  FROM scored GROUP BY ALL
),
sides AS (SELECT label = 1 AS positive, v, count(*) AS n FROM margins GROUP BY ALL)
SELECT (SELECT count(*) FROM margins WHERE label = 1)::BIGINT AS n_positive,
       (SELECT count(*) FROM margins WHERE label <> 1)::BIGINT AS n_negative,
       sum(p.n * q.n * CASE WHEN p.v > q.v THEN 1.0 WHEN p.v = q.v THEN 0.5 ELSE 0 END)::DOUBLE / sum(p.n * q.n) AS auc
FROM sides p, sides q WHERE p.positive AND NOT q.positive
"""

LEAK_FREE_HOLDOUT_SQL = "WITH " + bigram_predictions_cte() + f""",
sets AS (SELECT file_name, line_no, is_train, list_distinct(list_filter({_WORDS}, lambda w: w <> '')) AS w FROM split),
train_sets AS (SELECT DISTINCT list_sort(w) AS w FROM sets WHERE is_train),
test_sets AS (SELECT DISTINCT list_sort(w) AS w FROM sets WHERE NOT is_train),
leaked AS (
  SELECT DISTINCT a.w FROM test_sets a, train_sets b
  WHERE a.w = b.w OR len(list_intersect(a.w, b.w)) / (len(a.w) + len(b.w) - len(list_intersect(a.w, b.w))) >= 0.8
),
flagged AS (
  SELECT p.prediction = p.label AS correct, list_sort(s.w) IN (SELECT w FROM leaked) AS leaked
  FROM predictions p JOIN sets s USING (file_name, line_no)
)
SELECT count(*)::BIGINT AS n_test, count(*) FILTER (WHERE leaked)::BIGINT AS n_leaked,
       count(*) FILTER (WHERE correct AND NOT leaked)::BIGINT AS n_correct,
       count(*) FILTER (WHERE correct AND NOT leaked) / nullif(count(*) FILTER (WHERE NOT leaked), 0) AS accuracy
FROM flagged
"""

WORD_COLLOCATIONS_SQL = "WITH " + CORPUS_FIELDS_CTE + f""",
words AS (SELECT label, list_filter({_WORDS}, lambda w: w <> '') AS w FROM parsed),
pairs AS (
  SELECT label, p.a AS a, p.b AS b, count(*) AS n
  FROM (SELECT label, unnest(list_transform(range(1, len(w)), lambda i: struct_pack(a := w[i], b := w[i + 1]))) AS p FROM words)
  GROUP BY ALL
),
cells AS (
  SELECT *, (sum(n) OVER (PARTITION BY label, a))::DOUBLE AS fa, (sum(n) OVER (PARTITION BY label, b))::DOUBLE AS fb,
         (sum(n) OVER (PARTITION BY label))::DOUBLE AS t
  FROM pairs
),
scored AS (
  SELECT label, a, b, n, round(2 * (n * ln(n * t / (fa * fb))
         + CASE WHEN fa > n THEN (fa - n) * ln((fa - n) * t / (fa * (t - fb))) ELSE 0 END
         + CASE WHEN fb > n THEN (fb - n) * ln((fb - n) * t / ((t - fa) * fb)) ELSE 0 END
         + CASE WHEN t - fa - fb + n > 0 THEN (t - fa - fb + n) * ln((t - fa - fb + n) * t / ((t - fa) * (t - fb))) ELSE 0 END), 6) AS score
  FROM cells WHERE n * t > fa * fb
)
SELECT label, rank::INTEGER AS rank, a AS word_a, b AS word_b, n::BIGINT AS n, score
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY score DESC, a, b) AS rank FROM scored) WHERE rank <= 20
"""
