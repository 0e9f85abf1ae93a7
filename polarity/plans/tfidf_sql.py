"""Reference SQL (DuckDB dialect) for the TF-IDF and word queries."""

from polarity.plans.corpus_sql import CORPUS_FIELDS_CTE

# Characters with the Unicode White_Space property.
WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

WORDS_CTE = CORPUS_FIELDS_CTE + f""",
split AS (
  SELECT *, ('0x' || substr(md5('0:' || doc_key), 1, 8))::BIGINT / 4294967296.0 < 0.7 AS is_train
  FROM parsed
),
words AS (
  SELECT file_name, line_no, label, is_train,
         unnest(string_split(regexp_replace(text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), ' ')) AS w
  FROM split
),
tf AS (
  SELECT file_name, line_no, label, is_train,
         (('0x' || substr(md5(w), 1, 8))::BIGINT % 1048576)::INTEGER AS bucket, count(*) AS cnt
  FROM words GROUP BY ALL
),
m AS (
  SELECT count(*) FILTER (WHERE is_train) AS m_train, count(*) FILTER (WHERE NOT is_train) AS m_test FROM split
),
idf_train AS (
  SELECT bucket, count(*) AS df, ln((any_value(m_train) + 1) / (count(*) + 1)) AS idf
  FROM tf, m WHERE is_train GROUP BY bucket
),
idf_test AS (
  SELECT bucket, count(*) AS df, ln((any_value(m_test) + 1) / (count(*) + 1)) AS idf
  FROM tf, m WHERE NOT is_train GROUP BY bucket
),
w_train AS (
  SELECT tf.*, tf.cnt * i.idf AS weight FROM tf JOIN idf_train i USING (bucket) WHERE tf.is_train
)
"""

HASHED_WORD_TF_SQL = "WITH " + WORDS_CTE + """
SELECT file_name, line_no, bucket, cnt::BIGINT AS count FROM tf
"""

IDF_FIT_SQL = "WITH " + WORDS_CTE + """
SELECT bucket, df::BIGINT AS df, idf, (SELECT m_train FROM m)::BIGINT AS n_docs FROM idf_train
"""

TFIDF_SQL = "WITH " + WORDS_CTE + """
SELECT file_name, line_no, bucket, weight FROM w_train
"""

JOIN_LABELS_FEATURES_SQL = "WITH " + WORDS_CTE + """,
idx AS (
  SELECT file_name, line_no, label, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_idx
  FROM split WHERE is_train
)
SELECT idx.row_idx, idx.label, w.bucket, w.weight FROM idx JOIN w_train w USING (file_name, line_no)
"""


def _tfidf_classifier(test_idf: str, m_col: str) -> str:
    return "WITH " + WORDS_CTE + f""",
classes AS (SELECT label, count(*) AS nd FROM split WHERE is_train GROUP BY label),
sums AS (SELECT label, bucket, sum(weight) AS s FROM w_train GROUP BY label, bucket),
tot AS (SELECT c.label, coalesce(sum(s.s), 0) AS t FROM classes c LEFT JOIN sums s USING (label) GROUP BY c.label),
model AS (
  SELECT c.label, ln((c.nd + 1) / (sum(c.nd) OVER () + count(*) OVER ())) AS log_prior,
         ln(1 / (t.t + 1048576)) AS log_unseen, t.t
  FROM classes c JOIN tot t USING (label)
),
w_test AS (
  SELECT tf.file_name, tf.line_no, tf.bucket,
         tf.cnt * coalesce(i.idf, ln((SELECT {m_col} FROM m) + 1)) AS weight
  FROM tf LEFT JOIN {test_idf} i USING (bucket) WHERE NOT tf.is_train
),
contrib AS (
  SELECT w.file_name, w.line_no, md.label AS cls,
         sum(w.weight * coalesce(ln((s.s + 1) / (md.t + 1048576)), md.log_unseen)) AS ll
  FROM w_test w JOIN model md ON true LEFT JOIN sums s ON s.label = md.label AND s.bucket = w.bucket
  GROUP BY ALL
),
scored AS (
  SELECT x.file_name, x.line_no, x.label, md.label AS cls, md.log_prior + coalesce(c.ll, 0) AS score
  FROM (SELECT * FROM split WHERE NOT is_train) x JOIN model md ON true
  LEFT JOIN contrib c ON c.file_name = x.file_name AND c.line_no = x.line_no AND c.cls = md.label
),
predictions AS (
  SELECT file_name, line_no, label, arg_max(cls, struct_pack(score := score, neg := -cls)) AS prediction
  FROM scored GROUP BY ALL
)
SELECT (SELECT m_train FROM m)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM predictions
"""


TFIDF_CLASSIFIER_SQL = _tfidf_classifier("idf_test", "m_test")
TFIDF_CLASSIFIER_TRAIN_IDF_SQL = _tfidf_classifier("idf_train", "m_train")

TOP_WORDS_PER_CLASS_SQL = "WITH " + CORPUS_FIELDS_CTE + f""",
words AS (
  SELECT label, unnest(string_split(regexp_replace(text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), ' ')) AS word
  FROM parsed
),
counts AS (SELECT label, word, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS rank FROM counts)
SELECT label, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 20
"""

WORD_COUNTS_EXACT_SQL = "WITH " + CORPUS_FIELDS_CTE + f""",
words AS (
  SELECT label, unnest(string_split(regexp_replace(text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), ' ')) AS word
  FROM parsed
)
SELECT label, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY label) AS total
FROM words WHERE word <> '' GROUP BY ALL
"""
