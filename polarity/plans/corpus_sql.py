"""Reference SQL (DuckDB dialect) for the labeled-corpus queries.

Each constant states what one query returns, over tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
Spark results with them.
"""

# Lines without one trailing carriage return and without header lines, then
# the comma-split fields of every kept line.
CORPUS_FIELDS_CTE = r"""
lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM post_lines
),
header AS (
  SELECT value FROM lines WHERE line_no = 1 ORDER BY file_name LIMIT 1
),
kept AS (
  SELECT * FROM lines WHERE value IS DISTINCT FROM (SELECT value FROM header)
),
fielded AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS fields,
         regexp_replace(string_split(value, ',')[2], '^\s+|\s+$', '', 'g') AS label_text
  FROM kept
),
judged AS (
  SELECT *, CASE WHEN len(fields) < 4 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(label_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_label'
                 ELSE 'ok' END AS status
  FROM fielded
),
parsed AS (
  SELECT file_name, line_no, fields[1] AS doc_key, CAST(label_text AS DOUBLE) AS label,
         fields[3] AS source, fields[4] AS text
  FROM judged WHERE status = 'ok'
)
"""

DROP_HEADER_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, value FROM kept
"""

PARSE_LABELED_ROWS_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, doc_key, label, source, text FROM parsed
"""

PARSE_REJECTS_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, value, status AS reason FROM judged WHERE status <> 'ok'
"""

LABEL_NAMES_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, label,
       CASE WHEN label = 1 THEN 'positive' ELSE 'negative' END AS label_name
FROM parsed
"""

TRAIN_TEST_SPLIT_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, doc_key,
       ('0x' || substr(md5('11:' || doc_key), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS is_train
FROM parsed
"""

ROW_INDEX_SQL = "WITH " + CORPUS_FIELDS_CTE + """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_idx
FROM parsed
"""

CORPUS_VALIDATION_REPORT_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM post_lines
),
header AS (SELECT value FROM lines WHERE line_no = 1 ORDER BY file_name LIMIT 1),
fielded AS (
  SELECT *, value = (SELECT value FROM header) AS is_header, string_split(value, ',') AS fields,
         regexp_replace(string_split(value, ',')[2], '^\s+|\s+$', '', 'g') AS label_text,
         row_number() OVER (PARTITION BY file_name, value ORDER BY line_no) AS nth
  FROM lines
),
judged AS (
  SELECT *, CASE WHEN is_header THEN 'header'
                 WHEN len(fields) < 4 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(label_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_label'
                 ELSE 'ok' END AS status
  FROM fielded
)
SELECT file_name,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE status = 'header')::BIGINT AS n_header,
       count(*) FILTER (WHERE status = 'too_few_fields')::BIGINT AS n_too_few_fields,
       count(*) FILTER (WHERE status = 'bad_label')::BIGINT AS n_bad_label,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_accepted,
       count(*) FILTER (WHERE status = 'ok' AND TRY_CAST(label_text AS DOUBLE) = 1)::BIGINT AS n_positive,
       count(*) FILTER (WHERE status = 'ok' AND TRY_CAST(label_text AS DOUBLE) = 0)::BIGINT AS n_negative,
       count(*) FILTER (WHERE status = 'ok' AND TRY_CAST(label_text AS DOUBLE) NOT IN (0, 1))::BIGINT
         AS n_other_label,
       count(*) FILTER (WHERE status <> 'header' AND nth > 1)::BIGINT AS n_repeated
FROM judged GROUP BY file_name
"""

# UTF-16 code units of every parsed text and the bucket of each adjacent pair.
BIGRAM_UNITS_CTE = """
units AS (
  SELECT *, flatten(list_transform(
           list_filter(string_split(text, ''), lambda c: c <> ''),
           lambda c: CASE WHEN unicode(c) > 65535
                          THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                          ELSE [unicode(c)] END)) AS u
  FROM split
),
bucketed AS (
  SELECT *, CASE WHEN len(u) = 0 THEN []::INTEGER[]
                 WHEN len(u) = 1 THEN [u[1] % {width}]
                 ELSE list_transform(range(1, len(u)), lambda i: (31 * u[i] + u[i + 1]) % {width}) END
            AS buckets
  FROM units
)
"""

# Hold-out evaluation of the bigram classifier for one width and smoothing.
BIGRAM_PREDICTIONS_CTE = """
split AS (
  SELECT *, ('0x' || substr(md5('11:' || doc_key), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS is_train
  FROM parsed
),
""" + BIGRAM_UNITS_CTE + """,
classes AS (
  SELECT label, count(*) AS n_docs FROM bucketed WHERE is_train GROUP BY label
),
priors AS (
  SELECT label, n_docs,
         ln((n_docs + {lam}) / (sum(n_docs) OVER () + count(*) OVER () * {lam})) AS log_prior
  FROM classes
),
occ AS (
  SELECT label, b AS bucket, count(*) AS s
  FROM (SELECT label, unnest(buckets) AS b FROM bucketed WHERE is_train) GROUP BY label, b
),
totals AS (
  SELECT c.label, coalesce(sum(o.s), 0) AS t FROM classes c LEFT JOIN occ o USING (label) GROUP BY c.label
),
weights AS (
  SELECT t.label, g.bucket, ln((coalesce(o.s, 0) + {lam}) / (t.t + {width} * {lam})) AS log_prob
  FROM totals t CROSS JOIN (SELECT range AS bucket FROM range(0, {width})) g
  LEFT JOIN occ o ON o.label = t.label AND o.bucket = g.bucket
),
test AS (SELECT * FROM bucketed WHERE NOT is_train),
test_occ AS (
  SELECT file_name, line_no, unnest(buckets) AS bucket FROM test
),
sums AS (
  SELECT o.file_name, o.line_no, w.label, sum(w.log_prob) AS s
  FROM test_occ o JOIN weights w USING (bucket) GROUP BY o.file_name, o.line_no, w.label
),
scored AS (
  SELECT t.file_name, t.line_no, t.label, t.source, t.text, t.doc_key, p.label AS class_label,
         p.log_prior + coalesce(s.s, 0) AS score
  FROM test t CROSS JOIN priors p
  LEFT JOIN sums s ON s.file_name = t.file_name AND s.line_no = t.line_no AND s.label = p.label
),
predictions AS (
  SELECT file_name, line_no, label, source, text, doc_key,
         arg_max(class_label, struct_pack(score := score, neg := -class_label)) AS prediction
  FROM scored GROUP BY file_name, line_no, label, source, text, doc_key
)
"""


def bigram_predictions_cte(width: int = 1000, lam: float = 1.0) -> str:
    """The shared CTE chain for one bigram model (width buckets, smoothing lam)."""
    return (CORPUS_FIELDS_CTE + "," + BIGRAM_PREDICTIONS_CTE).replace(
        "{width}", str(int(width))).replace("{lam}", repr(float(lam)))


BIGRAM_CLASSIFIER_SQL = "WITH " + bigram_predictions_cte() + """
SELECT (SELECT count(*) FROM split WHERE is_train)::BIGINT AS n_train,
       count(*)::BIGINT AS n_test,
       (SELECT count(*) FROM judged WHERE status <> 'ok')::BIGINT AS n_rejected,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM predictions
"""

CONFUSION_MATRIX_SQL = "WITH " + bigram_predictions_cte() + """
SELECT label, prediction, count(*)::BIGINT AS n FROM predictions GROUP BY label, prediction
"""

ACCURACY_BY_SOURCE_SQL = "WITH " + bigram_predictions_cte() + """
SELECT source, count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE prediction = label)::BIGINT AS n_correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY source
"""

FILTER_CORRECT_SQL = "WITH " + bigram_predictions_cte() + """
SELECT file_name, line_no, label, prediction, text FROM predictions WHERE prediction = label
"""

PREDICTION_PREVIEW_SQL = "WITH " + bigram_predictions_cte() + """
SELECT file_name, line_no, text,
       CASE WHEN label = 1 THEN 'positive' ELSE 'negative' END AS actual,
       CASE WHEN prediction = 1 THEN 'positive' ELSE 'negative' END AS predicted
FROM predictions ORDER BY file_name, line_no LIMIT 10
"""

NB_TRAIN_SQL = "WITH " + bigram_predictions_cte() + """
SELECT w.label, w.bucket::INTEGER AS bucket, p.n_docs::BIGINT AS n_docs, p.log_prior, w.log_prob
FROM weights w JOIN priors p USING (label)
"""

HASHED_BIGRAM_TF_SQL = "WITH " + CORPUS_FIELDS_CTE + """,
split AS (SELECT * FROM parsed),
""" + BIGRAM_UNITS_CTE.replace("{width}", "1000") + """
SELECT file_name, line_no, bucket::INTEGER AS bucket, count(*)::BIGINT AS count
FROM (SELECT file_name, line_no, unnest(buckets) AS bucket FROM bucketed)
GROUP BY file_name, line_no, bucket
"""

BUCKET_COLLISIONS_SQL = "WITH " + CORPUS_FIELDS_CTE + """,
split AS (SELECT * FROM parsed),
""" + BIGRAM_UNITS_CTE.replace("{width}", "1000") + """,
grams AS (
  SELECT unnest(CASE WHEN len(u) = 0 THEN []
                     WHEN len(u) = 1 THEN [struct_pack(bucket := u[1] % 1000, gram := -1 - u[1]::BIGINT)]
                     ELSE list_transform(range(1, len(u)),
                          lambda i: struct_pack(bucket := (31 * u[i] + u[i + 1]) % 1000,
                                                gram := u[i]::BIGINT * 65536 + u[i + 1])) END) AS g
  FROM units
)
SELECT g.bucket::INTEGER AS bucket, count(DISTINCT g.gram)::BIGINT AS n_bigrams,
       count(*)::BIGINT AS n_occurrences
FROM grams GROUP BY g.bucket
"""
