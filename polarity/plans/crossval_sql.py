"""Reference SQL (DuckDB dialect) for the folder-corpus queries."""

DOCS_CTE = r"""
docs AS (
  SELECT path, CASE WHEN regexp_extract(path, '^file:/corpora/reviews/(pos|neg)/[^/]+$', 1) = 'pos'
                    THEN 1.0 ELSE 0.0 END AS label, length, content
  FROM review_files WHERE regexp_matches(path, '^file:/corpora/reviews/(pos|neg)/[^/]+$')
),
hist AS (
  SELECT path, term, count(*) AS n
  FROM (SELECT path, unnest(regexp_extract_all(hex(content), '..')) AS term FROM docs) GROUP BY ALL
),
lens AS (SELECT path, octet_length(content) AS len FROM docs)
"""

HASH_FOLDS_CTE = """
assign AS (
  SELECT i.iteration, d.path, d.label,
         (('0x' || substr(md5('cv:' || d.path), 1, 8))::BIGINT % 3)::INTEGER AS segment
  FROM docs d, (SELECT range::INTEGER AS iteration FROM range(3)) i
),
assigned AS (SELECT *, segment <> (iteration + 2) % 3 AS is_train FROM assign)
"""

CONTIGUOUS_CTE = """
positioned AS (
  SELECT path, label, row_number() OVER (PARTITION BY label ORDER BY path) - 1 AS pos,
         count(*) OVER (PARTITION BY label) AS n
  FROM docs
),
cuts AS (
  SELECT DISTINCT i.iteration, p.label, p.n,
         ('0x' || substr(md5('x:' || i.iteration || ':' || CAST(p.label AS INTEGER)), 1, 8))::BIGINT % (p.n + 1) AS x
  FROM positioned p, (SELECT range::INTEGER AS iteration FROM range(3)) i
),
cuts2 AS (
  SELECT *, x + ('0x' || substr(md5('y:' || iteration || ':' || CAST(label AS INTEGER)), 1, 8))::BIGINT
                 % (n - x + 1) AS y
  FROM cuts
),
assigned AS (
  SELECT c.iteration, p.path, p.label,
         (CASE WHEN p.pos < c.x THEN 0 WHEN p.pos < c.y THEN 1 ELSE 2 END)::INTEGER AS segment,
         (CASE WHEN p.pos < c.x THEN 0 WHEN p.pos < c.y THEN 1 ELSE 2 END) <> (c.iteration + 2) % 3 AS is_train
  FROM positioned p JOIN cuts2 c USING (label)
)
"""

KFOLD_CTE = """
assign AS (
  SELECT i.iteration, d.path, d.label,
         (('0x' || substr(md5('cv:' || d.path), 1, 8))::BIGINT % 5)::INTEGER AS segment
  FROM docs d, (SELECT range::INTEGER AS iteration FROM range(5)) i
),
assigned AS (SELECT *, segment <> iteration AS is_train FROM assign)
"""

# Count model per round, strict decisions and the per-class report.
ROUNDS_CTE = """
rounds AS (SELECT DISTINCT iteration FROM assigned),
grid AS (SELECT r.iteration, l.label FROM rounds r, (VALUES (0.0), (1.0)) l(label)),
tsum AS (
  SELECT a.iteration, a.label, h.term, sum(h.n) AS s
  FROM assigned a JOIN hist h USING (path) WHERE a.is_train GROUP BY ALL
),
tot AS (SELECT iteration, label, sum(s) AS t, count(*) AS v FROM tsum GROUP BY ALL),
ndocs AS (SELECT iteration, label, count(*) AS nd FROM assigned WHERE is_train GROUP BY ALL),
cls AS (
  SELECT g.iteration, g.label, coalesce(nd, 0) AS nd, coalesce(t, 0) AS t, coalesce(v, 0) AS v
  FROM grid g LEFT JOIN ndocs USING (iteration, label) LEFT JOIN tot USING (iteration, label)
),
cls2 AS (
  SELECT *, CASE WHEN nd > 0 THEN ln(nd / sum(nd) OVER (PARTITION BY iteration)) ELSE '-inf'::DOUBLE END AS lp,
         1.0 / (t + v + 1) AS unk
  FROM cls
),
test AS (SELECT iteration, path, label FROM assigned WHERE NOT is_train),
tscore AS (
  SELECT t.iteration, t.path, c.label AS cls, sum(h.n * ln(coalesce((ts.s + 1) / (c.t + c.v + 1), c.unk))) AS ll
  FROM test t JOIN hist h USING (path) JOIN cls2 c ON c.iteration = t.iteration
  LEFT JOIN tsum ts ON ts.iteration = t.iteration AND ts.label = c.label AND ts.term = h.term
  GROUP BY ALL
),
scored AS (
  SELECT t.iteration, t.path, t.label, c.label AS cls, c.lp + coalesce(s.ll, 0) AS score
  FROM test t JOIN cls2 c USING (iteration)
  LEFT JOIN tscore s ON s.iteration = t.iteration AND s.path = t.path AND s.cls = c.label
),
judged AS (
  SELECT iteration, path, label,
         coalesce(max(score) FILTER (WHERE cls = label) > max(score) FILTER (WHERE cls <> label), false) AS correct
  FROM scored GROUP BY ALL
),
report AS (
  SELECT g.iteration, g.label, coalesce(nd.nd, 0)::BIGINT AS n_train,
         (SELECT count(*) FROM judged j WHERE j.iteration = g.iteration AND j.label = g.label)::BIGINT AS n_test,
         (SELECT count(*) FROM judged j WHERE j.iteration = g.iteration AND j.label = g.label AND j.correct)::BIGINT
           AS n_correct
  FROM grid g LEFT JOIN ndocs nd USING (iteration, label)
),
per_round AS (
  SELECT iteration, sum(n_train)::BIGINT AS n_train, sum(n_test)::BIGINT AS n_test,
         CASE WHEN min(n_train) > 0 THEN sum(n_correct) END::BIGINT AS n_correct
  FROM report GROUP BY iteration
),
acc AS (
  SELECT *, CASE WHEN n_test > 0 THEN 100.0 * n_correct / n_test END AS accuracy FROM per_round
)
"""

CLASS_REPORT_SQL = "WITH " + DOCS_CTE + "," + CONTIGUOUS_CTE + "," + ROUNDS_CTE + """
SELECT iteration, label, n_train, n_test, n_correct FROM report
"""

CROSS_VALIDATE_SQL = "WITH " + DOCS_CTE + "," + CONTIGUOUS_CTE + "," + ROUNDS_CTE + """
SELECT iteration, n_train, n_test, n_correct, accuracy, avg(accuracy) OVER () AS mean_accuracy FROM acc
"""

HASH_FOLD_CROSS_VALIDATE_SQL = "WITH " + DOCS_CTE + "," + HASH_FOLDS_CTE + "," + ROUNDS_CTE + """
SELECT iteration, n_train, n_test, n_correct, accuracy, avg(accuracy) OVER () AS mean_accuracy FROM acc
"""

KFOLD_CROSS_VALIDATE_SQL = "WITH " + DOCS_CTE + "," + KFOLD_CTE + "," + ROUNDS_CTE + """
SELECT iteration AS fold, n_train, n_test, n_correct, accuracy, avg(accuracy) OVER () AS mean_accuracy FROM acc
"""

CONTIGUOUS_SPLIT_SQL = "WITH " + DOCS_CTE + "," + CONTIGUOUS_CTE + """
SELECT iteration, path, label, segment, is_train FROM assigned
"""

FOLD_ROTATION_SQL = "WITH " + DOCS_CTE + "," + HASH_FOLDS_CTE + """
SELECT iteration, path, label, segment, is_train FROM assigned
"""

SCAN_LABELED_FOLDERS_SQL = "WITH " + DOCS_CTE + """
SELECT path, label, length, content FROM docs
"""

BYTE_TOKENS_SQL = "WITH " + DOCS_CTE + """
SELECT path, (generate_subscripts(b, 1) - 1)::BIGINT AS pos, unnest(b) AS byte
FROM (SELECT path, regexp_extract_all(hex(content), '..') AS b FROM docs)
"""

DOC_TERM_COUNTS_SQL = "WITH " + DOCS_CTE + """
SELECT h.path, d.label, h.term, h.n::BIGINT AS n FROM hist h JOIN docs d USING (path)
"""

CLASS_TERM_COUNTS_SQL = "WITH " + DOCS_CTE + "," + HASH_FOLDS_CTE + """
SELECT a.label, h.term, sum(h.n)::BIGINT AS n
FROM assigned a JOIN hist h USING (path) WHERE a.iteration = 0 AND a.is_train GROUP BY ALL
"""

CLASS_TOTALS_SQL = "WITH " + DOCS_CTE + "," + HASH_FOLDS_CTE + """,
train AS (SELECT * FROM assigned WHERE iteration = 0 AND is_train),
sums AS (SELECT t.label, h.term, sum(h.n) AS s FROM train t JOIN hist h USING (path) GROUP BY ALL)
SELECT l.label,
       (SELECT count(*) FROM train t WHERE t.label = l.label)::BIGINT AS n_docs,
       coalesce((SELECT sum(s) FROM sums s WHERE s.label = l.label), 0)::BIGINT AS total_terms,
       (SELECT count(*) FROM sums s WHERE s.label = l.label)::BIGINT AS distinct_terms
FROM (VALUES (0.0), (1.0)) l(label)
"""

# Count model fitted on every document.
ALL_DOCS_MODEL_CTE = DOCS_CTE + """,
sums AS (SELECT d.label, h.term, sum(h.n) AS s FROM docs d JOIN hist h USING (path) GROUP BY ALL),
cls AS (
  SELECT d.label, count(*) AS nd,
         coalesce((SELECT sum(s) FROM sums s WHERE s.label = d.label), 0) AS t,
         (SELECT count(*) FROM sums s WHERE s.label = d.label) AS v
  FROM docs d GROUP BY d.label
),
cls2 AS (SELECT *, nd / sum(nd) OVER () AS prior, 1.0 / (t + v + 1) AS unk FROM cls),
probs AS (SELECT s.label, s.term, (s.s + 1) / (c.t + c.v + 1) AS prob FROM sums s JOIN cls2 c USING (label)),
doc_scores AS (
  SELECT d.path, d.label, c.label AS class_label,
         ln(c.prior) + coalesce((SELECT sum(h.n * ln(coalesce(p.prob, c.unk)))
                                 FROM hist h LEFT JOIN probs p ON p.term = h.term AND p.label = c.label
                                 WHERE h.path = d.path), 0) AS score
  FROM docs d, cls2 c
)
"""

CLASS_PRIORS_SQL = "WITH " + ALL_DOCS_MODEL_CTE + """
SELECT label, nd::BIGINT AS n_docs, prior FROM cls2
"""

SMOOTHED_LIKELIHOODS_SQL = "WITH " + ALL_DOCS_MODEL_CTE + """
SELECT label, term, prob FROM probs
UNION ALL
SELECT label, NULL AS term, unk AS prob FROM cls2
"""

LOOKUP_WITH_UNKNOWN_SQL = "WITH " + ALL_DOCS_MODEL_CTE + """
SELECT h.path, h.term, c.label, coalesce(p.prob, c.unk) AS prob, p.prob IS NULL AS is_unknown
FROM hist h JOIN cls2 c ON true LEFT JOIN probs p ON p.term = h.term AND p.label = c.label
"""

LOG_SCORES_SQL = "WITH " + ALL_DOCS_MODEL_CTE + """
SELECT path, label, class_label, score FROM doc_scores
"""

STRICT_DECISION_SQL = "WITH " + ALL_DOCS_MODEL_CTE + """
SELECT path, label, max(score) FILTER (WHERE class_label = label) AS own_score,
       max(score) FILTER (WHERE class_label <> label) AS best_other,
       coalesce(max(score) FILTER (WHERE class_label = label)
                > max(score) FILTER (WHERE class_label <> label), false) AS correct
FROM doc_scores GROUP BY path, label
"""
