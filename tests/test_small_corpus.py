"""Exact scores on a ten-document corpus for the three Naive Bayes variants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from polarity.functions.hashing import WORD_BUCKETS
from polarity.operators import count_model
from polarity.operators.bayes import fit_weighted_nb, score_sparse
from polarity.operators.features import tfidf, with_bigram_buckets
from polarity.plans.bigram import fit_bigram_models
from polarity.plans.tfidf import fitted_idf, word_tf

TRAIN = [("good day", 1.0), ("so good", 1.0), ("good fun", 1.0), ("bad day", 0.0), ("so sad", 0.0)]
TEST = [("good", 1.0), ("bad", 0.0), ("sad day", 0.0), ("", 0.0), ("zzz", 1.0)]
# Expected class-0 and class-1 scores per test text, in TEST order.
BIGRAM = [(-21.603384, -17.183406), (-12.605247, -14.414732), (-37.507439, -38.946909),
          (-0.847298, -0.559616), (-14.684688, -14.414732)]
TFIDF_TEST_IDF = [(-16.077302, -14.915254), (-15.262927, -15.789620), (-29.914413, -30.441107),
                  (-16.077302, -15.789620), (-16.077302, -15.789620)]
TFIDF_TRAIN_IDF = [(-6.468239, -5.857855), (-15.262927, -15.789620), (-24.506986, -25.033679),
                   (-25.686364, -25.398683), (-25.686364, -25.398683)]
BYTES = [(-10.321792, -7.461652), (-6.584122, -8.787322), (-13.792399, -17.817590),
         (-0.916291, -0.510826), (-10.049858, -11.089907)]


def _rows(spark):
    data = [("f", i, t, lab, True) for i, (t, lab) in enumerate(TRAIN)]
    data += [("f", 100 + i, t, lab, False) for i, (t, lab) in enumerate(TEST)]
    return spark.createDataFrame(data, "file_name string, line_no long, text string, label double, is_train boolean")


def _assert_scores(rows, expected):
    for r, (s0, s1) in zip(rows, expected):
        assert math.isclose(r["scores"][0], s0, abs_tol=1e-6), (r, s0)
        assert math.isclose(r["scores"][1], s1, abs_tol=1e-6), (r, s1)


def test_bigram_model_scores(spark):
    rows = _rows(spark)
    model = fit_bigram_models(rows.where("is_train"), 1000)[0]
    assert [round(math.exp(p) * 7, 6) for p in model.log_priors] == [3.0, 4.0]
    scored = model.score(with_bigram_buckets(rows.where(~F.col("is_train")), 1000)).orderBy("line_no").collect()
    _assert_scores(scored, BIGRAM)
    assert [r["prediction"] for r in scored] == [1.0, 0.0, 0.0, 1.0, 1.0]


@pytest.mark.parametrize("mode,expected", [("self", TFIDF_TEST_IDF), ("train", TFIDF_TRAIN_IDF)])
def test_tfidf_model_scores(spark, mode, expected):
    rows = _rows(spark)
    train, test = rows.where("is_train"), rows.where(~F.col("is_train"))
    idf_train, m_train = fitted_idf(train)
    weights = tfidf(word_tf(train), idf_train, m_train)
    classes, observed = fit_weighted_nb(train.select("label"), weights.select("label", "bucket", "weight"),
                                        WORD_BUCKETS, 1.0)
    idf, m = (idf_train, m_train) if mode == "train" else fitted_idf(test)
    test_weights = tfidf(word_tf(test), idf, m).select("file_name", "line_no", "bucket", "weight")
    scored = score_sparse(test.select("file_name", "line_no", "label"), test_weights, classes, observed,
                          ["file_name", "line_no"], WORD_BUCKETS).orderBy("line_no").collect()
    _assert_scores(scored, expected)


def _byte_scores(spark, train, test):
    docs = [(f"p{i}", lab, bytearray(t.encode()), True) for i, (t, lab) in enumerate(train)]
    docs += [(f"q{i}", lab, bytearray(t.encode()), False) for i, (t, lab) in enumerate(test)]
    df = spark.createDataFrame(docs, "path string, label double, content binary, is_train boolean")
    df = df.withColumn("iteration", F.lit(0))
    hist = (df.select("path", F.explode_outer(F.regexp_extract_all(F.hex("content"), F.lit(".."), 0)).alias("term"))
            .where(F.col("term").isNotNull()).groupBy("path", "term").agg(F.count("*").alias("n")))
    tr = df.where("is_train")
    classes, terms = count_model.fit(tr.select("iteration", "path", "label").join(hist, "path").drop("path"),
                                     tr.select("iteration", "label"), df.select("iteration").distinct())
    te = df.where(~F.col("is_train"))
    test_docs = te.select("iteration", "path", "label", F.octet_length("content").cast("long").alias("length"))
    scored = count_model.scores(test_docs, te.select("iteration", "path").join(hist, "path"), classes, terms)
    return count_model.strict_correct(scored).orderBy("path").collect()


def test_byte_count_model_scores(spark):
    rows = _byte_scores(spark, TRAIN, TEST)
    for r, (s0, s1) in zip(rows, BYTES):
        assert math.isclose(r["score_0"], s0, abs_tol=1e-6) and math.isclose(r["score_1"], s1, abs_tol=1e-6)
    assert sum(r["correct"] for r in rows) == 3


def test_ties(spark):
    rows = _rows(spark).limit(0).unionByName(spark.createDataFrame(
        [("f", 1, "ab", 0.0, True), ("f", 2, "ab", 1.0, True), ("f", 3, "ab", 1.0, False)],
        "file_name string, line_no long, text string, label double, is_train boolean"))
    model = fit_bigram_models(rows.where("is_train"), 1000)[0]
    assert model.score(with_bigram_buckets(rows.where(~F.col("is_train")), 1000)).first()["prediction"] == 0.0
    judged = _byte_scores(spark, [("ab", 0.0), ("ab", 1.0)], [("ab", 0.0), ("ab", 1.0)])
    assert [r["correct"] for r in judged] == [False, False]
