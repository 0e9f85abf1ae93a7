"""The fitted tables agree with pyspark.ml given the same bucket vectors."""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from polarity.functions.hashing import WORD_BUCKETS
from polarity.operators.features import hashed_word_tf, idf_fit
from polarity.plans.bigram import fit_bigram_models
from polarity.plans.corpus import split_rows
from polarity.operators.features import hashed_bigram_tf


def _vectors(tf, rows, size):
    grouped = {}
    for r in tf.collect():
        grouped.setdefault((r["file_name"], r["line_no"]), {})[int(r["bucket"])] = float(r["count"])
    out = []
    for r in rows.collect():
        cells = grouped.get((r["file_name"], r["line_no"]), {})
        out.append((float(r["label"]), SparseVector(size, dict(sorted(cells.items())))))
    return out


def test_naive_bayes_matches_pyspark_ml(spark, sf001):
    train = split_rows(spark, sf001).where(F.col("is_train")).select("file_name", "line_no", "label", "text")
    model = fit_bigram_models(train, 1000)[0]
    data = spark.createDataFrame(_vectors(hashed_bigram_tf(train, 1000), train, 1000), ["label", "features"])
    # pyspark.ml wants class indexes 0..K-1; the training labels here are 0 and 1.
    assert model.labels == [0.0, 1.0]
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(data)
    for i in range(len(model.labels)):
        assert math.isclose(ml.pi[i], model.log_priors[i], rel_tol=1e-9, abs_tol=1e-12)
        theta = ml.theta.toArray()[i]
        assert max(abs(a - b) for a, b in zip(theta, model.log_probs[i])) < 1e-9


def test_idf_matches_pyspark_ml(spark, sf001):
    rows = split_rows(spark, sf001, seed="0", fraction=0.7).where(F.col("is_train")).select(
        "file_name", "line_no", "label", "text")
    tf = hashed_word_tf(rows, WORD_BUCKETS)
    m = rows.count()
    ours = {int(r["bucket"]): r["idf"] for r in idf_fit(tf, m).collect()}
    data = spark.createDataFrame(_vectors(tf, rows, WORD_BUCKETS), ["label", "features"])
    idf = IDF(inputCol="features", outputCol="w").fit(data).idf.toArray()
    assert all(abs(idf[b] - v) < 1e-9 for b, v in ours.items())
    unseen = [b for b in range(0, WORD_BUCKETS, 4099) if b not in ours]
    assert all(abs(idf[b] - math.log(m + 1.0)) < 1e-9 for b in unseen)
