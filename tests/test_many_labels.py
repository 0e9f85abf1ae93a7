"""Models with more classes than any fixed number of columns would hold."""

from __future__ import annotations

from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import fit_bigram_models


def test_seventy_labels(spark):
    texts = [(chr(0x4E00 + k) * 4, float(k)) for k in range(70)]
    rows = spark.createDataFrame(texts, "text string, label double")
    model = fit_bigram_models(rows, 1000)[0]
    scored = model.score(with_bigram_buckets(rows, 1000)).collect()
    assert all(row["prediction"] == row["label"] for row in scored)
