"""The classifier comparison agrees with each classifier's own hold-out figures."""

from __future__ import annotations

import pytest

from polarity.plans.bigram import bigram_classifier
from polarity.plans.comparison import classifier_comparison, paired_counts
from polarity.plans.lemma import lemma_classifier


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_each_classifier(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = {(r["classifier_a"], r["classifier_b"]): r for r in classifier_comparison(spark, data).collect()}
    assert sorted(rows) == [("bigram", "lemma"), ("bigram", "tfidf"), ("lemma", "tfidf")]
    bigram, lemma = bigram_classifier(spark, data, preview=False).first(), lemma_classifier(spark, data).first()
    for row in rows.values():
        assert row["n_both"] + row["n_only_a"] + row["n_only_b"] + row["n_neither"] == bigram["n_test"]
    right = {}
    for (a, b), row in rows.items():
        right.setdefault(a, set()).add(row["n_both"] + row["n_only_a"])
        right.setdefault(b, set()).add(row["n_both"] + row["n_only_b"])
    assert right["bigram"] == {bigram["n_correct"]} and right["lemma"] == {lemma["n_correct"]}
    assert len(right["tfidf"]) == 1


def test_paired_counts(spark):
    votes = spark.createDataFrame([(True, True), (True, False), (False, False), (True, False)], "b boolean, a boolean")
    assert [tuple(r) for r in paired_counts(votes, ("b", "a")).collect()] == [("a", "b", 1, 0, 2, 1)]
    assert [tuple(r) for r in paired_counts(votes.limit(0), ("b", "a")).collect()] == [("a", "b", 0, 0, 0, 0)]
