"""Bounds, ranking quality and near repeats against plain versions. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.operators.evaluation import accuracy_bounds, area_under_curve, class_margin
from polarity.operators.set_similarity import CROWD, _rarest_first, _to_compare, with_similar
from polarity.plans import holdout, holdout_sql, words
from polarity.plans.bigram import fit_bigram_models
from tests.compare import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (holdout.ranking_quality, holdout_sql.RANKING_QUALITY_SQL), (holdout.leak_free_holdout, holdout_sql.LEAK_FREE_HOLDOUT_SQL),
    (words.word_collocations, holdout_sql.WORD_COLLOCATIONS_SQL)], ids=["ranking", "leaks", "collocations"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, folder):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_bounds_are_those_of_resampled_rows():
    rows = np.repeat([1, 0], [180, 60])
    means = [np.random.default_rng(k).choice(rows, 240).mean() for k in range(4000)]
    low, high = accuracy_bounds(240, 180)
    assert abs(low - np.quantile(means, 0.025)) < 0.01 and abs(high - np.quantile(means, 0.975)) < 0.01
    assert accuracy_bounds(240, 180) == (low, high) and low < 0.75 < high
    assert accuracy_bounds(5, 5) == (1.0, 1.0) and accuracy_bounds(5, 0) == (0.0, 0.0)


def test_interval_of_the_classifier(spark, sf001):
    n, accuracy, low, high = holdout.accuracy_interval(spark, sf001).first()
    error = (accuracy * (1 - accuracy) / n) ** 0.5
    assert abs(low - (accuracy - 1.96 * error)) < 0.4 * error + 1 / n and abs(high - (accuracy + 1.96 * error)) < 0.4 * error + 1 / n


def test_area_counts_every_pair(spark):
    pick = random.Random(2)
    rows = [(pick.choice([1.0, 0.0, 2.0]), pick.randint(0, 6) / 2) for _ in range(300)]
    found = area_under_curve(spark.createDataFrame(rows, "label double, v double").repartition(5), "v", F.col("label") == 1.0).first()
    good, bad = [v for label, v in rows if label == 1], [v for label, v in rows if label != 1]
    assert tuple(found)[:2] == (len(good), len(bad))
    assert abs(found.auc - sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / len(good) / len(bad)) < 1e-12
    one_side = spark.createDataFrame([(1.0, 0.5)], "label double, v double")
    assert tuple(area_under_curve(one_side, "v", F.col("label") == 1.0).first()) == (1, 0, None)
    assert tuple(area_under_curve(one_side.limit(0), "v", F.col("label") == 1.0).first()) == (0, 0, None)


def test_margin_is_against_all_other_classes(spark):
    rows = spark.createDataFrame([("good", 1.0), ("bad", 0.0), ("meh", 2.0)], "text string, label double")
    model = fit_bigram_models(rows)[0]
    scores = spark.createDataFrame([([-700.0, -900.0, -701.0],)], "s array<double>")
    assert abs(scores.select(class_margin(model, 1.0, F.col("s"))).first()[0] - (-900 + 700 - np.log(1 + np.exp(-1)))) < 1e-9
    assert scores.select(class_margin(model, 7.0, F.col("s"))).first()[0] == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_no_similar_pair_is_missed(spark, threshold):
    pick = random.Random(int(threshold * 10))
    common, rare = list("abcde"), [f"r{k}" for k in range(40)]
    base = [sorted(set(pick.sample(common, pick.randint(0, 5)) + pick.sample(rare, pick.randint(0, 12)))) for _ in range(60)]
    near = [sorted(set(pick.choice(base)) ^ set(pick.sample(rare, pick.randint(0, 3)))) for _ in range(200)]
    own, others = near + [[], ["a"]], base + [["a", "zz"]]
    rows = spark.createDataFrame(list(enumerate(own)), "id int, words array<string>")
    found = sorted(r.id for r in with_similar(rows, spark.createDataFrame([(w,) for w in others], "words array<string>"), threshold).collect())
    alike = lambda a, b: a == b or len({*a} & {*b}) / len({*a} | {*b}) >= threshold
    assert found == [k for k, words_ in enumerate(own) if any(alike(words_, other) for other in others)]


def test_sets_that_share_one_word_are_not_all_compared(spark):
    """Each of 200 words is in about 200 of the 4,000 sets; comparing all that share one takes over 100,000 comparisons."""
    pick = random.Random(5)
    rows = [(k, k % 2, sorted(pick.sample([f"w{n}" for n in range(200)], 10))) for k in range(4000)]
    groups = _to_compare(_rarest_first(spark.createDataFrame(rows, "id long, other int, words array<string>")), 0.8)
    sizes = groups.groupBy("key").agg(F.count_if(F.col("id") % 2 == 0).alias("a"), F.count_if(F.col("id") % 2 == 1).alias("b")).collect()
    assert 0 < sum(r.a * r.b for r in sizes) < 50_000 and all(min(r.a, r.b) <= CROWD for r in sizes)
