"""Confidence bounds, ranking quality and a test of association."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.operators.bayes import PackedModel
from polarity.operators.indexing import running_total

RESAMPLES = 10_000


def accuracy_bounds(n_rows: int, n_correct: int, level: float = 0.95, resamples: int = RESAMPLES, seed: int = 11) -> tuple[float, float]:
    """Bootstrap interval of an accuracy: the middle ``level`` of the accuracies of random resamples.

    Of n rows drawn with replacement, the number of right ones is binomial, so
    a resample needs the two counts and none of the rows.
    """
    share = n_correct / n_rows
    drawn = np.random.default_rng(seed).binomial(n_rows, share, resamples) / n_rows
    low, high = np.quantile(drawn, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
    return min(float(low), share), max(float(high), share)


def class_margin(model: PackedModel, label: float, scores: Column) -> Column:
    """Log odds of ``label`` against all other classes together, from the scores in label order.

    0 if the model lacks the label or has no other one.
    """
    if label not in model.labels or len(model.labels) < 2:
        return F.lit(0.0)
    place = model.labels.index(label)
    own, others = F.get(scores, place), F.filter(scores, lambda _, k: k != place)
    best = F.array_max(others)
    return own - best - F.log(F.aggregate(others, F.lit(0.0), lambda total, s: total + F.exp(s - best)))


def area_under_curve(rows: DataFrame, value: str, positive: Column) -> DataFrame:
    """n_positive, n_negative and auc: the share of pairs of a positive and a negative row in which the positive one has the higher ``value``.

    Pairs with equal values count half; auc is NULL without such pairs. Rows
    are first counted by value, and the counts add up over a distributed sort.
    """
    counts = rows.groupBy(value).agg(F.count_if(positive).alias("p"), F.count_if(~positive).alias("q"))
    ranked = running_total(counts, value, "q", "below")
    whole = "decimal(38,0)"
    wins = F.sum(F.col("p").cast(whole) * (2 * F.col("below") + F.col("q")).cast("decimal(20,0)"))
    return (ranked.agg(F.coalesce(F.sum("p"), F.lit(0)).alias("n_positive"), F.coalesce(F.sum("q"), F.lit(0)).alias("n_negative"), wins.cast("double").alias("wins"))
            .select("n_positive", "n_negative", F.try_divide("wins", 2.0 * F.col("n_positive") * F.col("n_negative")).alias("auc")))


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """How far two events are from independent: 2 * sum of O * ln(O / E) over the four cells.

    Of ``total`` trials, ``first`` and ``second`` had one of the events and
    ``both`` had the two. Empty cells add 0.
    """
    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)

    return 2 * (cell(both, first, second) + cell(first - both, first, total - second)
                + cell(second - both, total - first, second) + cell(total - first - second + both, total - first, total - second))
