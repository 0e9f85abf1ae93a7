"""The bigram, TF-IDF and lemma classifiers compared row by row on one hold-out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.features import with_bigram_buckets
from polarity.operators.splits import train_test_split
from polarity.plans.bigram import NUM_BUCKETS, fit_bigram_models
from polarity.plans.corpus import parse_once
from polarity.plans.lemma import lemma_predictions
from polarity.plans.tfidf import tfidf_predictions
from polarity.session import new_run_dir

KEYS = ["file_name", "line_no"]
CLASSIFIERS = ("bigram", "lemma", "tfidf")


def classifier_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many hold-out rows both, one or neither of each two classifiers get right.

    All three train on the bigram classifier's 80% split of one parsed corpus.
    The TF-IDF classifier weights test rows by the training IDF. Writes, under
    ``out_dir/right``, whether each classifier is right on each test row.
    """
    out = out_dir or new_run_dir(spark, "classifier_comparison")
    rows = train_test_split(parse_once(spark, data_dir, out))
    model = fit_bigram_models(rows.where(F.col("is_train")))[0]
    predictions = {
        "bigram": model.score(with_bigram_buckets(rows.where(~F.col("is_train")), NUM_BUCKETS)),
        "lemma": lemma_predictions(spark, data_dir, rows),
        "tfidf": tfidf_predictions(spark, rows, "train", f"{out}/tfidf"),
    }
    for name, scored in predictions.items():
        right = (F.col("prediction") == F.col("label")).alias("is_right")
        scored.select(*KEYS, right).write.parquet(f"{out}/right/classifier={name}")
    votes = spark.read.parquet(f"{out}/right").groupBy(*KEYS).agg(
        *[F.bool_or((F.col("classifier") == name) & F.col("is_right")).alias(name) for name in CLASSIFIERS])
    return paired_counts(votes, CLASSIFIERS)


def paired_counts(votes: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per pair of boolean columns: rows where both, only one or neither is true."""
    pairs = list(combinations(sorted(names), 2))
    cases = {"n_both": lambda a, b: a & b, "n_only_a": lambda a, b: a & ~b,
             "n_only_b": lambda a, b: ~a & b, "n_neither": lambda a, b: ~a & ~b}
    counts = votes.agg(*[F.count_if(case(F.col(a), F.col(b))).alias(f"{a}_{b}_{name}")
                         for a, b in pairs for name, case in cases.items()])
    found = F.inline(F.array(*[
        F.struct(F.lit(a).alias("classifier_a"), F.lit(b).alias("classifier_b"),
                 *[F.col(f"{a}_{b}_{name}").alias(name) for name in cases]) for a, b in pairs]))
    return counts.select(found)
