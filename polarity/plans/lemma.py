"""Naive Bayes on normalized lemmas of the labeled corpus.

Each parsed row's text becomes its normalized lemmas (dictionary base forms
longer than two letters, no stop words, letters only, lower-cased). Terms go
to bucket hash32(term) mod 2^20; the model is the multinomial Naive Bayes of
the bigram classifier with V = 2^20 and smoothing 1, stored sparsely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.hashing import WORD_BUCKETS, word_bucket
from polarity.operators.bayes import fit_weighted_nb, score_sparse
from polarity.operators.normalize import normalize_terms
from polarity.plans.corpus import split_rows
from polarity.session import cut_lineage
from polarity.sources.tables import read_lemma_dictionary, read_stop_words

KEYS = ["file_name", "line_no"]


def lemma_predictions(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Train on the rows with ``is_train`` and predict the others (file_name, line_no, label, text)."""
    rows = rows.withColumn("row_id", F.concat_ws("\u0000", "file_name", F.col("line_no").cast("string")))
    terms = normalize_terms(rows, read_stop_words(spark, data_dir), read_lemma_dictionary(spark, data_dir),
                            id_col="row_id")
    rows = cut_lineage(rows.join(terms, "row_id").select(*KEYS, "label", "is_train", "terms"))
    counts = cut_lineage(
        rows.select(*KEYS, "label", "is_train", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .withColumn("bucket", word_bucket(F.col("term"), WORD_BUCKETS))
        .groupBy(*KEYS, "label", "is_train", "bucket").agg(F.count("*").cast("double").alias("weight")))
    classes, weights = fit_weighted_nb(rows.where(F.col("is_train")).select("label"),
                                       counts.where(F.col("is_train")).select("label", "bucket", "weight"),
                                       WORD_BUCKETS, 1.0)
    test = rows.where(~F.col("is_train")).select(*KEYS, "label")
    return score_sparse(test, counts.where(~F.col("is_train")).select(*KEYS, "bucket", "weight"),
                        classes, weights, KEYS, WORD_BUCKETS)


def lemma_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of Naive Bayes over lemma buckets (80/20 split, seed '11')."""
    rows = split_rows(spark, data_dir)
    n_train = rows.where(F.col("is_train")).count()
    return (lemma_predictions(spark, data_dir, rows)
            .agg(F.count("*").alias("n_test"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
            .select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
                    F.col("n_correct").cast("bigint"),
                    F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy")))
