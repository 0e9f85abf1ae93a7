"""Pipeline B: Naive Bayes on hashed word TF-IDF, split 70/30.

Words are the text trimmed of outer white space and split at every single
space; each word goes to bucket hash32(word) mod 2^20. Term counts are
weighted by a smoothed IDF fitted on the training rows. By default the test
rows are weighted by an IDF fitted on the test rows themselves, as the
original experiment did; ``idf_from='train'`` is the corrected option that
scores new data the way a saved model would.

The 2^20-bucket model is scored by a join on bucket (see
:func:`polarity.operators.bayes.score_sparse`); only observed buckets are
stored, with one unseen-bucket probability per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.hashing import WORD_BUCKETS
from polarity.operators.bayes import score_sparse, weighted_nb_from_sums
from polarity.operators.features import exploded_counts, with_idf, with_word_counts
from polarity.operators.features import hashed_word_tf as _hashed_word_tf
from polarity.operators.features import idf_fit as _idf_fit
from polarity.operators.features import tfidf as _tfidf
from polarity.operators.indexing import ordered_positions
from polarity.operators.splits import train_test_split
from polarity.plans.corpus import TFIDF_SEED, TFIDF_TRAIN_FRACTION, parse_once, parsed_rows, split_rows
from polarity.session import new_run_dir

KEYS = ["file_name", "line_no"]


def tfidf_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with ``is_train`` for the 70/30 split (seed text '0')."""
    return split_rows(spark, data_dir, seed=TFIDF_SEED, fraction=TFIDF_TRAIN_FRACTION)


def word_tf(rows: DataFrame) -> DataFrame:
    """(file_name, line_no, label, bucket, count) for the given rows."""
    return _hashed_word_tf(rows, WORD_BUCKETS, key_cols=("file_name", "line_no", "label"))


def hashed_word_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw word counts per parsed row in 2^20 buckets."""
    return _hashed_word_tf(parsed_rows(spark, data_dir), WORD_BUCKETS)


def _side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    rows = tfidf_split(spark, data_dir)
    return rows.where(F.col("is_train") if side == "train" else ~F.col("is_train"))


def fitted_idf(rows: DataFrame) -> tuple[DataFrame, int]:
    """IDF fitted on ``rows`` and the number of rows it was fitted on."""
    m = rows.count()
    return _idf_fit(word_tf(rows), m), m


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF over the training rows: bucket, df, idf, n_docs."""
    idf, _ = fitted_idf(_side(spark, data_dir, "train"))
    return idf


def tfidf(spark: SparkSession, data_dir: str, rows: str = "train", idf_from: str = "train") -> DataFrame:
    """TF-IDF weights of the chosen side, with the IDF of the training rows or of the side itself."""
    chosen = _side(spark, data_dir, rows)
    basis = chosen if idf_from == "self" else _side(spark, data_dir, "train")
    idf, m = fitted_idf(basis)
    return _tfidf(word_tf(chosen), idf, m).select(*KEYS, "bucket", "weight")


def join_labels_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels joined to TF-IDF weights by row number, the labeled points of training.

    Training rows are numbered 0.. by file_name, line_no; the labels and the
    weights each carry the number and are joined on it.
    """
    train = _side(spark, data_dir, "train")
    idf, m = fitted_idf(train)
    indexed = ordered_positions(train.select(*KEYS, "label"), KEYS, out_col="row_idx")
    labels = indexed.select("row_idx", "label")
    weights = (_tfidf(word_tf(train), idf, m)
               .join(indexed.select(*KEYS, "row_idx"), KEYS)
               .select("row_idx", "bucket", "weight"))
    return labels.join(weights, "row_idx").select("row_idx", "label", "bucket", "weight")


def bucket_idf(stats: DataFrame, n_rows: int) -> DataFrame:
    """IDF from per-class bucket statistics (bucket, df) over ``n_rows`` rows: bucket, df, idf, n_docs."""
    return with_idf(stats.groupBy("bucket").agg(F.sum("df").alias("df")), n_rows)


def tfidf_predictions(spark: SparkSession, rows: DataFrame, idf_from: str, out: str) -> DataFrame:
    """Train on the rows with ``is_train`` and predict the others (file_name, line_no, label, text).

    Writes the word counts, the training IDF and the model (classes and
    observed weights) under ``out``. Words are counted once, inside their row.
    A single aggregation per side, class and bucket then gives both IDFs and
    the weighted sums, because a bucket's weights sum to its count times its IDF.
    """
    (with_word_counts(rows).select(*KEYS, "label", "is_train", "counts")
     .write.mode("errorifexists").parquet(f"{out}/counts"))
    rows = spark.read.parquet(f"{out}/counts")
    sizes = rows.groupBy("is_train", "label").agg(F.count("*").alias("n")).collect()
    m_train = sum(r["n"] for r in sizes if r["is_train"])
    m_test = sum(r["n"] for r in sizes if not r["is_train"])
    class_docs = spark.createDataFrame([(float(r["label"]), int(r["n"])) for r in sizes if r["is_train"]],
                                       "label double, n_docs long")
    (exploded_counts(rows, ["is_train", "label"], "counts").groupBy("is_train", "label", "bucket")
     .agg(F.count("*").alias("df"), F.sum("count").alias("n"))
     .write.mode("errorifexists").parquet(f"{out}/bucket_stats"))
    stats = spark.read.parquet(f"{out}/bucket_stats")
    train_stats = stats.where(F.col("is_train"))
    bucket_idf(train_stats, m_train).write.mode("errorifexists").parquet(f"{out}/idf")
    idf_train = spark.read.parquet(f"{out}/idf")
    sums = (train_stats.join(idf_train.select("bucket", "idf"), "bucket")
            .select("label", "bucket", (F.col("n") * F.col("idf")).alias("s")))
    classes, weights = weighted_nb_from_sums(class_docs, sums, WORD_BUCKETS, 1.0)
    classes.write.mode("errorifexists").parquet(f"{out}/model_classes")
    weights.write.mode("errorifexists").parquet(f"{out}/model_weights")
    classes = spark.read.parquet(f"{out}/model_classes")
    weights = spark.read.parquet(f"{out}/model_weights")
    if idf_from == "train":
        idf_test, m_idf = idf_train, m_train
    else:
        idf_test, m_idf = bucket_idf(stats.where(~F.col("is_train")), m_test), m_test
    test = rows.where(~F.col("is_train"))
    test_weights = _tfidf(exploded_counts(test, KEYS, "counts"), idf_test, m_idf).select(*KEYS, "bucket", "weight")
    return score_sparse(test.select(*KEYS, "label"), test_weights, classes, weights, KEYS, WORD_BUCKETS)


def evaluate_tfidf(spark: SparkSession, data_dir: str, idf_from: str = "self",
                   out_dir: str | None = None) -> DataFrame:
    """Fit on the training rows, score the test rows, return the one-row summary.

    Writes the rejected lines and what :func:`tfidf_predictions` writes under
    ``out_dir``. The corpus is parsed once.
    """
    out = out_dir or new_run_dir(spark, "tfidf_classifier")
    rows = train_test_split(parse_once(spark, data_dir, out), seed=TFIDF_SEED, fraction=TFIDF_TRAIN_FRACTION)
    scored = tfidf_predictions(spark, rows, idf_from, out)
    m_train = spark.read.parquet(f"{out}/counts").where(F.col("is_train")).count()
    return (scored.agg(F.count("*").alias("n_test"),
                       F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
            .select(F.lit(m_train).cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"),
                    F.col("n_correct").cast("bigint"),
                    F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy")))


def tfidf_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF classifier with the test rows' own IDF."""
    return evaluate_tfidf(spark, data_dir, idf_from="self", out_dir=out_dir)


def tfidf_classifier_train_idf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF classifier with test rows weighted by the training IDF (saved with the model)."""
    return evaluate_tfidf(spark, data_dir, idf_from="train", out_dir=out_dir)
