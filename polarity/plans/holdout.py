"""What the bigram classifier's hold-out accuracy is worth.

Training rows, test rows and predictions are those of the bigram classifier;
each job looks at them in another way and leaves the model as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.text import word_tokens
from polarity.operators.evaluation import accuracy_bounds, area_under_curve, class_margin
from polarity.operators.features import with_bigram_buckets
from polarity.operators.set_similarity import with_similar, word_set
from polarity.plans.bigram import fit_bigram_models, summarize_accuracy
from polarity.plans.corpus import split_rows
from polarity.session import new_run_dir

LEAK_THRESHOLD = 0.8


def _scored_holdout(rows: DataFrame) -> DataFrame:
    """Test rows with their prediction and the log odds of label 1; without training rows the prediction is NULL."""
    model = fit_bigram_models(rows.where("is_train"))[0]
    return model.score(with_bigram_buckets(rows.where("not is_train"), model.num_features)).withColumn("margin", F.round(class_margin(model, 1.0, F.col("scores")), 6))


def leak_free_holdout(spark: SparkSession, data_dir: str, threshold: float = LEAK_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Accuracy without the test rows whose words nearly repeat those of a training row.

    A test row is leaked if its set of words reaches ``threshold`` with that of
    at least one training row, whatever their labels. Writes ``out_dir/rows``
    (every row, parsed once for all later steps), ``out_dir/holdout`` and
    ``out_dir/leaked`` (file_name, line_no). Returns n_test, n_leaked,
    n_correct and accuracy, both over the rows that are left.
    """
    out = out_dir or new_run_dir(spark, "leak_free_holdout")
    (split_rows(spark, data_dir).select("file_name", "line_no", "label", "text", "is_train", word_set(word_tokens(F.col("text"))).alias("words"))
     .write.mode("errorifexists").parquet(f"{out}/rows"))
    rows = spark.read.parquet(f"{out}/rows")
    (_scored_holdout(rows).select("file_name", "line_no", "words", F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).alias("correct"))
     .write.mode("errorifexists").parquet(f"{out}/holdout"))
    test = spark.read.parquet(f"{out}/holdout")
    leaked = with_similar(test, rows.where("is_train").select("words"), threshold)
    leaked.select("file_name", "line_no", "correct").write.mode("errorifexists").parquet(f"{out}/leaked")
    right = F.count_if("correct")
    left_out = spark.read.parquet(f"{out}/leaked").agg(F.count("*").alias("n_leaked"), right.alias("n_leaked_correct"))
    # Two tables of one row each.
    both = test.agg(F.count("*").alias("n_test"), right.alias("n_all_correct")).join(left_out)
    n_correct = F.col("n_all_correct") - F.col("n_leaked_correct")
    return both.select("n_test", "n_leaked", n_correct.alias("n_correct"),
                       F.try_divide(n_correct.cast("double"), F.col("n_test") - F.col("n_leaked")).alias("accuracy"))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out accuracy with its 95% bootstrap bounds: n_test, accuracy, lower, upper.

    The last three are NULL without test rows. The bounds depend only on the
    two counts, so they repeat however the rows are ordered or partitioned.
    """
    found = summarize_accuracy(_scored_holdout(split_rows(spark, data_dir))).first()
    bounds = (found.accuracy, *accuracy_bounds(found.n_test, found.n_correct)) if found.n_test else (None,) * 3
    return spark.createDataFrame([(found.n_test, *bounds)], "n_test long, accuracy double, lower double, upper double")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve on the hold-out: n_positive (label 1), n_negative (all others), auc."""
    scored = _scored_holdout(split_rows(spark, data_dir)).select("label", "margin")
    return area_under_curve(scored, "margin", F.col("label") == 1.0)
