"""Pipeline A: hashed character-bigram Naive Bayes on labeled CSV lines.

Parse the lines, split 80/20 by a seeded hash of the row key, count bigram
buckets (1000 by default), fit multinomial Naive Bayes with smoothing 1,
score the hold-out and report accuracy. The full job also quarantines
rejected lines, writes the model and the test predictions as tables, and
prints a preview of the first ten test rows.

The fitted model is bounded by classes x buckets, so after the distributed
aggregation it is packed into constants and scoring is a map-only pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.bayes import DOC_MARKER, PackedModel, collect_stats, hashed_nb_stats, pack_models
from polarity.operators.csv_rows import label_name
from polarity.operators.features import bucket_collisions as _bucket_collisions
from polarity.operators.features import hashed_bigram_tf as _hashed_bigram_tf
from polarity.operators.features import value_counts, with_bigram_buckets
from polarity.operators.splits import train_test_split
from polarity.plans.corpus import parse_once, parsed_rows, split_rows
from polarity.session import cut_lineage, new_run_dir
from polarity.sources.models import model_frame, save_packed_model, unpack_weights

NUM_BUCKETS = 1000
SMOOTHING = 1.0
PREVIEW_ROWS = 10


def fit_bigram_models(train: DataFrame, num_features: int = NUM_BUCKETS,
                      smoothings: tuple[float, ...] = (SMOOTHING,)) -> list[PackedModel]:
    """Fit one bigram model per smoothing value from one pass over the training rows."""
    stats = collect_stats(hashed_nb_stats(with_bigram_buckets(train, num_features)))
    return pack_models(stats, num_features, list(smoothings))


def bigram_model(spark: SparkSession, data_dir: str, num_features: int = NUM_BUCKETS,
                 smoothing: float = SMOOTHING) -> PackedModel:
    """The bigram model fitted on the 80% training split."""
    train = split_rows(spark, data_dir).where(F.col("is_train"))
    return fit_bigram_models(train, num_features, (smoothing,))[0]


def holdout_predictions(spark: SparkSession, data_dir: str, model: PackedModel | None = None,
                     with_posterior: bool = False) -> DataFrame:
    """Hold-out rows with scores and prediction (ties to the lowest label)."""
    model = model or bigram_model(spark, data_dir)
    test = split_rows(spark, data_dir).where(~F.col("is_train"))
    return model.score(with_bigram_buckets(test, model.num_features), with_posterior=with_posterior)


def bigram_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      num_features: int = NUM_BUCKETS, smoothing: float = SMOOTHING,
                      preview: bool = True) -> DataFrame:
    """Train, evaluate and save the bigram classifier; return the one-row summary.

    Writes, under ``out_dir`` (a fresh folder below the shared checkpoint
    folder by default): ``lines`` (every line, parsed once for all later
    steps), ``rejects`` (file_name, line_no, value, reason),
    ``model`` (saved-models layout with feature settings), ``model_weights``
    (label, bucket, log_prob), ``predictions`` (file_name, line_no, key,
    label, prediction, text). Prints the first 10 test rows by file_name,
    line_no. Returns n_train, n_test, n_rejected, n_correct, accuracy. Without
    training rows no model is saved and no prediction is right.
    """
    out_dir = out_dir or new_run_dir(spark, "bigram_classifier")
    rows = train_test_split(parse_once(spark, data_dir, out_dir))
    model = fit_bigram_models(rows.where(F.col("is_train")), num_features, (smoothing,))[0]
    if model.labels:
        save_packed_model(spark, model, f"{out_dir}/model")
    (model_frame(spark, model)
     .select("label", F.posexplode("log_likelihood").alias("bucket", "log_prob"))
     .write.mode("errorifexists").parquet(f"{out_dir}/model_weights"))
    preds = model.score(with_bigram_buckets(rows.where(~F.col("is_train")), num_features))
    (preds.select("file_name", "line_no", F.col("doc_key").alias("key"), "label", "prediction", "text")
     .write.mode("errorifexists").parquet(f"{out_dir}/predictions"))
    written = spark.read.parquet(f"{out_dir}/predictions")
    if preview:
        preview_rows(written).show(truncate=False)
    n_train = sum(model.n_docs)
    n_rejected = spark.read.parquet(f"{out_dir}/rejects").count()
    return summarize_accuracy(written, n_train=n_train, n_rejected=n_rejected)


def preview_rows(predictions: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows by file_name, line_no; a top-n, so only n rows leave each task."""
    return (predictions.orderBy("file_name", "line_no").limit(n)
            .select("file_name", "line_no", "text", label_name(F.col("label")).alias("actual"),
                    label_name(F.col("prediction")).alias("predicted")))


def summarize_accuracy(predictions: DataFrame, n_train: int | None = None,
                       n_rejected: int | None = None) -> DataFrame:
    """One row: n_train, n_test, n_rejected, n_correct, accuracy (NULL without test rows)."""
    agg = predictions.agg(F.count("*").alias("n_test"),
                          F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    out = (agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))
           .withColumn("n_train", F.lit(n_train).cast("bigint"))
           .withColumn("n_rejected", F.lit(n_rejected).cast("bigint")))
    return out.select("n_train", F.col("n_test").cast("bigint"), "n_rejected",
                      F.col("n_correct").cast("bigint"), "accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out counts by true label and predicted label."""
    return (holdout_predictions(spark, data_dir).groupBy("label", "prediction")
            .agg(F.count("*").alias("n")))


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy per source collection (field 2 as written)."""
    return (holdout_predictions(spark, data_dir).groupBy("source")
            .agg(F.count("*").alias("n_test"),
                 F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def filter_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out rows whose prediction equals their label.

    The predictions are written once before filtering; otherwise the optimizer
    pushes the filter below the scoring projection and scores every row twice.
    """
    preds = cut_lineage(holdout_predictions(spark, data_dir)
                        .select("file_name", "line_no", "label", "prediction", "text"))
    return preds.where(F.col("prediction") == F.col("label"))


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten hold-out rows with text and both label names."""
    return preview_rows(holdout_predictions(spark, data_dir))


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out row: predicted class and its posterior probability."""
    return (holdout_predictions(spark, data_dir, with_posterior=True)
            .select("file_name", "line_no", "label", "prediction", "probability"))


def nb_train(spark: SparkSession, data_dir: str, smoothing: float = SMOOTHING) -> DataFrame:
    """The fitted model as rows: label, bucket, n_docs, log_prior, log_prob."""
    return unpack_weights(model_frame(spark, bigram_model(spark, data_dir, NUM_BUCKETS, smoothing)))


def hashed_bigram_tf(spark: SparkSession, data_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Raw bigram counts per parsed row in 1000 buckets."""
    return _hashed_bigram_tf(parsed_rows(spark, data_dir), num_features)


def bucket_collisions(spark: SparkSession, data_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Distinct bigrams and occurrences per bucket over all parsed texts."""
    return _bucket_collisions(parsed_rows(spark, data_dir), num_features)


SWEEP_SMOOTHINGS = (0.01, 0.1, 0.5, 1.0, 2.0, 5.0)
SWEEP_WIDTHS = (100, 1000, 10000, 100000)


def _accuracy_rows(scored: DataFrame, pred_cols: list[str]) -> DataFrame:
    """One aggregation pass over the test rows for every candidate model."""
    aggs = [F.count("*").alias("n_test")]
    aggs += [F.count_if(F.col(c) == F.col("label")).alias(f"ok_{i}") for i, c in enumerate(pred_cols)]
    return scored.agg(*aggs)


def smoothing_sweep(spark: SparkSession, data_dir: str,
                    smoothings: tuple[float, ...] = SWEEP_SMOOTHINGS) -> DataFrame:
    """Hold-out accuracy of the bigram classifier for several smoothing values.

    The class and bucket counts are aggregated once; each smoothing value only
    changes the arithmetic on them. All models score the test rows in one pass.
    """
    rows = split_rows(spark, data_dir)
    models = fit_bigram_models(rows.where(F.col("is_train")), NUM_BUCKETS, smoothings)
    test = with_bigram_buckets(rows.where(~F.col("is_train")), NUM_BUCKETS)
    cols = []
    for i, m in enumerate(models):
        test = m.score(test).withColumnRenamed("prediction", f"p{i}").drop("scores")
        cols.append(f"p{i}")
    wide = _accuracy_rows(test, cols)
    stack = F.explode(F.array(*[
        F.struct(F.lit(float(lam)).alias("smoothing"), F.col(f"ok_{i}").alias("n_correct"))
        for i, lam in enumerate(smoothings)]))
    return (wide.select("n_test", stack.alias("r"))
            .select("r.smoothing", F.col("n_test").cast("bigint").alias("n_test"),
                    F.col("r.n_correct").cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test"))))


def feature_width_sweep(spark: SparkSession, data_dir: str,
                        widths: tuple[int, ...] = SWEEP_WIDTHS) -> DataFrame:
    """Hold-out accuracy of the bigram classifier for several hash widths.

    Bigram hashes are aggregated once before the modulo (31u + v, or u for a
    one-unit text); each width folds those statistics into its buckets. All
    models score the test rows in one pass.
    """
    rows = split_rows(spark, data_dir)
    raw = hashed_nb_stats(with_bigram_buckets(rows.where(F.col("is_train")), 1 << 30))
    # Fold the unreduced hashes into every width in one aggregation; the
    # document markers (-1) stay as they are.
    folded = (raw.select("label", "s", F.explode(F.array(*[
        F.struct(F.lit(int(w)).alias("width"),
                 F.when(F.col("bucket") == DOC_MARKER, F.lit(DOC_MARKER))
                 .otherwise(F.pmod(F.col("bucket"), F.lit(int(w)))).alias("bucket"))
        for w in widths])).alias("wb"))
        .groupBy("label", F.col("wb.width").alias("width"), F.col("wb.bucket").alias("bucket"))
        .agg(F.sum("s").alias("s")))
    stats = collect_stats(folded, ("width",))
    test = with_bigram_buckets(rows.where(~F.col("is_train")), 1 << 30, out_col="_raw")
    cols = []
    for i, width in enumerate(widths):
        model = pack_models(stats, width, [SMOOTHING], group=(int(width),))[0]
        test = test.withColumn(f"b{i}", F.transform("_raw", lambda r: F.pmod(r, F.lit(int(width)))))
        test = model.score(test, buckets_col=f"b{i}").withColumnRenamed("prediction", f"p{i}").drop("scores")
        cols.append(f"p{i}")
    wide = _accuracy_rows(test, cols)
    stack = F.explode(F.array(*[
        F.struct(F.lit(int(w)).alias("num_features"), F.col(f"ok_{i}").alias("n_correct"))
        for i, w in enumerate(widths)]))
    return (wide.select("n_test", stack.alias("r"))
            .select(F.col("r.num_features").cast("int").alias("num_features"),
                    F.col("n_test").cast("bigint").alias("n_test"),
                    F.col("r.n_correct").cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test"))))



def labeled_features(spark: SparkSession, data_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Each parsed row's label with its sparse bigram counts and its text.

    One row per parsed line: file_name, line_no, label, features (array of
    bucket, count pairs in bucket order; empty for text without bigrams), text.
    Counts are made inside the row, without a shuffle.
    """
    rows = with_bigram_buckets(parsed_rows(spark, data_dir), num_features)
    return rows.select("file_name", "line_no", "label", value_counts(F.col("buckets")).alias("features"), "text")
