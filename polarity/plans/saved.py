"""Jobs around saved bigram models: save, load, score, compare and inspect.

Saved models are small (classes x buckets) and validated once when loaded;
texts are then scored map-side against the packed model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.bayes import PackedModel
from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import bigram_model
from polarity.plans.corpus import parsed_rows
from polarity.session import new_run_dir
from polarity.sources.models import load_model_rows, read_model_table, save_packed_model
from polarity.sources.tables import read_saved_models, read_status_feed

DEFAULT_MODEL_ID = 1002


def score_texts(df: DataFrame, model: PackedModel, text_col: str = "text") -> DataFrame:
    """Add ``prediction`` from the model's bigram buckets of ``text_col``."""
    featured = with_bigram_buckets(df, model.num_features, text_col=text_col, out_col="_buckets")
    return model.score(featured, buckets_col="_buckets").drop("_buckets", "scores")


def saved_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> PackedModel:
    """Load and validate one model of the saved-models table."""
    return PackedModel.from_saved(read_saved_models(spark, data_dir), model_id)


def load_model(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """A validated saved model, one row per class and bucket."""
    return load_model_rows(read_saved_models(spark, data_dir), model_id)


def save_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               overwrite: bool = False) -> DataFrame:
    """Train the bigram model on the 80% split, save it, and read it back.

    The model goes to ``out_dir`` (a fresh folder below the shared checkpoint
    folder by default); an existing model there is kept unless ``overwrite``.
    The real path is printed.
    """
    path = out_dir or new_run_dir(spark, "saved_model")
    model = bigram_model(spark, data_dir)
    written = save_packed_model(spark, model, path, overwrite=overwrite)
    print(f"Model saved to: {written}")
    return read_model_table(spark, written)


def nb_predict(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Score every parsed labeled row with a saved model."""
    model = saved_model(spark, data_dir, model_id)
    return score_texts(parsed_rows(spark, data_dir), model).select(
        "file_name", "line_no", "label", "prediction")


def saved_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every saved model on all parsed rows, in one pass over the rows."""
    saved = read_saved_models(spark, data_dir)
    ids = sorted(r["model_id"] for r in saved.select("model_id").distinct().collect())
    models = [PackedModel.from_saved(saved, i) for i in ids]
    rows = parsed_rows(spark, data_dir)
    for width in sorted({m.num_features for m in models}):
        rows = with_bigram_buckets(rows, width, out_col=f"_b{width}")
    aggs = [F.count("*").alias("n_rows")]
    for i, m in enumerate(models):
        rows = (m.score(rows, buckets_col=f"_b{m.num_features}")
                .withColumnRenamed("prediction", f"_p{i}").drop("scores"))
        aggs.append(F.count_if(F.col(f"_p{i}") == F.col("label")).alias(f"_ok{i}"))
    wide = rows.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(int(mid)).alias("model_id"), F.col(f"_ok{i}").alias("n_correct"))
                                for i, mid in enumerate(ids)]))
    return (wide.select("n_rows", stack.alias("r"))
            .select(F.col("r.model_id").cast("bigint").alias("model_id"),
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("r.n_correct").cast("bigint").alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows"))))


def english_messages(spark: SparkSession, data_dir: str, lang: str = "en",
                     distinct: bool = True) -> DataFrame:
    """Feed rows with lang exactly ``lang`` and non-NULL text; replays dropped when ``distinct``."""
    feed = read_status_feed(spark, data_dir).where(
        (F.col("lang") == F.lit(lang)) & F.col("text").isNotNull())
    return feed.dropDuplicates(["status_id"]) if distinct else feed


def scored_by_two(spark: SparkSession, data_dir: str, model_a: int, model_b: int) -> DataFrame:
    """Distinct English messages with two models' predictions: created_at, prediction_a, prediction_b."""
    scored = english_messages(spark, data_dir).select("created_at", "text")
    for name, model_id in (("prediction_a", model_a), ("prediction_b", model_b)):
        scored = score_texts(scored, saved_model(spark, data_dir, model_id)).withColumnRenamed("prediction", name)
    return scored.drop("text")


def compare_saved_models(spark: SparkSession, data_dir: str, model_a: int = 1001,
                         model_b: int = 1002) -> DataFrame:
    """How many distinct English messages each pair of predictions of two models covers."""
    return (scored_by_two(spark, data_dir, model_a, model_b).groupBy("prediction_a", "prediction_b")
            .agg(F.count("*").alias("n_statuses")))


def indicative_buckets(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                       k: int = 20) -> DataFrame:
    """The k buckets that most favour each class of a saved two-class model.

    log_ratio_j = log_likelihood(1)[j] - log_likelihood(0)[j]; label 1 takes
    the highest ratios, label 0 the lowest, ties to the smaller bucket. The
    model is one row per class, so the ranking is array work on one row.
    """
    saved_model(spark, data_dir, model_id)
    model = read_saved_models(spark, data_dir).where(F.col("model_id") == F.lit(int(model_id)))
    pair = model.agg(F.max(F.when(F.col("label") == 1.0, F.col("log_likelihood"))).alias("pos"),
                     F.max(F.when(F.col("label") == 0.0, F.col("log_likelihood"))).alias("neg"))
    ratios = pair.select(F.zip_with("pos", "neg", lambda p, n: p - n).alias("r"))
    cells = ratios.select(F.transform("r", lambda x, i: F.struct(x.alias("ratio"), i.alias("bucket"))).alias("c"))
    top = F.slice(F.array_sort(F.transform("c", lambda s: F.struct(
        (-s["ratio"]).alias("key"), s["bucket"].alias("bucket"), s["ratio"].alias("ratio")))), 1, k)
    bottom = F.slice(F.array_sort(F.transform("c", lambda s: F.struct(
        s["ratio"].alias("key"), s["bucket"].alias("bucket"), s["ratio"].alias("ratio")))), 1, k)
    one = cells.select(F.posexplode(top).alias("rank", "s")).select(
        F.lit(1.0).alias("label"), "rank", "s")
    zero = cells.select(F.posexplode(bottom).alias("rank", "s")).select(
        F.lit(0.0).alias("label"), "rank", "s")
    return (one.unionByName(zero)
            .select("label", (F.col("rank") + 1).cast("int").alias("rank"),
                    F.col("s.bucket").cast("int").alias("bucket"), F.col("s.ratio").alias("log_ratio")))
