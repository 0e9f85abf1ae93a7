"""Model store: save and load bigram Naive Bayes models as Parquet tables.

A saved model has one row per class in the saved-models layout: label,
n_docs, log_prior, log_likelihood (element j is bucket j), plus the feature
settings (feature_kind, num_features, smoothing) needed to score new text the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarity.operators.bayes import PackedModel

MODEL_SCHEMA = T.StructType([
    T.StructField("label", T.DoubleType()),
    T.StructField("n_docs", T.LongType()),
    T.StructField("log_prior", T.DoubleType()),
    T.StructField("log_likelihood", T.ArrayType(T.DoubleType())),
    T.StructField("feature_kind", T.StringType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("smoothing", T.DoubleType()),
])


def model_frame(spark: SparkSession, model: PackedModel) -> DataFrame:
    """The packed model as a DataFrame with one row per class."""
    return spark.createDataFrame(model.to_rows(), MODEL_SCHEMA)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def save_packed_model(spark: SparkSession, model: PackedModel, path: str, overwrite: bool = False) -> str:
    """Write the model to ``path`` and return the path it was written to.

    Refuses to replace an existing model unless ``overwrite`` is set, and to
    save one without classes.
    """
    if not model.labels:
        raise ValueError("the model has no classes")
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"a model already exists at {path}")
    model_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model back (saved-models layout without model_id)."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def unpack_weights(models: DataFrame) -> DataFrame:
    """One row per class and bucket: label, bucket, n_docs, log_prior, log_prob."""
    return (models.select("label", "n_docs", "log_prior", F.posexplode("log_likelihood").alias("bucket", "log_prob"))
            .select("label", F.col("bucket").cast("int"), "n_docs", "log_prior", "log_prob"))


def load_packed_model(spark: SparkSession, path: str) -> PackedModel:
    """Load and validate a model written by :func:`save_packed_model`."""
    table = read_model_table(spark, path).withColumn("model_id", F.lit(0).cast("bigint"))
    return PackedModel.from_saved(table, 0)


def load_model_rows(saved: DataFrame, model_id: int) -> DataFrame:
    """Validate one saved model and unpack it to one row per class and bucket.

    Fails (raising, so nothing is returned) when the model has no rows, two
    rows share a label, or an array's length differs from num_features.
    Output: label, bucket, log_prior, log_prob, num_features, smoothing.
    """
    PackedModel.from_saved(saved, model_id)
    return (saved.where(F.col("model_id") == F.lit(int(model_id)))
            .select("label", "log_prior", "num_features", "smoothing",
                    F.posexplode("log_likelihood").alias("bucket", "log_prob"))
            .select("label", F.col("bucket").cast("int"), "log_prior", "log_prob",
                    "num_features", "smoothing"))
