"""Readers for the Parquet tables in a data folder.

Each reader selects only the declared columns, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from polarity.session import table_path

STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("repost_of", T.LongType()),
])

POST_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

REVIEW_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("feature_kind", T.StringType()),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("smoothing", T.DoubleType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("n_docs", T.LongType()),
    T.StructField("log_prior", T.DoubleType()),
    T.StructField("log_likelihood", T.ArrayType(T.DoubleType())),
])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks; row-wise
    text work after it would then run on those few cores. Large tables made of
    many files already scan in many partitions and are left as they are, so
    this adds no shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, spread_rows: bool = True) -> DataFrame:
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df


def read_status_feed(spark: SparkSession, data_dir: str, spread_rows: bool = True) -> DataFrame:
    """The live message feed, one row per delivered message (replays included).

    With ``spread_rows=False`` the rows keep the stored order within the scan.
    """
    return _read(spark, data_dir, "status_feed", STATUS_FEED_SCHEMA, spread_rows)


def read_post_lines(spark: SparkSession, data_dir: str, spread_rows: bool = True) -> DataFrame:
    """Labeled training data as raw CSV lines: file_name, line_no, value."""
    return _read(spark, data_dir, "post_lines", POST_LINES_SCHEMA, spread_rows)


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder corpus in ``binaryFile`` layout: path, modification_time, length, content."""
    return _read(spark, data_dir, "review_files", REVIEW_FILES_SCHEMA)


def read_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved Naive Bayes models, one row per model and class."""
    return _read(spark, data_dir, "saved_models", SAVED_MODELS_SCHEMA)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stop-word entry per row, as written."""
    return spark.read.parquet(table_path(data_dir, "stop_words")).select("word")


def read_lemma_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflected form to base form."""
    return spark.read.parquet(table_path(data_dir, "lemma_dictionary")).select("form", "lemma")
