"""Training on a stream of labeled files: the bigram model grows with every micro-batch.

The model's counts add up, so a micro-batch reads only its own files and the
counts saved by the batch before it. Each batch writes version ``<batch id>`` of

* ``header``: the corpus's header line, which the first file brings,
* ``counts``: label, bucket, s, over all files so far,
* ``models``: the model fitted on them, in the saved-models layout.

A batch that is retried after a failure rewrites its own version from the
version before, so no file is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators.bayes import collect_stats, hashed_nb_stats, pack_models
from polarity.operators.csv_rows import drop_header, header_value, parse_labeled_rows
from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import NUM_BUCKETS, SMOOTHING
from polarity.sources.models import path_exists, save_packed_model, unpack_weights
from polarity.streaming.sinks import MICRO_BATCH_INTERVAL, run_to_end
from polarity.streaming.sources import read_lines_stream


def train_on_batch(lines: DataFrame, version: int, out_dir: str, num_features: int = NUM_BUCKETS,
                   smoothing: float = SMOOTHING) -> None:
    """Add the labeled lines of one micro-batch to the counts and save the new model."""
    spark = lines.sparkSession
    before = version - 1
    header = spark.read.parquet(f"{out_dir}/header/version={before}").first()["value"] if version else None
    header = header_value(lines) if header is None else header
    spark.createDataFrame([(header,)], "value string").write.mode("overwrite").parquet(f"{out_dir}/header/version={version}")
    rows = parse_labeled_rows(drop_header(lines, header=header))
    counts = hashed_nb_stats(with_bigram_buckets(rows, num_features))
    if version:
        counts = counts.unionByName(spark.read.parquet(f"{out_dir}/counts/version={before}"))
    path = f"{out_dir}/counts/version={version}"
    counts.groupBy("label", "bucket").agg(F.sum("s").alias("s")).write.mode("overwrite").parquet(path)
    stats = collect_stats(spark.read.parquet(path))
    if stats:
        model = pack_models(stats, num_features, [smoothing])[0]
        save_packed_model(spark, model, f"{out_dir}/models/version={version}", overwrite=True)


def start_training(lines: DataFrame, out_dir: str, available_now: bool = False,
                   interval: str = MICRO_BATCH_INTERVAL) -> StreamingQuery:
    """Train on a stream of labeled lines whose first file brings the header."""
    writer = (lines.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(lambda batch, version: train_on_batch(batch, int(version), out_dir)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def newest_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last saved model, one row per class; fails if no file has brought a labeled line yet."""
    if not path_exists(spark, f"{out_dir}/models"):
        raise ValueError("no labeled lines have arrived, so there is no model")
    models = spark.read.parquet(f"{out_dir}/models")
    newest = models.agg(F.max("version")).first()[0]
    return models.where(F.col("version") == newest).drop("version")


def train_on_files(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Train on every file now in ``source`` that was not read before; return the model's weights.

    Returns label, bucket, n_docs, log_prior and log_prob for each bucket.
    Called again on the same ``out_dir`` after new files arrive, it reads only these.
    """
    run_to_end(start_training(read_lines_stream(spark, source, max_files_per_trigger), out_dir, available_now=True))
    return unpack_weights(newest_model(spark, out_dir))
