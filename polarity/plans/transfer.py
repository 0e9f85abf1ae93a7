"""Whether a bigram model trained on one labeled corpus carries over to the other.

The two corpora are a folder of review files and the labeled messages. Each
trains on all its rows and predicts all rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import fit_bigram_models
from polarity.plans.corpus import parsed_rows
from polarity.session import new_run_dir
from polarity.sources.folders import read_folder_files, scan_labeled_folders


def decode_reviews(documents: DataFrame, out_dir: str) -> DataFrame:
    """The documents' text (path, label, text), with files that are not valid UTF-8 set aside.

    Writes ``out_dir/documents`` and ``out_dir/undecodable`` (path).
    """
    text = F.col("content").cast("string")
    judged = documents.select("path", "label", F.is_valid_utf8(text).alias("valid"), text.alias("text"))
    judged.withColumn("text", F.when(F.col("valid"), F.col("text"))).write.mode("errorifexists").parquet(f"{out_dir}/documents")
    written = documents.sparkSession.read.parquet(f"{out_dir}/documents")
    written.where(~F.col("valid")).select("path").write.mode("errorifexists").parquet(f"{out_dir}/undecodable")
    return written.where(F.col("valid")).select("path", "label", "text")


def transfer(corpora: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of different corpora (label, text): counts and accuracy.

    Without training rows n_correct and accuracy are NULL; without test rows
    accuracy is.
    """
    sizes = {name: rows.count() for name, rows in corpora.items()}
    models = {name: fit_bigram_models(rows)[0] for name, rows in corpora.items() if sizes[name]}
    out = None
    for train in corpora:
        for test in corpora:
            if train == test:
                continue
            correct = F.lit(None)
            rows = corpora[test]
            if train in models:
                rows = models[train].score(with_bigram_buckets(rows, models[train].num_features))
                correct = F.count_if(F.col("prediction") == F.col("label"))
            row = (rows.agg(correct.cast("bigint").alias("n_correct"))
                   .select(F.lit(train).alias("train_corpus"), F.lit(test).alias("test_corpus"),
                           F.lit(sizes[train]).cast("bigint").alias("n_train"), F.lit(sizes[test]).cast("bigint").alias("n_test"),
                           "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.lit(sizes[test])).alias("accuracy")))
            out = row if out is None else out.unionByName(row)
    return out


def corpus_transfer(spark: SparkSession, data_dir: str, reviews_root: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy between the reviews below ``reviews_root`` and the labeled messages of ``data_dir``, both ways."""
    out = out_dir or new_run_dir(spark, "corpus_transfer")
    reviews = decode_reviews(scan_labeled_folders(read_folder_files(spark, reviews_root), reviews_root), out)
    return transfer({"reviews": reviews, "messages": parsed_rows(spark, data_dir)})
