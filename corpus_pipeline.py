"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of the input. Documents need doc_id, text and lang; an
n_chars column, if there is one, follows the text. Null and empty texts fail the quality
rules, repeated rows count as near copies of each other, and no documents give
no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.decontamination import find_leaks
from polarity.llm.near_dedup import near_duplicates
from polarity.llm.packing import default_vocabulary, pack
from polarity.llm.pii import redact
from polarity.llm.quality import fitted_bands, keep
from polarity.llm.token_counts import PIECES
from polarity.session import new_run_dir, table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, under bands fitted on the labelled ones."""
    vocabulary = default_vocabulary(PIECES)
    return keep(docs, vocabulary, fitted_bands(docs, spark.read.parquet(table_path(data_dir, "labels")), vocabulary))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    hidden = redact(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack(docs, default_vocabulary())


STAGES = [("quality", keep_good), ("near duplicates", drop_near_copies), ("benchmark", drop_leaks), ("personal data", hide_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in data_dir and return the packed sequences."""
    docs, out = spark.read.parquet(table_path(data_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
