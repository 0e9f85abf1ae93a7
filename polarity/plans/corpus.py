"""The labeled CSV corpus: lines, header removal, parsing and the hold-out split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.csv_rows import PARSED_COLUMNS, drop_header, judged_lines, parse_labeled_rows, parse_rejects
from polarity.operators.splits import train_test_split as split_by_key
from polarity.sources.tables import read_post_lines

BIGRAM_SEED = "11"
BIGRAM_TRAIN_FRACTION = 0.8
TFIDF_SEED = "0"
TFIDF_TRAIN_FRACTION = 0.7


def kept_lines(spark: SparkSession, data_dir: str, drop: bool = True) -> DataFrame:
    """Corpus lines without carriage returns and (by default) without header lines."""
    return drop_header(read_post_lines(spark, data_dir), drop=drop)


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the reference parser: file_name, line_no, doc_key, label, source, text."""
    return parse_labeled_rows(kept_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the reference parser rejects, with the reason."""
    return parse_rejects(kept_lines(spark, data_dir))


def parse_once(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse the corpus a single time and return its accepted rows.

    Writes ``out_dir/lines`` (every line with its status) and, from it,
    ``out_dir/rejects`` (file_name, line_no, value, reason).
    """
    judged_lines(kept_lines(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    (lines.where(F.col("status") != "ok").select("file_name", "line_no", "value", F.col("status").alias("reason"))
     .write.mode("errorifexists").parquet(f"{out_dir}/rejects"))
    return lines.where(F.col("status") == "ok").select(*PARSED_COLUMNS)


def split_rows(spark: SparkSession, data_dir: str, seed: str = BIGRAM_SEED,
               fraction: float = BIGRAM_TRAIN_FRACTION) -> DataFrame:
    """Parsed rows with ``is_train`` from the seeded key hash."""
    return split_by_key(parsed_rows(spark, data_dir), seed=seed, fraction=fraction)


def drop_header_lines(spark: SparkSession, data_dir: str, drop: bool = True) -> DataFrame:
    """Lines without carriage returns and, by default, without header lines."""
    return kept_lines(spark, data_dir, drop=drop)


def parse_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the quoting-aware parser."""
    from polarity.operators.csv_rows import parse_quoted_rows
    return parse_quoted_rows(kept_lines(spark, data_dir))


def label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with their label's display name."""
    from polarity.operators.csv_rows import label_name
    return parsed_rows(spark, data_dir).select(
        "file_name", "line_no", "label", label_name(F.col("label")).alias("label_name"))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows numbered from 0 by file_name, then line_no."""
    from polarity.operators.indexing import row_index as _row_index
    return _row_index(parsed_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: str = BIGRAM_SEED,
                     fraction: float = BIGRAM_TRAIN_FRACTION) -> DataFrame:
    """Training or test side of every parsed row."""
    return split_rows(spark, data_dir, seed, fraction).select("file_name", "line_no", "doc_key", "is_train")


def corpus_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file counts of header, rejected, accepted, per-label and repeated lines."""
    from polarity.operators.csv_rows import corpus_validation_report as _report
    return _report(read_post_lines(spark, data_dir))
