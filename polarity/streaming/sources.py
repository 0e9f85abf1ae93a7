"""Stream sources for the message feed and for labeled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from polarity.session import table_path
from polarity.sources.tables import POST_LINES_SCHEMA, STATUS_FEED_SCHEMA


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``; lets the file source take a single table file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as an unbounded stream of Parquet files in ``source`` (a folder or glob).

    The schema is declared, so new files never change it. Files are taken
    oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    return _read_stream(spark, source, STATUS_FEED_SCHEMA, max_files_per_trigger)


def read_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Labeled lines (file_name, line_no, value) as an unbounded stream of Parquet files, oldest first."""
    return _read_stream(spark, source, POST_LINES_SCHEMA, max_files_per_trigger)


def feed_table_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 200) -> DataFrame:
    """The stored feed table of ``data_dir`` read as a stream, so many files per micro-batch."""
    return read_feed_stream(spark, exact_glob(table_path(data_dir, "status_feed")), max_files_per_trigger)
