"""Read folders of text files into one row per line with its position.

``spark.read.text`` splits files into lines but not into numbered lines. The
hidden ``_metadata`` column tells each row's file and split start; rows of a
split keep their order inside a partition. After fixing a row id, each split
counts its lines, per-file offsets are accumulated over the splits in byte
order, and every line gets ``offset + position in split + 1``. Large files
stay split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions.text import strip_one_cr
from polarity.session import shared_dir


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def _single_slash(path: Column) -> Column:
    """A local path with one slash after its scheme, where file:/ and file:/// both occur."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file below ``root``: file_name (relative to root), line_no, value.

    A line feed ends a line; one carriage return before it is removed, so
    LF and CRLF files read alike. Empty lines are rows with value ''.
    """
    shared_dir(spark)
    base = _qualified(spark, root)
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
           .select("value", F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"))
           .withColumn("_rid", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    stats = raw.groupBy("path", "block").agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(offsets.select("path", "block", "_offset", "_first"), ["path", "block"])
    prefix = _single_slash(F.lit(base + "/"))
    # Paths are percent-encoded; a plus sign stands for itself.
    path = _single_slash(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))
    rel = F.when(path.startswith(prefix), F.substring(path, F.length(prefix) + 1, F.length(path))).otherwise(path)
    return lines.select(rel.alias("file_name"),
                        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                        strip_one_cr(F.col("value")).alias("value"))
