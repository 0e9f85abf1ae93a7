"""The folder corpus: one document per file directly under ``pos/`` or ``neg/``.

Files are read with Spark's ``binaryFile`` source (path, modification_time,
length, content), or taken from a table in that layout. The folder is the
label; deeper folders and other folders are skipped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ROOT = "file:/corpora/reviews"


def _all_paths(files: DataFrame) -> DataFrame:
    """Paths of all files that ``files`` was listed from, also of empty ones; no file is opened."""
    urls = files.sparkSession.createDataFrame([(url,) for url in files.inputFiles()], "value string")
    path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    return urls.select(F.regexp_replace(path, "^file:/+", "file:/").alias("path"))


def read_folder_files(spark: SparkSession, root: str) -> DataFrame:
    """The files in ``root/pos`` and ``root/neg`` in binaryFile layout.

    The two folders are listed once, not file by file. Spark's file source
    skips zero-length files, so these are added from that listing, with empty
    content and no modification time.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root.rstrip('/')}/{{pos,neg}}")
             .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))
    empty = _all_paths(files).join(files.select("path"), "path", "left_anti")
    return files.unionByName(empty.select("path", F.lit(None).cast("timestamp").alias("modification_time"),
                                          F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content")))


def scan_labeled_folders(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Documents directly under root/pos/ (label 1.0) or root/neg/ (label 0.0).

    Folder names match exactly; files with equal content stay separate
    documents. Output: path, label, length, content.
    """
    pattern = "^" + re.escape(root.rstrip("/")) + "/(pos|neg)/[^/]+$"
    folder = F.regexp_extract(F.col("path"), pattern, 1)
    return (files.where(F.col("path").rlike(pattern))
            .select("path", F.when(folder == "pos", 1.0).otherwise(0.0).alias("label"),
                    "length", "content"))
