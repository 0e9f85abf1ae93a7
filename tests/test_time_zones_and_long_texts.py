"""Days in UTC under any session, long white space, and empty tables. All rows are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from polarity.functions.text import trim_unicode, word_tokens
from polarity.plans import  feed_reports, tfidf

TABLES = ("post_lines", "review_files", "status_feed", "saved_models", "stop_words", "lemma_dictionary")


def test_days_follow_utc(spark, sf001):
    here = {tuple(r) for r in feed_reports.model_drift(spark, sf001).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        there = {tuple(r) for r in feed_reports.model_drift(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert here == there


def test_trimming_is_linear(spark):
    rows = spark.createDataFrame([("  a" + "\t" * 100_000 + "b  \n",), (" \t",), ("",), ("x",)], "t string").cache()
    rows.count()
    began = time.time()
    found = [r[0] for r in rows.select(trim_unicode(F.col("t"))).collect()]
    assert time.time() - began < 3
    assert found == ["a" + "\t" * 100_000 + "b", "", "", "x"]
    assert rows.select(word_tokens(F.col("t")).alias("w")).collect()[1].w == [""]


@pytest.fixture(scope="module")
def empty(spark, sf001, tmp_path_factory):
    root = f"file:{tmp_path_factory.mktemp('empty')}"
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root
