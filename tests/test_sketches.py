"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from polarity.plans import words
from polarity.streaming import jobs
from polarity.sources.tables import read_status_feed


def test_vocabulary_size_bounds(spark, sf001):
    exact = {r["label"]: r["n"] for r in words.labeled_words(spark, sf001).groupBy("label")
             .agg(F.countDistinct("word").alias("n")).collect()}
    approx = {r["label"]: r["distinct_words_estimate"] for r in words.approx_vocabulary_size(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for label, n in exact.items():
        bound = 1 if n < 1000 else 0.05 * n
        assert abs(approx[label] - n) <= bound, (label, n, approx[label])


def test_heavy_hitters_bounds(spark, sf001):
    counts = words.labeled_words(spark, sf001).groupBy("label", "word").agg(F.count("*").alias("n"))
    totals = {r["label"]: r["t"] for r in counts.groupBy("label").agg(F.sum("n").alias("t")).collect()}
    exact = {(r["label"], r["word"]): r["n"] for r in counts.collect()}
    got = {(r["label"], r["word"]): r["n_estimate"] for r in words.approx_top_words(spark, sf001).collect()}
    for (label, word), n in exact.items():
        share = n / totals[label]
        if share >= 0.01:
            assert (label, word) in got
        if share < 0.005:
            assert (label, word) not in got
    for (label, word), est in got.items():
        assert abs(est - exact[(label, word)]) <= 0.001 * totals[label]


def test_distinct_users_per_hour_bounds(spark, sf001):
    feed_df = read_status_feed(spark, sf001)
    on_time = feed_df.where((F.unix_micros("ingested_at") - F.unix_micros("created_at")) <= 7200 * 1_000_000)
    exact = {r["h"]: r["n"] for r in on_time.groupBy(F.date_trunc("hour", "created_at").alias("h"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r["hour_start"]: r["users_estimate"]
              for r in jobs.approx_distinct_users_per_hour(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - n) <= 0.03 * n for h, n in exact.items())
