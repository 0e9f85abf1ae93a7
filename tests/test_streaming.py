"""The stream scorer: batch equivalence, the language filter and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import fit_bigram_models
from polarity.session import shared_dir
from polarity.sources.tables import STATUS_FEED_SCHEMA
from polarity.streaming.jobs import final_sentiment_windows, resume_stream_classifier, start_stream_preview
from polarity.streaming.sinks import run_until_idle
from polarity.streaming.sources import read_feed_stream

TRAIN = [("good day", 1.0), ("so good", 1.0), ("good fun", 1.0), ("bad day", 0.0), ("so sad", 0.0)]


def _model(spark):
    rows = spark.createDataFrame(TRAIN, "text string, label double")
    return fit_bigram_models(rows, 1000)[0]


def _batch(spark, rows):
    t = dt.datetime(2026, 2, 1)
    full = [(sid, t, t, 1, "u", lang, text, None) for sid, lang, text in rows]
    return spark.createDataFrame(full, STATUS_FEED_SCHEMA)


def test_stream_scores_like_batch_across_restart(spark):
    run = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    model = _model(spark)
    _batch(spark, [(1, "en", "good"), (2, "fr", "good"), (3, None, "bad")]).coalesce(1) \
        .write.parquet(f"{run}/landing/1")
    first = resume_stream_classifier(spark, f"{run}/landing/*", model, f"{run}/sink", f"{run}/ck")
    assert sorted((r["status_id"], r["prediction"]) for r in first.collect()) == [(1, 1.0)]
    _batch(spark, [(4, "EN", "bad"), (5, "en", "bad"), (6, "en", ""), (7, "en", "good")]).coalesce(1) \
        .write.parquet(f"{run}/landing/2")
    both = resume_stream_classifier(spark, f"{run}/landing/*", model, f"{run}/sink", f"{run}/ck")
    got = sorted((r["status_id"], r["prediction"]) for r in both.collect())
    assert got == [(1, 1.0), (5, 0.0), (6, 1.0), (7, 1.0)]
    batch = model.score(with_bigram_buckets(both.select("status_id", "text"), 1000))
    assert sorted((r["status_id"], r["prediction"]) for r in batch.collect()) == got
    assert both.where(F.col("status_id") == 1).count() == 1


def _message(status_id, minute, text="good", delay=1):
    posted = dt.datetime(2026, 2, 1) + dt.timedelta(minutes=minute)
    return (status_id, posted, posted + dt.timedelta(minutes=delay), 1, "u", "en", text, None)


def test_windows_are_written_once_when_closed(spark):
    run = f"{shared_dir(spark)}/test-windows-{uuid.uuid4().hex[:8]}"
    files = [[_message(1, 1), _message(2, 2, "bad"), _message(3, 12)],
             [_message(4, 9, delay=60), _message(1, 1), _message(5, 3, delay=121)],
             [_message(6, 500)], [_message(7, 900)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, STATUS_FEED_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/{i}")
    got = final_sentiment_windows(spark, f"{run}/landing/*", _model(spark), run, 1)
    start = dt.datetime(2026, 2, 1)
    rows = got.select(((F.unix_timestamp("window_start") - F.unix_timestamp(F.lit(start))) / 60).cast("int").alias("m"),
                      "prediction", "n_statuses").collect()
    assert sorted(map(tuple, rows)) == [(0, 0.0, 1), (0, 1.0, 2), (10, 1.0, 1), (500, 1.0, 1)]


def test_preview_sends_scored_messages_to_the_console(spark):
    run = f"{shared_dir(spark)}/test-preview-{uuid.uuid4().hex[:8]}"
    _batch(spark, [(1, "en", "good"), (2, "fr", "good"), (3, "en", "bad")]).coalesce(1).write.parquet(f"{run}/landing/1")
    query = start_stream_preview(read_feed_stream(spark, f"{run}/landing/*"), _model(spark))
    run_until_idle(query)
    batches = [p for p in query.recentProgress if p["numInputRows"]]
    assert len(batches) == 1 and "Console" in batches[0]["sink"]["description"]
    assert batches[0]["sink"]["numOutputRows"] == 2
