"""Learned abbreviations, sentence breaks and lemmas in context. All messages are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from polarity.operators.sentences import _mark_abbreviations, split_sentences


def test_sentences_do_not_end_at_abbreviations(spark):
    cases = {
        'I met Dr. Smith. He said "hi!" Then (why?) he left... Bye': ["I met Dr. Smith.", 'He said "hi!"', "Then (why?)", "he left...", "Bye"],
        "one\n\ntwo  dr.\nthree": ["one", "two  dr. three"], "  x.y 3.5 ": ["x.y 3.5 "], "": [], " \t": [], None: []}
    messages = spark.createDataFrame(list(enumerate(cases)), "status_id int, text string")
    rows = split_sentences(messages, spark.createDataFrame([("dr",), ("dr",)], "word string")).orderBy("status_id", "sentence").collect()
    assert [[r.text for r in rows if r.status_id == k] for k in range(len(cases))] == list(cases.values())
    assert all(r.sentence == k for k, r in enumerate(r for r in rows if r.status_id == 0))


@pytest.fixture(scope="module")
def two_topics(spark):
    """Half the messages are about watching and half about wood; "saw" occurs in both."""
    pick = random.Random(4)
    topics = {"see": (["sees", "seen", "see"], [f"film{k}" for k in range(12)]), "saw": (["saws", "sawing"], [f"wood{k}" for k in range(12)])}
    rows, want = [], {}
    for k in range(900):
        lemma = pick.choice(list(topics))
        forms, near = topics[lemma]
        word = "saw" if k % 3 == 0 else pick.choice(forms)
        words = [*pick.sample(near, 2), pick.choice(["the", "a"]), word, pick.choice(["the", "a"]), *pick.sample(near, 2)]
        rows.append((k, " ".join(words)))
        if word == "saw":
            want[k] = lemma
    rows += [(1000, "saw"), (1001, "Saw saw"), (1002, None), (1003, "")]
    pairs = [("saw", "see"), ("saw", "saw"), ("saw", "saw"), ("sees", "see"), ("seen", "see"), ("saws", "saw"), ("sawing", "saw"), ("the", None), ("films", "film")]
    return spark.createDataFrame(rows, "status_id long, text string"), pairs, want


@pytest.mark.parametrize("ending", ["the end", "and so on etc."])
def test_equal_endings_are_spread_over_tasks(spark, ending):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pieces = spark.range(4000).select(F.col("id").alias("status_id"), F.lit(0).alias("pos"), F.lit(ending).alias("piece"))
        marked = _mark_abbreviations(pieces, spark.createDataFrame([("etc",)], "word string"), "status_id")
        sizes = [r["count"] for r in marked.groupBy(F.spark_partition_id(), "_open").count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 2000
