"""Bigram models carried from one corpus to another, with made-up reviews in real files."""

from __future__ import annotations

from polarity.plans.bigram import fit_bigram_models
from polarity.plans.corpus import parsed_rows
from polarity.plans.saved import score_texts
from polarity.plans.transfer import corpus_transfer, transfer


def test_reviews_and_messages(spark, sf001, tmp_path):
    files = {"pos/a.txt": b"so good, what a day", "pos/empty.txt": b"", "neg/b.txt": b"a bad and sad day", "neg/latin.txt": "café".encode("latin-1"), "unsup/c.txt": b"no"}
    for name, content in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    found = {r.train_corpus: r for r in corpus_transfer(spark, sf001, f"file:{tmp_path}/in", f"file:{tmp_path}/out").collect()}
    messages = parsed_rows(spark, sf001)
    reviews = spark.createDataFrame([("so good, what a day", 1.0), ("", 1.0), ("a bad and sad day", 0.0)], "text string, label double")
    for name, train, test in (("reviews", reviews, messages), ("messages", messages, reviews)):
        right = score_texts(test, fit_bigram_models(train)[0]).where("prediction = label").count()
        assert tuple(found[name])[2:] == (train.count(), test.count(), right, right / test.count())
    assert [r.path.rpartition("/")[2] for r in spark.read.parquet(f"file:{tmp_path}/out/undecodable").collect()] == ["latin.txt"]


def test_an_empty_corpus(spark):
    rows = spark.createDataFrame([("good", 1.0)], "text string, label double")
    found = sorted(map(tuple, transfer({"a": rows, "b": rows.limit(0)}).collect()))
    assert found == [("a", "b", 1, 0, 0, None), ("b", "a", 0, 1, None, None)]
