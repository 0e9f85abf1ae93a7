"""Properties: buckets agree with a plain-Python reference on generated text,
and splits and row numbers do not depend on partitioning."""

from __future__ import annotations

import random

from polarity.operators.features import with_bigram_buckets
from polarity.operators.indexing import row_index
from polarity.operators.splits import train_test_split

ALPHABET = ["a", "b", "Z", " ", "\t", "\n", ",", '"', "é", "ß", "中", "\u200b", "\U0001F600", "\U0001F44D",
            "\U00010348", "\r"]


def _reference_buckets(text: str, width: int) -> list[int]:
    raw = text.encode("utf-16-be")
    units = [int.from_bytes(raw[i:i + 2], "big") for i in range(0, len(raw), 2)]
    if len(units) == 1:
        return [units[0] % width]
    return [(31 * a + b) % width for a, b in zip(units, units[1:])]


def test_buckets_match_reference_on_generated_text(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += ["", "\U0001F600", "a", "\U0001F600\U0001F600"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    for width in (1000, 7):
        got = {r["id"]: r["buckets"] for r in with_bigram_buckets(df, width).collect()}
        assert all(got[i] == _reference_buckets(t, width) for i, t in enumerate(texts))


def test_split_and_numbering_ignore_partitioning(spark):
    rows = [("f%d" % (i % 3), i, str(i % 50), float(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, doc_key string, label double")
    one = {(r["file_name"], r["line_no"]): r["is_train"] for r in train_test_split(df.coalesce(1)).collect()}
    many = {(r["file_name"], r["line_no"]): r["is_train"]
            for r in train_test_split(df.repartition(7, "line_no")).collect()}
    assert one == many
    keys = {}
    for r in df.collect():
        keys.setdefault(r["doc_key"], set()).add(one[(r["file_name"], r["line_no"])])
    assert all(len(v) == 1 for v in keys.values())
    a = {(r["file_name"], r["line_no"]): r["row_idx"] for r in row_index(df.coalesce(1)).collect()}
    b = {(r["file_name"], r["line_no"]): r["row_idx"] for r in row_index(df.repartition(5)).collect()}
    assert a == b and sorted(a.values()) == list(range(len(rows)))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)
