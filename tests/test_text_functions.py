"""Tokenizers, hashes and buckets on small hand-made texts, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from polarity.functions.hashing import hash32, word_bucket
from polarity.functions.text import (bigram_buckets, byte_hex_tokens, code_point_bigrams, utf16_units,
                                     word_tokens)

GRIN = "\U0001F600"


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("x")).first()["x"]


def test_bigrams_by_code_point(spark):
    assert _one(spark, code_point_bigrams, "") == []
    assert _one(spark, code_point_bigrams, "a") == ["a"]
    assert _one(spark, code_point_bigrams, "aaa") == ["aa", "aa"]
    assert _one(spark, code_point_bigrams, "Hi hi") == ["Hi", "i ", " h", "hi"]
    assert _one(spark, code_point_bigrams, "a\nb") == ["a\n", "\nb"]
    assert _one(spark, code_point_bigrams, "a" + GRIN + "b") == ["a" + GRIN, GRIN + "b"]


def test_bigram_buckets_follow_utf16_units(spark):
    def buckets(text):
        return _one(spark, lambda c: bigram_buckets(utf16_units(c), 1000), text)
    assert buckets("") == []
    assert buckets("a") == [97]
    assert buckets("ab") == [105]
    assert buckets("aaa") == [104, 104]
    assert buckets("Hi hi") == [337, 287, 96, 329]
    assert buckets("a\nb") == [17, 408]
    assert buckets("éa") == [320]
    assert buckets("Aa") == buckets("BB") == [112]
    assert buckets("a" + GRIN) == [364, 899]


def test_word_tokens_keep_case_and_empty_tokens(spark):
    assert _one(spark, word_tokens, "  a  B\tc \n") == ["a", "", "B\tc"]
    assert _one(spark, word_tokens, "") == [""]
    assert _one(spark, word_tokens, " \t\n") == [""]


def test_byte_tokens(spark):
    df = spark.createDataFrame([(bytearray("aé".encode("utf-8")),), (bytearray(b""),)], "c binary")
    got = [r["x"] for r in df.select(byte_hex_tokens(F.col("c")).alias("x")).collect()]
    assert got == [["61", "C3", "A9"], []]


def test_portable_hash(spark):
    df = spark.createDataFrame([("11:0",), ("11:1",), ("good",)], "s string")
    got = [tuple(r) for r in df.select(hash32(F.col("s")), word_bucket(F.col("s"))).collect()]
    assert got[0][0] == 2899877078
    assert got[1][0] == 1058597043
    assert got[2] == (1969194434, 1017282)
