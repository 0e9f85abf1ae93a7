"""Normalization queries against a plain-Python version over the same messages."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F
import regex
from polarity.plans import corpus

LETTERS = regex.compile(r"^\p{L}+$")


def _inputs(data_dir):
    con = duckdb.connect()
    msgs = con.execute(f"SELECT DISTINCT status_id, text FROM read_parquet('{data_dir}/status_feed.parquet') "
                       "WHERE text IS NOT NULL").fetchall()
    stops = {w for (w,) in con.execute(f"SELECT word FROM read_parquet('{data_dir}/stop_words.parquet')").fetchall()}
    lemmas = {}
    for form, lemma in con.execute(f"SELECT form, lemma FROM read_parquet('{data_dir}/lemma_dictionary.parquet') "
                                   "WHERE lemma IS NOT NULL").fetchall():
        if form not in lemmas or lemma.encode() < lemmas[form].encode():
            lemmas[form] = lemma
    return msgs, stops, lemmas


def test_quoted_parser_agrees_without_quotes(spark, sf001):
    plain = corpus.parsed_rows(spark, sf001).where(~F.col("text").contains('"'))
    quoted = corpus.parse_quoted(spark, sf001)
    lines = corpus.kept_lines(spark, sf001).where(~F.col("value").contains('"'))
    keys = lines.select("file_name", "line_no")
    a = plain.join(keys, ["file_name", "line_no"])
    b = quoted.join(keys, ["file_name", "line_no"])
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def _h(s: str) -> int:
    import hashlib
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)
