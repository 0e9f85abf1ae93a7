"""Header removal, both parsers and the rejects on hand-made CSV lines."""

from __future__ import annotations

from polarity.operators.csv_rows import (corpus_validation_report, drop_header, parse_labeled_rows,
                                         parse_quoted_rows, parse_rejects)

LINES = [
    ("a.csv", 1, "doc_id,label,source,text\r"),
    ("a.csv", 2, "1,0,s,hello\r"),
    ("a.csv", 3, '2,1,s,"good, really"\r'),
    ("a.csv", 4, "3,0,s,"),
    ("a.csv", 5, "4,0,s,,x"),
    ("a.csv", 6, "5,1"),
    ("a.csv", 7, "6,yes,s,hi"),
    ("a.csv", 8, "doc_id,label,source,text"),
    ("a.csv", 9, ""),
    ("a.csv", 10, "1,0,s,hello"),
    ("a.csv", 11, '7, -1 ,s,"say ""hi"", ok"'),
    ("a.csv", 12, '8,1,s,"never closed'),
    ("b.csv", 1, "9,1.0,,x y"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, value string")


def test_header_dropped_by_value_everywhere(spark):
    kept = drop_header(_lines(spark))
    numbers = sorted((r["file_name"], r["line_no"]) for r in kept.collect())
    assert ("a.csv", 1) not in numbers and ("a.csv", 8) not in numbers
    assert ("b.csv", 1) in numbers
    assert all(not r["value"].endswith("\r") for r in kept.collect())
    assert drop_header(_lines(spark), drop=False).count() == len(LINES)


def test_reference_parser(spark):
    rows = {r["line_no"]: r for r in parse_labeled_rows(drop_header(_lines(spark))).collect()
            if r["file_name"] == "a.csv"}
    assert (rows[2]["label"], rows[2]["text"]) == (0.0, "hello")
    assert (rows[3]["label"], rows[3]["text"]) == (1.0, '"good')
    assert rows[4]["text"] == "" and rows[5]["text"] == ""
    assert rows[11]["label"] == -1.0 and rows[11]["doc_key"] == "7"
    assert 6 not in rows and 7 not in rows and 9 not in rows


def test_rejects_complete_the_parse(spark):
    kept = drop_header(_lines(spark))
    rejects = {r["line_no"]: r["reason"] for r in parse_rejects(kept).collect()}
    assert rejects == {6: "too_few_fields", 7: "bad_label", 9: "too_few_fields"}
    assert parse_labeled_rows(kept).count() + len(rejects) == kept.count()


def test_quoted_parser(spark):
    rows = {r["line_no"]: r for r in parse_quoted_rows(drop_header(_lines(spark))).collect()
            if r["file_name"] == "a.csv"}
    assert rows[3]["text"] == "good, really"
    assert rows[11]["text"] == 'say "hi", ok'
    assert rows[2]["text"] == "hello" and rows[5]["text"] == ""
    assert 12 not in rows


def test_validation_report_laws(spark):
    report = {r["file_name"]: r for r in corpus_validation_report(_lines(spark)).collect()}
    a = report["a.csv"]
    assert a["n_header"] == 2 and a["n_repeated"] == 1
    assert a["n_lines"] == a["n_header"] + a["n_too_few_fields"] + a["n_bad_label"] + a["n_accepted"]
    assert a["n_accepted"] == a["n_positive"] + a["n_negative"] + a["n_other_label"]
    assert report["b.csv"]["n_accepted"] == 1
