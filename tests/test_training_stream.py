"""Models trained file by file, and the scorer that trains its own model first."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from polarity.operators.csv_rows import drop_header, parse_labeled_rows
from polarity.plans.bigram import bigram_model, fit_bigram_models
from polarity.plans.saved import english_messages, score_texts
from polarity.session import shared_dir
from polarity.sources.models import model_frame, unpack_weights
from polarity.sources.tables import POST_LINES_SCHEMA
from polarity.streaming.jobs import train_and_stream
from polarity.streaming.training import train_on_files

HEADER = "doc_id,label,source,text"
FILES = [[HEADER, "1,1,s,good day", "2,0,s,bad day"], [HEADER, "no label here"],
         ["3,1,s,so good", HEADER, "3,1,s,so good", "4,2,s,a new label"]]


def _rounded(weights):
    return sorted((r["label"], r["bucket"], r["n_docs"], round(r["log_prior"], 9), round(r["log_prob"], 9))
                  for r in weights.collect())


def test_file_by_file_equals_all_at_once(spark):
    run = f"{shared_dir(spark)}/test-training-{uuid.uuid4().hex[:8]}"
    lines = [[(f"f{i}.csv", n, value) for n, value in enumerate(values, 1)] for i, values in enumerate(FILES)]
    for i, rows in enumerate(lines):
        spark.createDataFrame(rows, POST_LINES_SCHEMA).coalesce(1).write.parquet(f"{run}/landing/{i}")
        got = train_on_files(spark, f"{run}/landing/*", f"{run}/out")
        seen = spark.createDataFrame(sum(lines[: i + 1], []), POST_LINES_SCHEMA)
        assert _rounded(got) == _rounded(unpack_weights(
            model_frame(spark, fit_bigram_models(parse_labeled_rows(drop_header(seen)))[0])))
    assert _rounded(train_on_files(spark, f"{run}/landing/*", f"{run}/out")) == _rounded(got)
    assert {(r["label"], r["n_docs"]) for r in got.select("label", "n_docs").collect()} == {(0.0, 1), (1.0, 3), (2.0, 1)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_train_and_stream_equals_batch_scoring(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = train_and_stream(spark, data)
    messages = english_messages(spark, data, distinct=False).select("status_id", "text")
    want = score_texts(messages, bigram_model(spark, data))
    counted = [df.groupBy("status_id", "text", "prediction").agg(F.count("*").alias("n")) for df in (got, want)]
    assert counted[0].exceptAll(counted[1]).count() == 0 and got.count() == want.count()
