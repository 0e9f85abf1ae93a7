"""Saved models: round trip, refusal to overwrite, validation and the forest."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from polarity.operators.bayes import PackedModel
from polarity.plans import saved
from polarity.plans.bigram import bigram_model, holdout_predictions
from polarity.session import shared_dir
from polarity.sources.models import load_packed_model, save_packed_model
from polarity.sources.tables import read_saved_models


def test_saved_model_round_trip(spark, sf001):
    path = f"{shared_dir(spark)}/test-model-{uuid.uuid4().hex[:8]}"
    model = bigram_model(spark, sf001)
    assert save_packed_model(spark, model, path) == path
    with pytest.raises(FileExistsError):
        save_packed_model(spark, model, path)
    again = load_packed_model(spark, path)
    assert again.labels == model.labels and again.log_probs == model.log_probs
    a = holdout_predictions(spark, sf001, model).select("file_name", "line_no", "prediction")
    b = holdout_predictions(spark, sf001, again).select("file_name", "line_no", "prediction")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_model_validation(spark, sf001):
    table = read_saved_models(spark, sf001)
    with pytest.raises(ValueError):
        PackedModel.from_saved(table, 999999)
    doubled = table.where(F.col("model_id") == 1002).unionByName(table.where(F.col("model_id") == 1002))
    with pytest.raises(ValueError):
        PackedModel.from_saved(doubled, 1002)
    short = table.withColumn("log_likelihood", F.slice("log_likelihood", 1, 10))
    with pytest.raises(ValueError):
        saved.PackedModel.from_saved(short, 1002)
