"""A folder of model versions with a log of which one is in use.

``versions/<model_id>`` holds one saved model each. ``in_use`` gets one row per
switch: its number, the model that came into use and the one that it replaced.
Versions are never overwritten, so every switch can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from polarity.operators.bayes import PackedModel
from polarity.sources.models import load_packed_model, path_exists, save_packed_model

SWITCHES = "number long, model_id long, replaced long"


def add_version(spark: SparkSession, store: str, model_id: int, model: PackedModel) -> str:
    """Save a model as a version, without using it yet; fails if the version exists."""
    return save_packed_model(spark, model, f"{store}/versions/{model_id}")


def _last_switch(spark: SparkSession, store: str) -> Row | None:
    if not path_exists(spark, f"{store}/in_use"):
        return None
    return spark.read.schema(SWITCHES).parquet(f"{store}/in_use").orderBy("number", ascending=False).first()


def version_in_use(spark: SparkSession, store: str) -> int | None:
    """The model_id in use, or None before the first switch."""
    last = _last_switch(spark, store)
    return last.model_id if last else None


def use_version(spark: SparkSession, store: str, model_id: int) -> None:
    """Put a version in use. It is read and checked first, so a missing or broken one changes nothing."""
    load_packed_model(spark, f"{store}/versions/{model_id}")
    last = _last_switch(spark, store)
    switch = (last.number + 1, model_id, last.model_id) if last else (0, model_id, None)
    _one_row(spark, switch).write.mode("append").parquet(f"{store}/in_use")


def _one_row(spark: SparkSession, switch: tuple) -> DataFrame:
    return spark.createDataFrame([switch], SWITCHES).coalesce(1)


def undo_switch(spark: SparkSession, store: str) -> int:
    """Put the replaced version in use again and return its model_id; a second call redoes the switch."""
    last = _last_switch(spark, store)
    if last is None or last.replaced is None:
        raise ValueError(f"no switch to undo in {store}")
    use_version(spark, store, last.replaced)
    return last.replaced
