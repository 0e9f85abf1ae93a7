"""Audits of the stored feed: what the models in force said, and where reposts come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.text import bigram_buckets, utf16_units
from polarity.operators.asof import with_latest
from polarity.operators.chains import follow_chains
from polarity.plans.saved import english_messages
from polarity.sources.tables import read_saved_models, read_status_feed


def packed_versions(saved: DataFrame) -> DataFrame:
    """One row per saved model: model_id, saved_at (its rows' latest), num_features and its classes by label.

    Fails if a model has two rows for one label, or arrays that do not fit its width.
    """
    fits = F.bool_and((F.size("log_likelihood") == F.col("num_features")) & F.col("label").isNotNull())
    models = saved.groupBy("model_id").agg(
        F.max("saved_at").alias("saved_at"), F.max("num_features").alias("num_features"), F.min("num_features").alias("_least"),
        F.sort_array(F.collect_list(F.struct("label", "log_prior", "log_likelihood"))).alias("classes"),
        F.count_distinct("label").alias("_labels"), fits.alias("_fits"))
    bad = models.where((F.size("classes") != F.col("_labels")) | ~F.col("_fits") | (F.col("_least") != F.col("num_features")))
    found = bad.select("model_id").first()
    if found:
        raise ValueError(f"model {found.model_id} is not consistent")
    return models.drop("_least", "_labels", "_fits")


def score_with_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every English message with the model that was saved last when it arrived.

    Replays count once. Returns status_id, model_id and prediction, both NULL
    for messages that arrived before the first model was saved. Each message
    finds its model inside its row and is scored once.
    """
    models = packed_versions(read_saved_models(spark, data_dir))
    messages = english_messages(spark, data_dir).select("status_id", "ingested_at", "text")
    dated = with_latest(messages, "ingested_at", models.select("model_id", "saved_at"), "saved_at", "model_id")
    featured = dated.select("status_id", "model_id", utf16_units(F.col("text")).alias("units"))
    scored = featured.join(models.drop("saved_at"), "model_id", "left").withColumn("buckets", bigram_buckets(F.col("units"), F.col("num_features")))
    scores = F.transform("classes", lambda c: c["log_prior"] + F.aggregate("buckets", F.lit(0.0), lambda total, b: total + F.get(c["log_likelihood"], b)))
    scored = scored.withColumn("scores", scores)
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return scored.select("status_id", "model_id", F.element_at("classes", best)["label"].alias("prediction"))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every repost to the message that started it: status_id, outcome, first_id, depth.

    Replays count once. A chain is complete, broken (it ends at a message that
    the feed does not hold) or circular.
    """
    messages = read_status_feed(spark, data_dir).select("status_id", "repost_of").dropDuplicates(["status_id"])
    return follow_chains(messages, "status_id", "repost_of").withColumnRenamed("id", "status_id")
