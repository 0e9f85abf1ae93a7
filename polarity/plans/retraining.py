"""New bigram models beside the one in use: retrained ones, and ones that need no labels by hand."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.plans.bigram import fit_bigram_models, summarize_accuracy
from polarity.plans.corpus import parsed_rows, split_rows
from polarity.plans.saved import english_messages, saved_model, score_texts
from polarity.session import new_run_dir
from polarity.sources.models import save_packed_model
from polarity.sources.tables import read_saved_models
from polarity.sources.versions import add_version, use_version

POSITIVE_EMOTICONS = (":)", ":D", "<3")
NEGATIVE_EMOTICONS = (":(", ":'(")


def retrain_and_promote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the bigram model and use it only if it gets more hold-out rows right than the one in use.

    The model in use is the one saved last. Both models become versions below
    ``out_dir`` (see :mod:`polarity.sources.versions`), which must not hold them
    yet; the switch follows once the new one is written. Returns one row per
    model: model_id, is_new, n_test, n_correct, accuracy (NULL without test
    rows), in_use. Without training rows there is no new model, and without a
    saved model the new one is used.
    """
    store = out_dir or new_run_dir(spark, "model_versions")
    saved = read_saved_models(spark, data_dir)
    ids = saved.agg(F.max(F.struct("saved_at", "model_id")).alias("last"), F.max("model_id").alias("highest")).first()
    old_id, new_id = ids.last and ids.last.model_id, (ids.highest or 0) + 1
    models = {} if old_id is None else {old_id: saved_model(spark, data_dir, old_id)}
    rows = split_rows(spark, data_dir)
    trained = fit_bigram_models(rows.where("is_train"))[0]
    if trained.labels:
        models[new_id] = trained

    test = rows.where("not is_train").select("label", "text")
    for model_id, model in models.items():
        test = score_texts(test, model).withColumnRenamed("prediction", f"by_{model_id}")
    counts = test.agg(F.count("*").alias("n_test"), *[F.count_if(F.col(f"by_{k}") == F.col("label")).alias(f"by_{k}") for k in models]).first()

    # The older model comes first, so it wins a tie.
    best = max(models, key=lambda k: counts[f"by_{k}"], default=None)
    for model_id, model in models.items():
        add_version(spark, store, model_id, model)
    for model_id in dict.fromkeys([*models][:1] + [best] * bool(models)):
        use_version(spark, store, model_id)
    found = [(k, k == new_id, counts.n_test, counts[f"by_{k}"], counts[f"by_{k}"] / counts.n_test if counts.n_test else None, k == best) for k in models]
    return spark.createDataFrame(found, "model_id long, is_new boolean, n_test long, n_correct long, accuracy double, in_use boolean")


def emoticon_labels(messages: DataFrame, positive: tuple[str, ...] = POSITIVE_EMOTICONS,
                    negative: tuple[str, ...] = NEGATIVE_EMOTICONS) -> DataFrame:
    """Label messages by their emoticons: status_id, label, text without the emoticons.

    Messages with emoticons of both kinds or of none are left out. Emoticons
    count anywhere in the text. Where several begin at one place, the longest is removed.
    """
    def holds(emoticons: tuple[str, ...]) -> Column:
        return F.greatest(F.lit(False), F.lit(False), *[F.contains("text", F.lit(e)) for e in emoticons])

    every = "|".join(re.escape(e) for e in sorted({*positive, *negative}, key=lambda e: (-len(e), e)))
    return (messages.where(holds(positive) != holds(negative))
            .select("status_id", F.when(holds(positive), 1.0).otherwise(0.0).alias("label"),
                    F.regexp_replace("text", every, "").alias("text")))


def train_from_emoticons(spark: SparkSession, data_dir: str, positive: tuple[str, ...] = POSITIVE_EMOTICONS,
                         negative: tuple[str, ...] = NEGATIVE_EMOTICONS, out_dir: str | None = None) -> DataFrame:
    """Train the bigram model on English messages labeled by their emoticons and test it on the labeled corpus.

    Replays count once. Writes ``out_dir/labeled`` (status_id, label, text) and
    ``out_dir/model``. Returns n_positive and n_negative (training messages),
    n_test, n_correct and accuracy; the last two are NULL and no model is saved
    without training messages.
    """
    out = out_dir or new_run_dir(spark, "emoticon_model")
    emoticon_labels(english_messages(spark, data_dir), positive, negative).write.mode("errorifexists").parquet(f"{out}/labeled")
    model = fit_bigram_models(spark.read.parquet(f"{out}/labeled"))[0]
    if model.labels:
        save_packed_model(spark, model, f"{out}/model")
    n_docs = dict(zip(model.labels, model.n_docs))
    trained = F.lit(bool(model.labels))
    return summarize_accuracy(score_texts(parsed_rows(spark, data_dir), model)).select(
        F.lit(n_docs.get(1.0, 0)).cast("bigint").alias("n_positive"), F.lit(n_docs.get(0.0, 0)).cast("bigint").alias("n_negative"),
        "n_test", F.when(trained, F.col("n_correct")).alias("n_correct"), F.when(trained, F.col("accuracy")).alias("accuracy"))
