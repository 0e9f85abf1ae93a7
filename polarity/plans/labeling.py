"""What to label by hand next, and which labels to look at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions.hashing import split_draw
from polarity.operators.bayes import PackedModel, best_label, collect_stats, hashed_nb_stats, pack_models
from polarity.operators.features import with_bigram_buckets
from polarity.plans.bigram import NUM_BUCKETS, SMOOTHING
from polarity.plans.corpus import BIGRAM_SEED, parse_quoted, parsed_rows
from polarity.plans.saved import DEFAULT_MODEL_ID, english_messages, saved_model
from polarity.session import cut_lineage

QUEUE_LENGTH = 1000
FOLDS = 5
SUSPECT_PROBABILITY = 0.95


def unlabeled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """English messages that are no reposts and whose text nobody has labeled: status_id, text.

    Of equal texts, the lowest status_id stays. One aggregation by text both
    drops repeats and finds the labeled ones, so a text that floods the feed is
    reduced before the shuffle.
    """
    messages = english_messages(spark, data_dir, distinct=False).where("repost_of is null").select("text", "status_id")
    labeled = parse_quoted(spark, data_dir).select("text", F.lit(None).cast("bigint").alias("status_id"))
    texts = messages.unionByName(labeled).groupBy("text").agg(
        F.min("status_id").alias("status_id"), F.bool_or(F.col("status_id").isNull()).alias("is_labeled"))
    return texts.where("not is_labeled").select("status_id", "text")


def labeling_queue(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID, k: int = QUEUE_LENGTH) -> DataFrame:
    """The k unlabeled messages that a saved model is least sure about: rank, status_id, text, prediction, margin.

    The margin is the distance between the two best class scores; ties go to the
    lower status_id. A model with one class is always sure and gives no rows.
    """
    model = saved_model(spark, data_dir, model_id)
    scored = model.score(with_bigram_buckets(unlabeled_messages(spark, data_dir), model.num_features))
    ordered = F.sort_array("scores", asc=False)
    margins = scored.select("status_id", "text", "prediction", F.round(F.get(ordered, F.lit(0)) - F.get(ordered, F.lit(1)), 6).alias("margin"))
    if len(model.labels) < 2:
        margins = margins.limit(0)
    # Each task keeps its best k rows, so the ranking sees no more than k.
    first = margins.orderBy("margin", "status_id").limit(k)
    return first.select(F.row_number().over(Window.orderBy("margin", "status_id")).alias("rank"), "status_id", "text", "prediction", "margin")


def _fold_models(rows: DataFrame) -> dict[int, PackedModel]:
    """One model per fold, fitted on the rows of all other folds, from one pass over the rows."""
    counted = hashed_nb_stats(rows, group_cols=("fold",))
    others = (counted.withColumn("held_out", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).where("held_out != fold")
              .groupBy("held_out", "label", "bucket").agg(F.sum("s").alias("s")))
    stats = collect_stats(others, ("held_out",))
    return {fold: pack_models(stats, NUM_BUCKETS, [SMOOTHING], group=(fold,))[0] for fold in {key[0] for key in stats}}


def suspect_labels(spark: SparkSession, data_dir: str, threshold: float = SUSPECT_PROBABILITY) -> DataFrame:
    """Labeled lines that a model trained without them would label otherwise, with at least this probability.

    Rows are dealt to five folds by their key, so that repeated lines share one,
    and each is scored by the model of the other four. Returns file_name,
    line_no, label, prediction, probability; nothing for a fold whose others are empty.
    """
    fold = F.floor(FOLDS * split_draw(BIGRAM_SEED, F.col("doc_key"))).cast("int")
    rows = with_bigram_buckets(parsed_rows(spark, data_dir).withColumn("fold", fold), NUM_BUCKETS)
    scores, prediction = F.lit(None).cast("array<double>"), F.lit(None).cast("double")
    for held_out, model in _fold_models(rows).items():
        own = F.col("fold") == held_out
        scores = F.when(own, F.array(*model.class_scores(F.col("buckets")))).otherwise(scores)
        prediction = F.when(own, best_label(F.col("scores"), model.labels)).otherwise(prediction)
    scored = rows.withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    total = F.aggregate(F.transform("scores", lambda s: F.exp(s - F.col("best"))), F.lit(0.0), lambda total, p: total + p)
    judged = scored.select("file_name", "line_no", "label", prediction.alias("prediction"), (1 / total).alias("probability"))
    # Written before filtering, so that no filter moves below the scores and computes them again.
    return cut_lineage(judged).where((F.col("prediction") != F.col("label")) & (F.col("probability") >= threshold))
