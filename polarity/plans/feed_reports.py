"""Reports on the scored feed: hashtags by day, reach of reposted messages, and drift between models.

Every message counts once, however often the feed replays it, and belongs to
the UTC day on which it was posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.functions.dates import utc_day
from polarity.plans.saved import DEFAULT_MODEL_ID, english_messages, saved_model, score_texts, scored_by_two
from polarity.sources.tables import read_status_feed

NEWER_MODEL_ID = 1003
TOP_HASHTAGS = 20
HASHTAG = r"#([\p{L}\p{Nd}_]+)"


def model_drift(spark: SparkSession, data_dir: str, model_a: int = DEFAULT_MODEL_ID,
                model_b: int = NEWER_MODEL_ID) -> DataFrame:
    """Per day, the share of English messages for which two models predict the same label."""
    agree = F.count_if(F.col("prediction_a") == F.col("prediction_b"))
    return (scored_by_two(spark, data_dir, model_a, model_b)
            .groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count("*").alias("n_statuses"), agree.alias("n_agree"))
            .withColumn("agreement", F.col("n_agree") / F.col("n_statuses")))


def hashtag_sentiment(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                      k: int = TOP_HASHTAGS) -> DataFrame:
    """Per day, the k hashtags that most English messages use, with those messages' predictions.

    Case does not distinguish hashtags, and a message counts once for each.
    Only messages with a hashtag are scored. Counting precedes the ranking, so
    a day's ranking sees one row per hashtag.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), 1), F.lower))
    tagged = english_messages(spark, data_dir).where(F.col("text").rlike(HASHTAG)).select("created_at", "text")
    uses = (score_texts(tagged, saved_model(spark, data_dir, model_id))
            .select(utc_day(F.col("created_at")).alias("day"), "prediction", F.explode_outer(tags).alias("hashtag")))
    counted = uses.groupBy("day", "hashtag").agg(
        F.count("*").alias("n_statuses"), F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
        F.count_if(F.col("prediction") == 0.0).alias("n_negative"))
    order = Window.partitionBy("day").orderBy(F.desc("n_statuses"), "hashtag")
    return (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "n_statuses", "n_positive", "n_negative"))


def repost_reach(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every reposted English message with its prediction, its reposts and the authors who reposted it.

    Reposts may arrive before their original; those of messages that the feed
    does not hold are left out. Reposts are counted per author first, so a
    message that spreads widely is not counted by one task.
    """
    reposts = (read_status_feed(spark, data_dir).where(F.col("repost_of").isNotNull())
               .select("status_id", "user_id", "repost_of").dropDuplicates(["status_id"]))
    reach = (reposts.groupBy("repost_of", "user_id").agg(F.count("*").alias("n"))
             .groupBy("repost_of").agg(F.sum("n").alias("n_reposts"), F.count("*").alias("n_users")))
    originals = english_messages(spark, data_dir).select("status_id", "text")
    reposted = originals.join(reach, originals["status_id"] == reach["repost_of"])
    return score_texts(reposted, saved_model(spark, data_dir, model_id)).select(
        "status_id", "prediction", "n_reposts", "n_users")
