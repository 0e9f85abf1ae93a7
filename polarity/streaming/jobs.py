"""The streaming jobs.

Each ``start_*`` function builds and starts a query on any feed stream and
returns the running :class:`StreamingQuery` (5-second micro-batches by
default). The other job functions run their query until everything available
is processed and return the sink's content.

Lateness is ``ingested_at - created_at``. Replays are exact copies of a
status that arrive later. Where every status must count once however late it
comes, its id is kept in the state store, without a watermark that would drop
rows; the windows alone, which close for good, run under a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.operators.bayes import PackedModel
from polarity.plans.bigram import PREVIEW_ROWS
from polarity.plans.saved import DEFAULT_MODEL_ID, save_model, saved_model, score_texts
from polarity.session import new_run_dir
from polarity.sources.models import load_packed_model
from polarity.streaming.sinks import latest_per_key, run_to_end, run_until_idle, start_append, start_changelog, start_console
from polarity.streaming.sources import feed_table_stream, read_feed_stream

LATE_AFTER = "2 hours"
LATE_AFTER_SECONDS = 2 * 3600
# Event-time watermark on created_at: the lateness bound plus a margin for
# arrival disorder within a micro-batch.
EVENT_TIME_DELAY = "2 hours 5 minutes"


def delay_seconds() -> F.Column:
    """ingested_at - created_at in seconds, with fractions."""
    return (F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)


def english(stream: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose lang is exactly ``lang`` and whose text is not NULL."""
    return stream.where((F.col("lang") == F.lit(lang)) & F.col("text").isNotNull())


def on_time(stream: DataFrame) -> DataFrame:
    """Rows that arrived at most two hours after they were posted."""
    return stream.where(delay_seconds() <= F.lit(float(LATE_AFTER_SECONDS)))


# ---------------------------------------------------------------- scorer

def scored_stream(stream: DataFrame, model: PackedModel) -> DataFrame:
    """English messages with their prediction; stateless and map-only."""
    return score_texts(english(stream).select("status_id", "text"), model)


def start_stream_classifier(stream: DataFrame, model: PackedModel, sink_dir: str, checkpoint_dir: str,
                            available_now: bool = False) -> StreamingQuery:
    """Score a feed stream with a model loaded once, appending status_id, text, prediction."""
    return start_append(scored_stream(stream, model), sink_dir, checkpoint_dir, available_now,
                        name=None)


def start_stream_preview(stream: DataFrame, model: PackedModel, num_rows: int = 10) -> StreamingQuery:
    """Print each micro-batch's first rows of (text, prediction) to the console."""
    return start_console(scored_stream(stream, model).select("text", "prediction"), num_rows)


def stream_classifier(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                      out_dir: str | None = None) -> DataFrame:
    """Score the stored feed as a stream with a saved model and return the sink.

    The scorer runs as it does on a live feed, in 5-second micro-batches, and
    stops once it has caught up.
    """
    out = out_dir or new_run_dir(spark, "stream_classifier")
    model = saved_model(spark, data_dir, model_id)
    run_until_idle(start_stream_classifier(feed_table_stream(spark, data_dir), model, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink").select("status_id", "text", "prediction")


def train_and_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the bigram model, save it, load it and score the stored feed with it, read as a stream.

    The model goes to ``out_dir/model`` and is loaded once, before the stream
    starts. Each 5-second micro-batch is added to ``out_dir/scored`` and its
    first rows are printed. Returns status_id, text and prediction of every
    English message, replays included.
    """
    out = out_dir or new_run_dir(spark, "train_and_stream")
    save_model(spark, data_dir, f"{out}/model")
    model = load_packed_model(spark, f"{out}/model")
    run_until_idle(start_changelog(scored_stream(feed_table_stream(spark, data_dir), model), f"{out}/scored",
                                   f"{out}/checkpoint", preview_rows=PREVIEW_ROWS))
    return spark.read.parquet(f"{out}/scored").select("status_id", "text", "prediction")


def resume_stream_classifier(spark: SparkSession, source: str, model: PackedModel, sink_dir: str,
                             checkpoint_dir: str) -> DataFrame:
    """Run (or resume) the scorer over everything now in ``source`` and return the sink.

    Called again on the same checkpoint after new files arrive, it processes
    only the new files: nothing is lost or repeated across the restart.
    """
    run_to_end(start_stream_classifier(read_feed_stream(spark, source), model, sink_dir,
                                       checkpoint_dir, available_now=True))
    return spark.read.parquet(sink_dir).select("status_id", "text", "prediction")


# ---------------------------------------------------------------- ingestion

def start_ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = False) -> StreamingQuery:
    """Append the feed, all columns unchanged, to a Parquet table."""
    return start_append(stream, table_dir, checkpoint_dir, available_now)


def ingest_feed(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 4) -> DataFrame:
    """Ingest every file now in ``landing_dir`` into ``table_dir``, in 5-second micro-batches, and return the table."""
    stream = read_feed_stream(spark, landing_dir, max_files_per_trigger)
    run_until_idle(start_ingest(stream, table_dir, checkpoint_dir))
    return spark.read.parquet(table_dir)


# ---------------------------------------------------------------- late arrivals

def late_arrivals(stream: DataFrame) -> DataFrame:
    """Rows that arrived more than two hours after posting, replays included."""
    late = stream.where(delay_seconds() > F.lit(float(LATE_AFTER_SECONDS)))
    return late.select("status_id", "created_at", "ingested_at", delay_seconds().alias("delay_seconds"))


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine late messages of the stored feed, read as a stream.

    The stream appends every late row and keeps no state; replays are exact
    copies and are dropped when the quarantine is read.
    """
    out = out_dir or new_run_dir(spark, "stream_late_arrivals")
    run_to_end(start_append(late_arrivals(feed_table_stream(spark, data_dir)), f"{out}/sink",
                            f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/sink").dropDuplicates(["status_id"])


def late_counts_by_hour(stream: DataFrame) -> DataFrame:
    """Distinct statuses per hour of ingestion, and how many of them were late."""
    late = F.count_if(delay_seconds() > F.lit(float(LATE_AFTER_SECONDS)))
    return (stream.select("status_id", "created_at", "ingested_at").dropDuplicates(["status_id"])
            .groupBy(F.window("ingested_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_statuses"), late.alias("n_late"))
            .select(F.col("w.start").alias("hour_start"), "n_statuses", "n_late"))


def stream_late_arrivals_by_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late and all messages per hour of ingestion over the stored feed, read as a stream."""
    out = out_dir or new_run_dir(spark, "stream_late_arrivals_by_hour")
    run_to_end(start_changelog(late_counts_by_hour(feed_table_stream(spark, data_dir)),
                               f"{out}/changelog", f"{out}/checkpoint", available_now=True))
    return latest_per_key(spark, f"{out}/changelog", ["hour_start"]).select("hour_start", "n_statuses", "n_late")


# ---------------------------------------------------------------- windows

def sentiment_windows(stream: DataFrame, model: PackedModel, window: str = "10 minutes") -> DataFrame:
    """Positive and negative on-time English messages per event-time window.

    Late messages are filtered out; the watermark on created_at lets Spark
    drop a window's state once no on-time message can still reach it.
    """
    msgs = (on_time(english(stream)).withWatermark("created_at", EVENT_TIME_DELAY)
            .dropDuplicatesWithinWatermark(["status_id"]))
    scored = score_texts(msgs.select("status_id", "created_at", "text"), model)
    return (scored.groupBy(F.window("created_at", window).alias("w"), "prediction")
            .agg(F.count("*").alias("n_statuses"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "prediction", "n_statuses"))


def final_sentiment_windows(spark: SparkSession, source: str, model: PackedModel, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Write every closed window of the feed in ``source`` once and return them.

    A window is written when the watermark passes its end, so the newest
    windows wait in the state for later messages. Files must arrive in the
    order of ingestion; ``max_files_per_trigger`` bounds each micro-batch.
    """
    windows = sentiment_windows(read_feed_stream(spark, source, max_files_per_trigger), model)
    run_to_end(start_append(windows, f"{out_dir}/sink", f"{out_dir}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out_dir}/sink")


def distinct_users_per_hour(stream: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per event-time hour of on-time messages.

    Each hour keeps a DataSketches HLL sketch in state, not the user ids: it
    stores exact coupons while an hour has few authors and 2^lg_k registers
    (about 0.8% relative error at lg_k 14) once it has many. With one sketch
    per hour the state stays small, so no watermark drops rows.
    """
    return (on_time(stream).groupBy(F.window("created_at", "1 hour").alias("w"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_estimate"))
            .select(F.col("w.start").alias("hour_start"), "users_estimate"))


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Distinct-author estimates per hour over the stored feed, read as a stream."""
    out = out_dir or new_run_dir(spark, "approx_distinct_users_per_hour")
    run_to_end(start_changelog(distinct_users_per_hour(feed_table_stream(spark, data_dir)),
                               f"{out}/changelog", f"{out}/checkpoint", available_now=True))
    return latest_per_key(spark, f"{out}/changelog", ["hour_start"]).select(
        "hour_start", F.col("users_estimate").cast("double"))


# ---------------------------------------------------------------- per-user totals

def user_sentiment(stream: DataFrame, model: PackedModel) -> DataFrame:
    """Running per-author counts of positive, negative and all English messages.

    Every status counts once, in whatever order the feed delivers it.
    Aggregation is partial per micro-batch before the shuffle, so a very
    active account is collapsed map-side.
    """
    msgs = english(stream).dropDuplicates(["status_id"])
    scored = score_texts(msgs.select("status_id", "user_id", "text"), model)
    return (scored.groupBy("user_id")
            .agg(F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
                 F.count_if(F.col("prediction") == 0.0).alias("n_negative"),
                 F.count("*").alias("n_total")))


def stream_user_sentiment(spark: SparkSession, data_dir: str, model_id: int = DEFAULT_MODEL_ID,
                          out_dir: str | None = None) -> DataFrame:
    """Per-author sentiment totals over the stored feed, read as a stream."""
    out = out_dir or new_run_dir(spark, "stream_user_sentiment")
    model = saved_model(spark, data_dir, model_id)
    run_to_end(start_changelog(user_sentiment(feed_table_stream(spark, data_dir), model),
                               f"{out}/changelog", f"{out}/checkpoint", available_now=True))
    return latest_per_key(spark, f"{out}/changelog", ["user_id"]).select(
        "user_id", *[F.col(c).cast("bigint") for c in ("n_positive", "n_negative", "n_total")])
