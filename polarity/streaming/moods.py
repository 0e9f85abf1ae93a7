"""Authors whose latest messages turn from positive to negative or back.

The stream keeps a few numbers per author: the last message seen, the current
streak of equal predictions and the mood. Event-time timers forget authors who
have been idle too long. Messages must come in the order of ``ingested_at``,
as a feed delivers them; within a micro-batch any order will do.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import Any, NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from polarity.operators.bayes import PackedModel
from polarity.plans.saved import score_texts
from polarity.streaming.sinks import run_to_end, start_append
from polarity.streaming.sources import read_feed_stream

STREAK = 3
IDLE = timedelta(days=7)
# Messages of one instant may be spread over two micro-batches.
WATERMARK = "1 minute"
SHIFTS = "user_id long, status_id long, shifted_at timestamp, prediction double"
STATE = "last_at long, last_id long, prediction double, streak int, mood double"


class Author(NamedTuple):
    """What is known of an author: the last message (time in microseconds, id), its streak and the mood."""

    last_at: int
    last_id: int
    prediction: float
    streak: int
    mood: float | None


def follow(author: Author | None, messages: Iterable[tuple[int, int, float]], streak: int, idle: int) -> tuple[Author | None, list[tuple[int, int, float]]]:
    """The author after ``messages`` (time, id, prediction; in order) and the messages that shifted the mood.

    Messages at or before the last one are replays and are skipped.
    """
    shifts = []
    for at, status_id, prediction in messages:
        if author and (at, status_id) <= (author.last_at, author.last_id):
            continue
        if author and at - author.last_at > idle:
            author = None
        length = author.streak + 1 if author and author.prediction == prediction else 1
        mood = author.mood if author else None
        if length >= streak and mood != prediction:
            if mood is not None:
                shifts.append((at, status_id, prediction))
            mood = prediction
        author = Author(at, status_id, prediction, min(length, streak), mood)
    return author, shifts


# Ship this module's code with the function so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mood_shifts(stream: DataFrame, model: PackedModel, streak: int = STREAK, idle: timedelta = IDLE) -> DataFrame:
    """One row per shift: user_id, status_id (the message that completes it), shifted_at, prediction (the new mood).

    English messages are scored before the shuffle, which then carries numbers
    only. An author's mood is the prediction of the last ``streak`` messages if
    these agree, and else stays; the first mood is no shift.
    """
    idle_us = idle // timedelta(microseconds=1)

    def update(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Most authors have a few messages and no shift, so plain lists are used and no empty frame is built.
        messages = sorted(m for part in parts for m in zip(part["at"].tolist(), part["status_id"].tolist(), part["prediction"].tolist()))
        author, shifts = follow(Author(*state.get) if state.exists else None, messages, streak, idle_us)
        state.update(tuple(author))
        state.setTimeoutTimestamp(max((author.last_at + idle_us) // 1000, state.getCurrentWatermarkMs()) + 1)
        if shifts:
            yield pd.DataFrame({"user_id": [key[0]] * len(shifts), "status_id": [s[1] for s in shifts],
                                "shifted_at": pd.to_datetime([s[0] for s in shifts], unit="us"), "prediction": [s[2] for s in shifts]})

    messages = stream.where((F.col("lang") == "en") & F.col("text").isNotNull()).withWatermark("ingested_at", WATERMARK)
    scored = score_texts(messages.select("user_id", "status_id", "ingested_at", F.unix_micros("ingested_at").alias("at"), "text"), model)
    return scored.drop("text").groupBy("user_id").applyInPandasWithState(update, SHIFTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def resume_mood_shifts(spark: SparkSession, source: str, model: PackedModel, sink_dir: str, checkpoint_dir: str,
                       streak: int = STREAK, idle: timedelta = IDLE) -> DataFrame:
    """Run (or resume) the job over everything now in ``source`` and return all shifts so far."""
    shifts = mood_shifts(read_feed_stream(spark, source), model, streak, idle)
    run_to_end(start_append(shifts, sink_dir, checkpoint_dir, available_now=True))
    return spark.read.schema(SHIFTS).parquet(sink_dir)
