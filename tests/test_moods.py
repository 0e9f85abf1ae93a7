"""Mood shifts on the stream. All messages are made up."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from polarity.plans.bigram import fit_bigram_models
from polarity.session import shared_dir
from polarity.sources.tables import STATUS_FEED_SCHEMA
from polarity.streaming.moods import follow, resume_mood_shifts

START = dt.datetime(2026, 2, 1)
WEEK = 7 * 24 * 60


def plain_shifts(messages, n=3, idle=WEEK):
    """Shifts from the full history: user, time and id in order, each with its prediction."""
    out, mood, past = [], None, []
    for at, status_id, prediction in sorted(set(messages)):
        if past and at - past[-1][0] > idle:
            mood, past = None, []
        past.append((at, prediction))
        last = {p for _, p in past[-n:]}
        if len(past) >= n and len(last) == 1 and mood != prediction:
            if mood is not None:
                out.append((at, status_id, prediction))
            mood = prediction
    return out


def test_any_cut_of_the_history_gives_the_same_shifts():
    pick = random.Random(1)
    for _ in range(300):
        at, messages = 0, []
        for k in range(pick.randint(1, 25)):
            at += pick.choice([0, 1, 50, 5000, WEEK, WEEK + 1])
            messages.append((at, k, pick.choice([0.0, 1.0, 1.0])))
        author, found, cut = None, [], pick.randint(0, len(messages))
        for part in (messages[:cut], messages[max(0, cut - 2) : cut + 3], messages[cut:]):
            author, shifts = follow(author, part, 3, WEEK)
            found += shifts
        assert found == plain_shifts(messages)


def _feed(spark, rows):
    """Rows (user, minute, id, text) as feed messages."""
    full = [(i, START, START + dt.timedelta(minutes=m), user, "u", "en", text, None) for user, m, i, text in rows]
    return spark.createDataFrame(full, STATUS_FEED_SCHEMA).repartition(3)


def test_shifts_survive_restarts_and_idle_authors_start_anew(spark):
    run = f"{shared_dir(spark)}/test-moods-{uuid.uuid4().hex[:8]}"
    train = spark.createDataFrame([("good day", 1.0), ("so good", 1.0), ("bad day", 0.0), ("so sad", 0.0)], "text string, label double")
    model = fit_bigram_models(train)[0]
    good, bad = "good", "bad"
    turn = [(1, k, k, good) for k in range(3)] + [(1, 10 + k, 10 + k, bad) for k in range(2)]
    away = [(2, k, 20 + k, good) for k in range(3)]
    installments = [turn + away + turn[:1], [(1, 13, 13, bad), (1, 12, 11, bad), (1, 14, 14, good)],
                    [(3, WEEK + 50, 30, good)], [(2, WEEK + 60 + k, 40 + k, bad) for k in range(3)] + [(3, WEEK + 60, 31, None)]]
    for k, rows in enumerate(installments):
        _feed(spark, rows).write.parquet(f"{run}/landing/{k}")
        found = resume_mood_shifts(spark, f"{run}/landing/*", model, f"{run}/sink", f"{run}/checkpoint")
    minutes = lambda row: int((row.shifted_at - START).total_seconds() // 60)
    assert [(r.user_id, r.status_id, minutes(r), r.prediction) for r in found.collect()] == [(1, 11, 12, 0.0)]
