"""Models in force and chains of reposts against SQL and made-up cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from polarity.operators.asof import count_until, with_latest
from polarity.operators.chains import follow_chains
from polarity.plans import feed_audit, feed_audit_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (feed_audit.score_with_model_in_force, feed_audit_sql.SCORE_WITH_MODEL_IN_FORCE_SQL),
    (feed_audit.repost_chains, feed_audit_sql.REPOST_CHAINS_SQL)], ids=["model in force", "repost chains"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, folder):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 8, 9])
def test_binary_search_in_a_row(spark, size):
    times = [10 * k for k in range(1, size + 1)]
    found = spark.range(0, 10 * size + 15, 5).select("id", count_until(times, F.col("id")).alias("n")).collect()
    assert all(row.n == sum(t <= row.id for t in times) for row in found)


def test_latest_entry(spark):
    day = lambda k: dt.datetime(2026, 2, k)
    entries = spark.createDataFrame([(5, day(3)), (7, day(3)), (9, day(8)), (1, None)], "model_id long, saved_at timestamp")
    rows = spark.createDataFrame([(day(2),), (day(3),), (day(7),), (day(9),), (None,)], "t timestamp")
    assert [r.model_id for r in with_latest(rows, "t", entries, "saved_at", "model_id").orderBy(F.asc_nulls_last("t")).collect()] == [None, 7, 7, 9, None]
    assert with_latest(rows, "t", entries.limit(0), "saved_at", "model_id").where("model_id is not null").count() == 0


def test_chains_of_any_length_end(spark):
    """A chain of 40, one that breaks, a circle of three with a tail, and a row that names itself."""
    rows = [(0, None), *((k, k - 1) for k in range(1, 41)), (50, 99), (51, 50), (52, 51), (60, 61), (61, 62), (62, 60), (63, 60), (64, 63), (70, 70)]
    found = {r.id: (r.outcome, r.first_id, r.depth) for r in follow_chains(spark.createDataFrame(rows, "m long, of long"), "m", "of").collect()}
    want = {k: ("complete", 0, k) for k in range(1, 41)} | {50 + k: ("broken", 99, k + 1) for k in range(3)}
    assert found == want | dict.fromkeys((60, 61, 62, 63, 64, 70), ("circular", None, None))
    assert follow_chains(spark.createDataFrame([(1, None)], "m long, of long"), "m", "of").count() == 0
