"""Stream results that must not depend on how the feed is cut into micro-batches."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from polarity.plans.saved import saved_model
from polarity.session import shared_dir
from polarity.sources.tables import read_status_feed
from polarity.streaming import jobs
from polarity.streaming.sinks import latest_per_key, run_to_end, start_append, start_changelog
from polarity.streaming.sources import read_feed_stream


@pytest.fixture(scope="module")
def landing(spark, odd):
    """The feed in row order as six files, and as one."""
    root = f"{shared_dir(spark)}/test-order-{uuid.uuid4().hex[:8]}"
    feed = read_status_feed(spark, odd, spread_rows=False).withColumn("_row", F.monotonically_increasing_id())
    for files in (1, 6):
        (feed.repartitionByRange(files, "_row").sortWithinPartitions("_row").drop("_row")
         .write.parquet(f"{root}/{files}"))
    return root


def _both(spark, landing, start, read):
    found = []
    for files in (1, 6):
        out = f"{landing}/out-{uuid.uuid4().hex[:8]}"
        run_to_end(start(read_feed_stream(spark, f"{landing}/{files}", 1), out))
        found.append(sorted(map(tuple, read(out).collect()), key=str))
    return found


def test_author_totals(spark, landing, odd):
    model = saved_model(spark, odd, 1002)
    one, six = _both(spark, landing,
                     lambda feed, out: start_changelog(jobs.user_sentiment(feed, model), f"{out}/log", f"{out}/ck", True),
                     lambda out: latest_per_key(spark, f"{out}/log", ["user_id"]))
    assert one == six and sum(row[3] for row in one) > 6000


def test_late_rows(spark, landing):
    one, six = _both(spark, landing,
                     lambda feed, out: start_append(jobs.late_arrivals(feed), f"{out}/sink", f"{out}/ck", True),
                     lambda out: spark.read.parquet(f"{out}/sink").dropDuplicates(["status_id"]))
    assert one == six and one


def test_users_per_hour(spark, landing):
    one, six = _both(spark, landing,
                     lambda feed, out: start_changelog(jobs.distinct_users_per_hour(feed), f"{out}/log", f"{out}/ck", True),
                     lambda out: latest_per_key(spark, f"{out}/log", ["hour_start"]))
    assert [row[0] for row in one] == [row[0] for row in six]
    assert sum(row[1] for row in six) == pytest.approx(sum(row[1] for row in one), rel=0.01)
