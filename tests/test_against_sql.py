"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from polarity.plans import (bigram, corpus, corpus_sql,
                             tfidf, words)
from tests.compare import assert_same_rows


def test_labeled_features_sum_to_hashed_counts(spark, sf001):
    from pyspark.sql import functions as F
    exploded = (bigram.labeled_features(spark, sf001)
                .select("file_name", "line_no", F.explode_outer("features").alias("f"))
                .where(F.col("f").isNotNull())
                .select("file_name", "line_no", F.col("f.bucket").alias("bucket"), F.col("f.count").alias("count")))
    assert_same_rows(exploded, corpus_sql.HASHED_BIGRAM_TF_SQL, sf001)
    assert bigram.labeled_features(spark, sf001).count() == corpus.parsed_rows(spark, sf001).count()
