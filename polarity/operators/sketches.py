"""Bounded-memory summaries: distinct counts, heavy hitters, top-k.

All of them aggregate partially on every partition and merge small sketches,
so memory per task is bounded however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# DataSketches HLL with 2^16 registers: about 0.4% relative standard error,
# and exact-coupon list mode for small cardinalities.
HLL_LG_K = 16
# Frequent-items sketch capacity; the count error is below 3.5 / capacity of
# the total weight of the group.
TOP_K_CAPACITY = 10000


def approx_distinct_per_group(df: DataFrame, group_col: str, value_col: str,
                              out_col: str = "distinct_estimate") -> DataFrame:
    """Estimated distinct ``value_col`` per group with a mergeable HLL sketch."""
    return (df.groupBy(group_col)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), HLL_LG_K)).alias(out_col))
            .select(group_col, F.col(out_col).cast("double")))


def heavy_hitters(df: DataFrame, group_col: str, value_col: str, report_share: float = 0.0075,
                  max_reported: int = 1000) -> DataFrame:
    """Items whose estimated share of their group is at least ``report_share``.

    One pass: per group, a frequent-items sketch and the exact total weight.
    With the default capacity the estimate is within 0.05% of the group total,
    so every item of at least 1% is reported and none below 0.5%.
    """
    sketch = F.expr(f"approx_top_k({value_col}, {int(max_reported)}, {TOP_K_CAPACITY})")
    per_group = df.groupBy(group_col).agg(F.count("*").alias("_total"), sketch.alias("_top"))
    return (per_group.select(group_col, "_total", F.explode("_top").alias("_t"))
            .select(group_col, F.col("_t.item").alias(value_col),
                    F.col("_t.count").cast("double").alias("n_estimate"), "_total")
            .where(F.col("n_estimate") >= F.lit(report_share) * F.col("_total"))
            .drop("_total"))


def top_k_per_group(counts: DataFrame, group_col: str, item_col: str, count_col: str, k: int,
                    spread: int = 64) -> DataFrame:
    """Exact top-k per group by count descending, ties by item ascending.

    Ranking runs in two stages so that no task holds a whole group: first
    within ``spread`` hash slices of each group, then over the at most
    ``spread * k`` survivors per group.
    """
    order = [F.col(count_col).desc(), F.col(item_col).asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64(item_col), F.lit(spread)))
    first = (sliced.withColumn("_r", F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order)))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
