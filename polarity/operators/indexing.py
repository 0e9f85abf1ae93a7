"""Gap-free row numbering that scales out.

A plain ``row_number()`` over a global order runs in one task. Here rows are
range-partitioned on the order, each block counts its rows, tiny per-block
offsets are accumulated, and every row gets ``offset + rank within block``.
The blocks are written to the shared checkpoint folder first, so the
numbering is fixed even when an executor is lost and work is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.session import cut_lineage, shared_dir


def ordered_positions(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                      out_col: str = "pos", num_blocks: int | None = None) -> DataFrame:
    """Number rows from 0 within each group (or globally) in ``order_cols`` order.

    Equal order keys get distinct, consecutive numbers in an arbitrary but
    fixed order. Returns ``df`` plus ``out_col`` (BIGINT).
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    shared_dir(spark)
    n = num_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    blocks = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_block", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    stats = (blocks.groupBy("_block", *group_cols)
             .agg(F.count("*").alias("_n"), F.min("_rid").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (block, group): bounded by the partition count times the groups.
    joined = blocks.join(F.broadcast(offsets.select("_block", *group_cols, "_offset", "_first")),
                         ["_block", *group_cols])
    return (joined.withColumn(out_col, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint"))
            .drop("_block", "_rid", "_offset", "_first"))


def row_index(parsed: DataFrame) -> DataFrame:
    """Number parsed rows from 0 by file_name (binary order), then line_no."""
    return (ordered_positions(parsed, ["file_name", "line_no"], out_col="row_idx")
            .select("file_name", "line_no", "row_idx"))


def running_total(rows: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows before this one in the order of ``order_col``.

    Values of ``order_col`` must differ. Rows are summed within range blocks,
    and one total per block carries over to the later ones.
    """
    blocks = cut_lineage(rows.repartitionByRange(order_col)).withColumn("_block", F.spark_partition_id())
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block.
    offsets = blocks.groupBy("_block").agg(F.sum(value_col).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (blocks.join(offsets, "_block")
            .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(value_col).over(before), F.lit(0)))
            .drop("_block", "_offset"))
