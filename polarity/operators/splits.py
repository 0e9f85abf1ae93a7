"""Seeded splits and cross-validation folds keyed by hashes of row keys.

Membership depends only on a row's key, never on partitioning or order, so
the same rows fall on the same side on any cluster and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.functions.hashing import hash32, split_draw
from polarity.operators.indexing import ordered_positions


def train_test_split(rows: DataFrame, seed: str = "11", fraction: float = 0.8,
                     key_col: str = "doc_key") -> DataFrame:
    """Add ``is_train``: hash32(seed + ':' + key) / 2^32 < fraction.

    Rows with equal keys (such as repeated lines) fall on the same side.
    """
    return rows.withColumn("is_train", split_draw(seed, F.col(key_col)) < F.lit(float(fraction)))


def hash_segment(key: Column, k: int = 3, prefix: str = "cv") -> Column:
    """Fold of a key: hash32(prefix + ':' + key) mod k."""
    return F.pmod(hash32(F.concat(F.lit(f"{prefix}:"), key)), F.lit(k)).cast("int")


def fold_rotation(docs: DataFrame, rounds: int = 3, key_col: str = "path") -> DataFrame:
    """Assign hash folds and rotate them: round i tests fold (i + 2) mod 3.

    One row per round and document: iteration, path, label, segment, is_train.
    Every document is tested in exactly one round.
    """
    seg = docs.select(key_col, "label", hash_segment(F.col(key_col), rounds).alias("segment"))
    return (seg.withColumn("iteration", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
            .withColumn("is_train", F.col("segment") != F.pmod(F.col("iteration") + 2, F.lit(rounds)))
            .select("iteration", key_col, "label", "segment", "is_train"))


def kfold_assignments(docs: DataFrame, k: int = 5, key_col: str = "path") -> DataFrame:
    """Round i of k tests fold i and trains on the others (fold = hash32('cv:' + key) mod k)."""
    if k < 2:
        raise ValueError("k must be at least 2")
    seg = docs.select(key_col, "label", hash_segment(F.col(key_col), k).alias("segment"))
    return (seg.withColumn("iteration", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
            .withColumn("is_train", F.col("segment") != F.col("iteration"))
            .select("iteration", key_col, "label", "segment", "is_train"))


def contiguous_split(docs: DataFrame, rounds: int = 3) -> DataFrame:
    """Per class, cut the path-ordered documents into three contiguous segments.

    For round i and a class of n documents at positions 0..n-1 (binary path
    order): x = hash32('x:i:label') mod (n + 1) and
    y = x + hash32('y:i:label') mod (n - x + 1). Segment 0 is [0, x), 1 is
    [x, y), 2 is [y, n); segments may be empty. The cuts are seeded, so a
    rerun gives the same segments. Round i tests segment (i + 2) mod 3.
    """
    positioned = ordered_positions(docs.select("path", "label"), ["path"], ["label"], out_col="pos")
    sizes = positioned.groupBy("label").agg(F.count("*").alias("n"))
    lab = F.col("label").cast("int").cast("string")
    it = F.col("iteration").cast("string")
    cuts = (sizes.withColumn("iteration", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
            .withColumn("x", F.pmod(hash32(F.concat(F.lit("x:"), it, F.lit(":"), lab)), F.col("n") + 1))
            .withColumn("y", F.col("x") + F.pmod(hash32(F.concat(F.lit("y:"), it, F.lit(":"), lab)),
                                                 F.col("n") - F.col("x") + 1)))
    # cuts has rounds x classes rows.
    out = positioned.join(F.broadcast(cuts.select("label", "iteration", "x", "y")), "label")
    segment = (F.when(F.col("pos") < F.col("x"), 0).when(F.col("pos") < F.col("y"), 1).otherwise(2))
    return (out.withColumn("segment", segment.cast("int"))
            .withColumn("is_train", F.col("segment") != F.pmod(F.col("iteration") + 2, F.lit(rounds)))
            .select(F.col("iteration").cast("int"), "path", "label", "segment", "is_train"))
