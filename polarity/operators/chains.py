"""Following references from row to row to their end, with pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage

COMPLETE, BROKEN, CIRCULAR = "complete", "broken", "circular"


def follow_chains(rows: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Where the references of every row with a non-NULL ``next_col`` end: id, outcome, first_id, depth.

    A chain is complete if it ends at a row without a reference, broken if it
    ends at an id that no row has, and circular if it never ends; first_id and
    depth are NULL then. Ids must be unique.

    Each round doubles the distance that an open row has gone, so a chain of n
    rows takes about log2(n) joins. Once a round reaches no further end, all
    open rows lead into circles.
    """
    nodes = rows.select(F.col(id_col).alias("id"), F.col(next_col).alias("at"))
    targets = nodes.select(F.col("id").alias("at"), F.when(F.col("at").isNull(), COMPLETE).otherwise("").alias("kind"))
    # An empty outcome means that the row named by `at` is a reference itself.
    state = cut_lineage(nodes.where("at is not null").join(targets, "at", "left")
                        .select("id", "at", F.lit(1).cast("bigint").alias("depth"), F.coalesce("kind", F.lit(BROKEN)).alias("outcome")))
    ended, open_ = state.where("outcome != ''"), state.where("outcome = ''")
    while not open_.isEmpty():
        known = ended.unionByName(open_).select(F.col("id").alias("at"), *(F.col(c).alias(f"_{c}") for c in ("at", "depth", "outcome")))
        state = cut_lineage(open_.join(known, "at").select(
            "id", F.col("_at").alias("at"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_outcome").alias("outcome")))
        found = state.where("outcome != ''")
        if found.isEmpty():
            ended = ended.unionByName(open_.withColumn("outcome", F.lit(CIRCULAR)))
            break
        ended, open_ = ended.unionByName(found), state.where("outcome = ''")
    whole = F.col("outcome") != CIRCULAR
    return ended.select("id", "outcome", F.when(whole, F.col("at")).alias("first_id"), F.when(whole, F.col("depth")).alias("depth"))
