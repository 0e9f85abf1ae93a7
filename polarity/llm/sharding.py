"""Balanced shards that keep linked documents together, by label propagation.

Documents are linked through keys they share. They start in random shards.
Each round, a document asks for the shard in which most of its neighbours lie;
every shard lets in only as many as its quota has room for. Documents without
links then fill the room that is left. At the end the shards are laid end to
end and cut into equal runs, so their row counts differ by at most one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.indexing import ordered_positions
from polarity.session import cut_lineage, table_path

SHARDS = 16
ROUNDS = 5
SLACK = 1.05


def _chance(*columns: str | F.Column) -> F.Column:
    """A repeatable number from 0 to 1 for the given values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _wishes(links: DataFrame, placed: DataFrame, crowded: list[int], large: float) -> DataFrame:
    """Shard in which most neighbours of each node lie, where it isn't the node's own.

    Neighbours are counted per key and shard first, so a key shared by very
    many nodes costs one row per shard. `size` is the neighbours' number as a
    power of two. More than `large` neighbours avoid the crowded shards.
    """
    tallies = links.join(placed, "node").groupBy("key", "shard").agg(F.count("*").alias("votes"))
    choice = F.struct("votes", F.xxhash64("key", "shard").alias("tie"), "shard")
    found = tallies.groupBy("key").agg(F.max(choice).alias("first"), F.max(F.when(~F.col("shard").isin(crowded), choice)).alias("free"), F.sum("votes").alias("n"))
    best = found.select("key", F.when(F.col("n") > large, F.coalesce("free", "first")).otherwise(F.col("first")).alias("best"), F.log2("n").cast("int").alias("size"))
    wanted = links.join(best, "key").groupBy("node").agg(F.max(F.struct("best.votes", "key", "best.shard", "size")).alias("best"))
    return wanted.select("node", F.col("best.key").alias("key"), F.col("best.shard").alias("wish"), F.col("best.size").alias("size")).join(placed, "node").where("wish != shard")


def _loads(placed: DataFrame, shards: int) -> np.ndarray:
    rows = placed.groupBy("shard").count().collect()  # one row per shard
    return np.bincount([row[0] for row in rows], [row[1] for row in rows], shards)


def admitted(flows: np.ndarray, loads: np.ndarray, quota: float) -> np.ndarray:
    """Share of the applicants that each shard lets in, by size of their group.

    `flows` has a row for each shard, wish and size, with the applicants'
    number. Small groups go first. Those who leave a shard make room in it.
    """
    shard, wish, size, asked = flows.T
    demand = np.zeros((len(loads), size.max() + 1))
    np.add.at(demand, (wish, size), asked)
    smaller = np.cumsum(demand, axis=1) - demand
    share, previous = np.ones_like(demand), np.zeros_like(demand)
    while not np.allclose(share, previous, atol=1e-3):
        room = quota - loads + np.bincount(shard, asked * share[wish, size], len(loads))
        share, previous = np.clip((room[:, None] - smaller) / np.maximum(demand, 1), 0, 1), share
    return share


def propagate(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard of every node (node, shard) after label propagation under quotas.

    `nodes` has a unique column node; `links` has node and key, and nodes with
    the same key are neighbours. Nodes start in shards that do not depend on
    their keys. A round accepts a share of each shard's applicants, chosen by
    key so that neighbours move together.
    """
    placed = cut_lineage(links.select("node").distinct().withColumn("shard", (_chance("node") * shards).cast("int")))
    even = nodes.count() / shards
    for turn in range(rounds):
        loads = _loads(placed, shards)
        wishes = cut_lineage(_wishes(links, placed, np.flatnonzero(loads > even).tolist(), even * (SLACK - 1)))
        flows = wishes.groupBy("shard", "wish", "size").count().collect()  # at most one row per two shards and power of two
        if not flows:
            break
        share = admitted(np.array(flows, np.int64), loads, even * SLACK)
        own_share = F.get(F.lit(share.ravel().tolist()), F.col("wish") * share.shape[1] + F.col("size"))
        moves = wishes.where(_chance("key", "wish", F.lit(turn)) < own_share).select("node", "wish")
        placed = cut_lineage(placed.join(moves, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")))
    room = np.maximum(even - _loads(placed, shards), 0)
    bounds = F.lit((np.cumsum(room)[:-1] / max(room.sum(), 1)).tolist())
    filling = F.size(F.filter(bounds, lambda bound: bound <= _chance("node")))
    return nodes.select("node").join(placed, "node", "left").select("node", F.coalesce("shard", filling).alias("shard"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Put documents (doc_id, text) into shards of equal row counts; equal texts are linked.

    Returns one row per row: doc_id, size (UTF-8 bytes of the text plus one),
    text_crc32, law ("rows"), shard, slot (from 0 without gaps in each shard)
    and grown_shard, which is null because growing would move rows. Null
    texts count as empty and are linked with nothing, as are empty ones. More
    copies of a text than a shard holds are linked in several groups.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.when(F.length(text) > 0, F.xxhash64(text, F.crc32(text)))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), key.alias("key"))
    nodes = cut_lineage(rows.withColumn("node", F.monotonically_increasing_id()))
    total = max(nodes.count(), 1)
    shared = nodes.where("key is not null").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    part = F.floor(_chance("node", F.lit("part")) * F.ceil(F.col("n") * shards / total))
    links = cut_lineage(nodes.join(shared, "key").select("node", F.xxhash64("key", part).alias("key")))
    placed = nodes.drop("key").join(propagate(nodes, links, shards, rounds), "node").join(links, "node", "left")
    side = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("node"), F.lit(2)) * 2 - 1).otherwise(0)  # linked rows lie in the middle, away from the cuts
    ranked = ordered_positions(placed.withColumn("side", side), ["shard", "side", "key", "node"])
    cut = ranked.withColumn("shard", F.expr(f"cast(pos * {shards} div {total} as int)"))
    first = F.expr(f"(cast(shard as long) * {total} + {shards - 1}) div {shards}")
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("pos") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return balanced_shards(spark.read.parquet(table_path(data_dir, "documents")))
