"""The trie of conversations that begin with the same turns.

Conversations are sorted by their turns into range shards. Within a shard,
padded matrices of turn ids are sorted column by column; the columns' change
masks, accumulated with OR, say how many turns each conversation shares with
the one before. A node of the trie is then a stretch of rows at one depth, and
all nodes are summed up at once. Each value is a sum over the node's
conversations, so nodes that reach over the edge of a shard are added up
afterwards.

A turn's id is a 64-bit hash of its role and text. Only turns after equal
beginnings are ever compared, so a chance match needs billions of conversations
that go on differently from the same point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.llm.words import ragged
from polarity.session import cut_lineage

TURNS_PER_SHARD = 500_000
COLUMNS = 16
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def in_order(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray, convs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by their turns and then by conversation, and how many first turns each shares with the row before.

    The turns of row r are the `sizes[r]` values from starts[r] on. They are
    compared some columns at a time, and only rows that agree so far with
    another one are compared further, so one very long row costs little.
    """
    codes = np.unique(turns, return_inverse=True)[1].astype(np.int64) + 1
    order, shared = np.arange(len(convs)), np.zeros(len(convs), np.int64)
    places, group, done = order.copy(), np.zeros(len(convs), np.int64), 0
    while len(places):
        rows = order[places]
        width = np.clip(sizes[rows] - done, 0, COLUMNS)
        padded = np.zeros((len(rows), COLUMNS), np.int64)
        padded[np.repeat(np.arange(len(rows)), width), ragged(np.zeros(len(rows), np.int64), width)] = codes[ragged(starts[rows] + done, width)]
        more = sizes[rows] > done + COLUMNS
        by = np.lexsort((convs[rows], more, *padded.T[::-1], group))
        rows, width, padded, group, more = rows[by], width[by], padded[by], group[by], more[by]
        order[places] = rows
        first = np.concatenate([[True], group[1:] != group[:-1]])
        changed = np.ones(padded.shape, bool)
        changed[1:] = padded[1:] != padded[:-1]
        changed[first] = True
        np.logical_or.accumulate(changed, axis=1, out=changed)
        same = COLUMNS - changed.sum(axis=1)
        shared[places] += np.minimum(same, np.minimum(width, np.concatenate([[0], width[:-1]])))
        group = np.cumsum(changed[:, -1])
        more &= np.bincount(group, more)[group] > 1
        places, group, done = places[more], group[more], done + COLUMNS
    return order, shared


def _paths(turns: np.ndarray, depth: int) -> list[bytes]:
    """A key for each beginning of a row, from none of its turns to `depth` of them."""
    state, keys = hashlib.sha256(), []
    for turn in [b"", *(turns[k : k + 1].tobytes() for k in range(depth))][: depth + 1]:
        state.update(turn)
        keys.append(state.digest())
    return keys


def _ends(order: np.ndarray, shared: np.ndarray, sizes: np.ndarray, convs: np.ndarray) -> Iterator[tuple[int, str]]:
    """For each distinct row, its first place and the ids of the conversations with just these turns."""
    again = np.zeros(len(order), bool)
    again[1:] = (shared[1:] == sizes[order[1:]]) & (sizes[order[1:]] == sizes[order[:-1]])
    firsts = np.flatnonzero(~again).tolist()
    names = [str(c) for c in convs[order].tolist()]
    for a, b in zip(firsts, [*firsts[1:], len(names)]):
        yield a, ",".join(names[a:b])


def shard_nodes(turns: np.ndarray, chars: np.ndarray, sizes: np.ndarray, convs: np.ndarray, before: int, after: int) -> pa.Table:
    """Nodes of one shard.

    `before` and `after` say how many turns its first and last row share with
    the next row outside, -1 if there is none. Nodes that go on outside carry
    a key, and `ends` holds their conversations' ids rather than the digest.
    """
    starts = np.cumsum(sizes) - sizes
    order, shared = in_order(turns, starts, sizes, convs)
    shared[0] = before
    following = np.append(shared[1:], after)
    size, begin = sizes[order], starts[order]
    row = np.repeat(np.arange(len(order)), size + 1)
    cell = np.cumsum(size + 1) - size - 1
    depth = ragged(np.zeros(len(order), np.int64), size + 1)
    total = np.concatenate([[0], np.cumsum(chars)])
    by = np.argsort(depth, kind="stable")
    row, depth = row[by], depth[by]
    new = shared[row] < depth
    new[0] = True
    new[1:] |= depth[1:] != depth[:-1]
    first = np.flatnonzero(new)
    node = np.empty(len(by), np.int64)
    node[by] = np.cumsum(new) - 1  # by row and depth
    saved = np.maximum(total[begin[row] + np.maximum(shared[row], 0)] - total[begin[row] + np.maximum(depth - 1, 0)], 0)
    sums = {
        "n_convs": np.ones(len(row), np.int64), "n_children": (size[row] > depth) & (shared[row] <= depth),
        "n_leaves": following[row] < size[row], "saved_tokens": saved}
    out = {name: np.add.reduceat(values.astype(np.int64), first) for name, values in sums.items()}
    smallest = np.minimum.reduceat(convs[order][row], first)
    parent = np.where(depth[first] > 0, node[np.maximum(cell[row[first]] + depth[first] - 1, 0)], -1)
    keys: list[bytes | None] = [None] * len(first)
    for place, reach in ((0, before), (len(order) - 1, after)):
        for level, key in enumerate(_paths(turns[begin[place] : begin[place] + size[place]], reach) if reach >= 0 else []):
            keys[node[cell[place] + level]] = key
    ends: list[str] = [""] * len(first)
    for place, ids in _ends(order, shared, sizes, convs):
        ends[node[cell[place] + size[place]]] = ids
    ends = [ids if key else hashlib.sha256(ids.encode()).hexdigest() for ids, key in zip(ends, keys)]
    parents = [None if p < 0 or keys[p] else int(smallest[p]) for p in parent.tolist()]
    return pa.table({
        "conv_id": smallest, "depth": depth[first], "parent_conv_id": pa.array(parents, pa.int64()), **out, "ends": pa.array(ends, pa.string()),
        "key": pa.array(keys, pa.binary()), "parent_key": pa.array([None if p < 0 else keys[p] for p in parent.tolist()], pa.binary())})


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node for all rows with a key; they follow each other in the order of the shards."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, parts in groupby(rows, lambda row: row["key"]):
        node, digest, empty = None, hashlib.sha256(), True
        for part in parts:
            if part["ends"]:
                digest.update(("" if empty else ",").encode() + part["ends"].encode())
                empty = False
            if node is None:
                node = part
            else:
                node |= {name: node[name] + part[name] for name in _SUMS} | {"conv_id": min(node["conv_id"], part["conv_id"])}
        yield pa.RecordBatch.from_pylist([{**node, "ends": digest.hexdigest()}], schema=_arrow_schema())


def _arrow_schema() -> pa.Schema:
    numbers = [(field.split()[0], pa.int64()) for field in _NODE.split(", ")]
    return pa.schema([*numbers, ("ends", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())])


def _neighbours(shards: DataFrame) -> Mapping[int, tuple[int, int]]:
    """For each shard, the turns that its first and last row share with the shards beside it: two numbers a shard."""
    edges = shards.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    side = Window.orderBy("shard")

    def common(a: F.Column, b: F.Column) -> F.Column:
        same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same).cast("long"), F.lit(-1))

    found = edges.select("shard", common(F.lag("high").over(side), F.col("low")).alias("before"), common(F.col("high"), F.lead("low").over(side)).alias("after"))
    return {row.shard: (row.before, row.after) for row in found.collect()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in `turns` (conv_id, turn, role, text), as a node of their trie.

    A conversation's turns are ordered by `turn`, null first; turns with equal
    numbers stay in an order that depends only on their content. A null role
    or text counts as empty. Repeated rows are turns of their own, rows without
    conv_id are ignored, and so are other columns. `conversations` (conv_id)
    may name more conversations, which have no turns.

    Returns one row per node: conv_id, its smallest conversation; depth, the
    number of turns; parent_conv_id, null for the root; n_convs, the
    conversations that begin so; n_children; n_leaves, the childless nodes
    below it or itself; saved_tokens, the characters that needn't be repeated
    if shared turns below it or in itself are stored once; and ends_sha256, a
    digest of the ids of those that end here. No conversations give no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn"), F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"),
            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    convs = cut_lineage(gathered.select("conv_id", F.col("entries.id").alias("turns"), F.col("entries.chars").alias("chars")))
    size = convs.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    count = max(convs.sparkSession.sparkContext.defaultParallelism, ceil(size / TURNS_PER_SHARD))
    shards = cut_lineage(convs.repartitionByRange(count, "turns", "conv_id")).withColumn("shard", F.spark_partition_id())
    beside = _neighbours(shards)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if sum(part.num_rows for part in parts):
            rows = pa.Table.from_batches(parts).combine_chunks()
            flat = {name: rows.column(name).combine_chunks() for name in rows.column_names}
            sizes = np.diff(flat["turns"].offsets.to_numpy()).astype(np.int64)
            found = shard_nodes(
                flat["turns"].flatten().to_numpy(zero_copy_only=False), flat["chars"].flatten().to_numpy(zero_copy_only=False), sizes,
                flat["conv_id"].to_numpy(), *beside[flat["shard"][0].as_py()])
            yield from found.cast(_arrow_schema()).to_batches(10_000)

    nodes = cut_lineage(shards.mapInArrow(build, f"{_NODE}, ends string, key binary, parent_key binary").withColumn("shard", F.spark_partition_id()))
    split = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "shard").drop("shard")
    merged = cut_lineage(split.mapInArrow(_joined, f"{_NODE}, ends string, key binary, parent_key binary"))
    found = nodes.where("key is null").drop("shard").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    below = found.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent")).drop("parent")
    return found.where("parent_key is null").unionByName(below).withColumnRenamed("ends", "ends_sha256").drop("key", "parent_key")
