"""Blocks of documents that ask questions of hash buckets, as Spark groupings.

Documents are dealt into blocks of a few megabytes by a hash of doc_id. A
block sends the hashes of its contents, packed into binary columns, to buckets
of bounded size; a bucket sees what all blocks sent for its share of the hash
space and answers each block. A value reaches a bucket once per block however
often it occurs, which keeps frequent values from piling up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000
BUCKET_BYTES = 20_000_000


class Blocks(NamedTuple):
    """Documents with their block, partitioned by block, and the number of buckets that suits them."""

    docs: DataFrame
    buckets: int


def into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> Blocks:
    """Deal documents (doc_id, text) into blocks; both counts follow the total size of the texts."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(ceil(size / block_bytes) or 1))
    return Blocks(rows.withColumn("block", block).repartition("block"), ceil(size / bucket_bytes) or 1)


def in_order(rows: pa.Table) -> pa.Table:
    """A block's documents by doc_id, so that a repeated task sees the same order."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def column(rows: pa.Table, name: str) -> pa.Array:
    chunks = rows.column(name).combine_chunks()
    return chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks)


def doc_ids(rows: pa.Table) -> np.ndarray:
    return pc.fill_null(column(rows, "doc_id"), 2**63 - 1).to_numpy(zero_copy_only=False)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def sent(keys: np.ndarray, name: str, source: int, /, **arrays: np.ndarray) -> pa.Table:
    """One row per distinct key with its elements of each array as binary; elements keep their order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    firsts = np.concatenate([[0], cuts]).astype(np.int64) if len(keys) else np.zeros(0, np.int64)
    columns = {name: pa.array(keys[firsts], pa.int64()), ("block" if name == "bucket" else "bucket"): pa.array(np.full(len(firsts), source, np.int64))}
    for field, values in arrays.items():
        bounds = np.append(firsts, len(keys)) * values.itemsize
        columns[field] = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values[order]))])
    return pa.table(columns)


def received(rows: pa.Table, name: str, /, **types: type) -> Iterator[np.ndarray]:
    """The senders' keys, repeated for each element, and then the joined arrays."""
    fields = {field: [np.frombuffer(x, kind) for x in rows.column(field).to_pylist()] for field, kind in types.items()}
    sizes = [len(x) for x in next(iter(fields.values()))]
    yield np.repeat(rows.column(name).to_numpy().astype(np.int64), sizes)
    for field, kind in types.items():
        yield np.concatenate([np.zeros(0, kind), *fields[field]])
