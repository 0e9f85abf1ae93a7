"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash triples are computed per document. Each pair
of a triple from the first and one from the second forms the key of a table,
so n triples in each give n * n tables. Documents that meet in a table and
whose sketches agree form candidate clusters; within a cluster, the full sets
of word shingles decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.components import components, local_components
from polarity.llm.routing import bucket_of, column, received, sent
from polarity.llm.words import blocks, mix, ragged, runs, split_words, window_hashes, window_starts
from polarity.session import cut_lineage, table_path

SHINGLE = 5
SIMILAR_PERCENT = 80
MISSED = 5e-4
_ROWS = 3
_BUCKET_KEYS = 2_000_000
_CLUSTER_SLICE = 3000


def triples(percent: int, missed: float = MISSED) -> int:
    """Triples per collection so that a pair at the threshold meets in no table with at most this chance."""
    return ceil(log(missed / 2) / log(1 - (percent / 100) ** _ROWS)) if percent < 100 else 1


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, one after another, and the bounds of each text's set.

    A text with fewer words than `length` has one shingle, its whole sequence.
    """
    words = split_words(texts, fold_case=True)
    at = window_starts(words.bounds, length)
    hashes, owner = window_hashes(words.hashes, length)[at], words.text_of_word[at]
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < length))
    whole = np.zeros(len(short), np.uint64)
    for k in range(length - 1):
        more = words.per_text[short] > k
        whole[more] = mix(whole[more] * np.uint64(31) + words.hashes[words.bounds[short[more]] + k])
    hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """`count` MinHash values of each non-empty set, as 32-bit integers."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), count), np.uint32)
    for k, (turn, scale) in enumerate(mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).reshape(-1, 2)):
        out[:, k] = np.minimum.reduceat((hashes ^ turn) * (scale | np.uint64(1)), starts) >> np.uint64(29) if len(starts) else 0
    return out


def sign(docs: DataFrame, count: int) -> DataFrame:
    """Size, digest and MinHash values of every document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                hashes, bounds = shingle_sets(block.column("text"))
                sizes = np.diff(bounds)
                filled = sizes > 0
                digests = np.zeros((2, len(sizes)), np.uint64)
                for row, values in zip(digests, (hashes, mix(hashes))):
                    if len(hashes):
                        row[filled] = np.add.reduceat(values, bounds[:-1][filled])
                packed = np.zeros(len(sizes), object)
                packed[filled] = [row.tobytes() for row in signatures(hashes, bounds, count)]
                packed[~filled] = b""
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(d.view(np.int64)) for d in digests), pa.array(packed.tolist(), pa.binary())],
                    names=["doc_id", "n_shingles", "digest", "digest_2", "signature"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest long, digest_2 long, signature binary")


def table_keys(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tables (documents by tables), and a sketch of one bit from each MinHash value."""
    parts = signature.astype(np.uint64).reshape(len(signature), 2, -1, _ROWS)
    halves = parts[..., 0]
    for k in range(1, _ROWS):
        halves = mix(halves * np.uint64(0x9E3779B97F4A7C15) + parts[..., k])
    n = halves.shape[2]
    table = np.arange(n * n, dtype=np.uint64).reshape(n, n)
    keys = mix(halves[:, 0, :, None] * np.uint64(3) + halves[:, 1, None, :] + mix(table + np.uint64(1)))
    bits = signature[:, : min(64, signature.shape[1])].astype(np.uint64) & np.uint64(1)
    return keys.reshape(len(keys), -1), (bits << np.arange(bits.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64)


def meet(keys: np.ndarray, sketches: np.ndarray, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all entries with equal keys whose sketches differ in few bits, directly or over others."""
    order = np.argsort(keys, kind="stable")
    first, times = runs(keys[order])
    first, times = first[times > 1], times[times > 1]
    member = order[ragged(first, times)]
    head = np.repeat(order[first], times)
    near = np.bitwise_count(sketches[member] ^ sketches[head]) <= differing
    left, right = [head[near]], [member[near]]
    ends = np.cumsum(times)
    apart = np.add.reduceat(~near, ends - times) > 0 if len(times) else near
    for end, size in zip(ends[apart].tolist(), times[apart].tolist()):
        rest = member[end - size : end]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                close = np.bitwise_count(sketches[rest] ^ sketches[at]) <= differing
                right.append(rest[close])
                left.append(np.full(len(right[-1]), at))
                reached += rest[close].tolist()
                rest = rest[~close]
    return np.concatenate(left), np.concatenate(right)


def candidate_links(signed: DataFrame, percent: int, documents: int) -> DataFrame:
    """Links (a, b) whose components hold every pair that meets in some table."""
    count = triples(percent)
    buckets = ceil(documents * count * count / _BUCKET_KEYS) or 1
    bits = min(64, 2 * count * _ROWS)
    expected = bits * (1 - percent / 100) / 2
    differing = ceil(expected + 4.5 * (expected * (1 + percent / 100) / 2) ** 0.5)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signature = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                keys, sketches = table_keys(signature)
                docs, tables = batch.column("doc_id").to_numpy(), keys.shape[1]
                keys = keys.reshape(-1)
                rows = sent(bucket_of(keys, buckets), "bucket", 0, keys=keys.astype(np.uint32), sketches=np.repeat(sketches, tables), docs=np.repeat(docs, tables))
                yield from rows.combine_chunks().to_batches()

    def link(rows: pa.Table) -> pa.Table:
        _, keys, sketches, docs = received(rows, "block", keys=np.uint32, sketches=np.uint64, docs=np.int64)
        left, right = meet(keys, sketches, differing)
        ids, place = np.unique(docs, return_inverse=True)
        lowest = local_components(len(ids), place[left], place[right])
        moved = lowest != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[lowest[moved]]})

    sends = signed.select("doc_id", "signature").mapInArrow(spread, "bucket long, block long, keys binary, sketches binary, docs binary")
    return sends.groupBy("bucket").applyInArrow(link, "a long, b long")


def confirmed(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Smallest linked id for each document of a cluster, comparing full sets."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(hashes, kind="stable")
    first, times = runs(hashes[order])
    shingle = np.empty(len(hashes), np.int64)
    shingle[order] = np.repeat(np.arange(len(first)), times)
    holders = owner[order]
    left, right = [], []
    for doc in range(len(ids)):
        mine = shingle[bounds[doc] : bounds[doc + 1]]
        common = np.bincount(holders[ragged(first[mine], times[mine])], minlength=len(ids))
        linked = np.flatnonzero(100 * common[:doc] >= percent * (sizes[:doc] + sizes[doc] - common[:doc]))
        left.append(np.full(len(linked), doc))
        right.append(linked)
    return ids[local_components(len(ids), np.concatenate(left), np.concatenate(right))]


def verified_links(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of one cluster that full sets confirm.

    A cluster too large for one task is cut into slices, and every two slices
    meet in a task of their own, which bounds memory.
    """
    sizes = clusters.groupBy("component").agg(F.ceil((F.count("*") + 1) / F.lit(_CLUSTER_SLICE)).cast("int").alias("slices"))
    members = clusters.union(clusters.select("component", "component").distinct()).join(sizes, "component")
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    placed = members.select("doc_id", "component", own.alias("own"), other).select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids = rows.column("doc_id").to_numpy()
        lowest = confirmed(ids, *shingle_sets(column(rows, "text")), percent)
        return pa.table({"a": ids[lowest != ids], "b": lowest[lowest != ids]})

    return docs.join(placed, "doc_id").groupBy("component", "i", "j").applyInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents (doc_id, text) linked by similar sets of five-word shingles.

    Two documents are linked if their sets' intersection is at least `percent`
    of the union; case of A-Z is ignored. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept, true for
    that document. A null or empty text has no shingles and no links. Rows
    that share a doc_id fall into one group. Rows without a doc_id stand alone
    with a null component_id and are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = cut_lineage(sign(rows, 2 * _ROWS * triples(percent)))
    same = ["n_shingles", "digest", "digest_2"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy(same).agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first")).select(*same, "first.*")
    links = candidate_links(copies, percent, signed.count())
    clusters = components(links).select("doc_id", "component")
    linked = components(verified_links(rows, clusters, percent))
    groups = copies.select(*same, F.col("doc_id").alias("first")).join(linked.withColumnRenamed("doc_id", "first"), "first", "left")
    groups = groups.select(*same, F.coalesce("component", "first").alias("found"))
    own = signed.select("doc_id", *same).join(groups, same, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")))
    return own.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 percent similarity."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), 85)
