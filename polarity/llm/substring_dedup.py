"""Removal of long word sequences that already occur earlier in the corpus.

Every document is cut into non-overlapping reference blocks of half a window.
Any window that repeats one elsewhere holds a whole reference block of it, so
probing the blocks with each rolling half window finds every repeat. Around
the hits, whole windows are compared; overlapping repeated windows form the
maximal repeats whose words are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from polarity.llm.routing import bucket_of, column, doc_ids, in_order, into_blocks, received, sent
from polarity.llm.words import Words, runs, split_words, window_hashes, window_starts
from polarity.session import table_path

WINDOW = 20
_ALIGNED, _REPEATED = np.uint32(1), np.uint32(2)
_REST = np.uint32(0xFFFFFFFC)


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, hashes and alignment of all runs of `length` words."""
    at = window_starts(words.bounds, length)
    return at, window_hashes(words.hashes, length)[at], (at - words.bounds[words.text_of_word[at]]) % length == 0


def shared_anchors(rows: pa.Table) -> pa.Table:
    """Of one bucket: for each block, the anchors that meet a reference block at another place."""
    block, values = received(rows, "block", values=np.uint32)
    order = np.argsort(values & _REST, kind="stable")
    first, times = runs((values & _REST)[order])
    flags = np.bitwise_or.reduceat(values[order], first) if len(first) else values
    shared = ((flags & _ALIGNED) > 0) & ((times > 1) | ((flags & _REPEATED) > 0))
    found = order[np.repeat(shared, times)]
    return sent(block[found], "block", rows.column("bucket")[0].as_py(), values=values[found] & _REST)


def candidate_windows(words: Words, hits: pa.Table, buckets: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold a shared anchor."""
    half = window // 2
    at, hashes, _ = anchors(words, half)
    bucket, values = received(hits, "bucket", values=np.uint32)
    known = np.isin(bucket_of(hashes, buckets) << 32 | (hashes.astype(np.uint32) & _REST), bucket << 32 | values)
    seen = np.zeros(len(words.starts) + 1, np.int64)
    seen[at[known] + 1] = 1
    seen = np.cumsum(seen)
    starts = window_starts(words.bounds, window)
    starts = starts[seen[starts + window - half + 1] > seen[starts]]
    return starts, window_hashes(words.hashes, window)[starts]


def later_windows(rows: pa.Table) -> pa.Table:
    """Of one bucket: for each block, the windows that a document before its own has too."""
    block, hashes, docs = received(rows, "block", hashes=np.uint64, docs=np.int64)
    order = np.lexsort((docs, hashes))
    first, _ = runs(hashes[order])
    later = np.delete(order, first)
    return sent(block[later], "block", rows.column("bucket")[0].as_py(), hashes=hashes[later])


def strip_repeats(rows: pa.Table, later: pa.Table, window: int) -> pa.Table:
    """A block's documents without the words of windows that occur earlier."""
    words = split_words(column(rows, "text"))
    at = window_starts(words.bounds, window)
    hashes = window_hashes(words.hashes, window)[at]
    first = np.zeros(len(at), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    repeated = at[~first | np.isin(hashes, next(x for k, x in enumerate(received(later, "bucket", hashes=np.uint64)) if k))]
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    removed = np.cumsum(edges[:-1]) > 0
    raw, texts, gone = words.data.tobytes(), [], []
    starts, ends, dropped = words.starts.tolist(), words.ends.tolist(), removed.tolist()
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        kept = [raw[starts[k] : ends[k]] for k in range(a, b) if not dropped[k]]
        texts.append(b" ".join(kept).decode())
        gone.append(b - a - len(kept))
    return pa.table({"doc_id": column(rows, "doc_id"), "n_words": pa.array(words.per_text, pa.int64()), "n_removed": pa.array(gone, pa.int64()), "text": pa.array(texts, pa.string())})


def remove_repeats(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """Remove each word that lies in a run of `window` words found earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Repeats are judged on the input, not on what is left. Returns one row
    per document (doc_id, text): doc_id, n_words, n_removed and text, the kept
    words joined by single spaces; with `digest`, kept_sha256 replaces text. A
    null text has no words. Rows that share a doc_id count as separate
    documents in the order of their texts. `window` must be even.
    """
    blocks, buckets = into_blocks(docs)
    by_block = blocks.groupBy("block")

    def probe(rows: pa.Table) -> pa.Table:
        _, hashes, aligned = anchors(split_words(column(rows, "text")), window // 2)
        distinct, inverse, times = np.unique(hashes, return_inverse=True, return_counts=True)
        flags = (np.bincount(inverse, aligned, len(distinct)) > 0) * _ALIGNED + (times > 1) * _REPEATED
        return sent(bucket_of(distinct, buckets), "bucket", rows.column("block")[0].as_py(), values=distinct.astype(np.uint32) & _REST | flags.astype(np.uint32))

    def compare(rows: pa.Table, hits: pa.Table) -> pa.Table:
        rows = in_order(rows)
        words = split_words(column(rows, "text"))
        starts, hashes = candidate_windows(words, hits, buckets, window)
        hashes, first = np.unique(hashes, return_index=True)
        back = np.argsort(first)
        hashes, starts = hashes[back], starts[first[back]]
        return sent(bucket_of(hashes, buckets), "bucket", rows.column("block")[0].as_py(), hashes=hashes, docs=doc_ids(rows)[words.text_of_word[starts]])

    def strip(rows: pa.Table, later: pa.Table) -> pa.Table:
        out = strip_repeats(in_order(rows), later, window)
        if digest:
            hashes = [hashlib.sha256(text.encode()).hexdigest() for text in out.column("text").to_pylist()]
            out = out.drop(["text"]).append_column("kept_sha256", pa.array(hashes, pa.string()))
        return out

    probes = by_block.applyInArrow(probe, "bucket long, block long, values binary")
    hits = probes.groupBy("bucket").applyInArrow(shared_anchors, "block long, bucket long, values binary")
    windows = by_block.cogroup(hits.groupBy("block")).applyInArrow(compare, "bucket long, block long, hashes binary, docs binary")
    later = windows.groupBy("bucket").applyInArrow(later_windows, "block long, bucket long, hashes binary")
    return by_block.cogroup(later.groupBy("block")).applyInArrow(strip, f"doc_id long, n_words long, n_removed long, {'kept_sha256' if digest else 'text'} string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words for all documents."""
    return remove_repeats(spark.read.parquet(table_path(data_dir, "documents")), digest=True)
