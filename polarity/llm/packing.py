"""Packing of tokenized documents into sequences whose lengths are powers of two.

Each document is cut into pieces: as many of the longest length as fit, then
one piece for every set bit of the rest, longest first. A piece is a sequence
of its own, so no sequence crosses documents and none needs padding. Pieces are
bucketed by length: each task returns equal lengths together, and written
sequences have a folder per length, from which a loader takes even batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import WordTable, blocks, split_words, sums_per_text
from polarity.session import table_path

MAX_TOKENS = 2048
END_OF_TEXT = 1
VOCABULARY = "word_bpe_49k.json"
_SEPARATOR = "<|endoftext|>"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


@lru_cache(maxsize=1)
def word_table(path: str) -> WordTable:
    """The tokenizer's ids by word, shared by the tasks of one Python worker.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in order.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    separator = tokenizer.token_to_id(_SEPARATOR)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(0, len(words), 5000):
            part = words[k : k + 5000]
            found = np.array(tokenizer.encode(f" {_SEPARATOR} ".join(part), add_special_tokens=False).ids, np.int64)
            marks = np.flatnonzero(found == separator) if separator is not None else np.zeros(0, np.int64)
            if len(marks) != len(part) - 1:  # a word holds the separator itself
                each = [tokenizer.encode(word, add_special_tokens=False).ids for word in part]
                ids.append(np.array([x for one in each for x in one], np.int64))
                counts.append(np.array([len(one) for one in each], np.int64))
                continue
            ids.append(np.delete(found, marks))
            counts.append(np.diff(np.concatenate([[-1], marks, [len(found)]])) - 1)
        return np.concatenate(ids), np.concatenate(counts)

    return WordTable(encode)


def cut(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece, in document order."""
    full = lengths // longest
    docs, sizes = [np.repeat(np.arange(len(lengths)), full)], [np.full(int(full.sum()), longest)]
    size = longest // 2
    while size:
        has = np.flatnonzero(lengths & size)
        docs.append(has)
        sizes.append(np.full(len(has), size))
        size //= 2
    doc, size_of = np.concatenate(docs), np.concatenate(sizes)
    order = np.lexsort((-size_of, doc))
    doc, size_of = doc[order], size_of[order]
    begin = np.cumsum(lengths) - lengths
    return doc, np.cumsum(size_of) - size_of - begin[doc], size_of


def token_stream(table: WordTable, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by `end`, and the number of ids of each text."""
    words = split_words(column)
    ids, counts = table.tokens(words)
    lengths = sums_per_text(counts, words.bounds) + 1
    stream = np.full(int(lengths.sum()), end, np.uint32)
    inner = np.ones(len(stream), bool)
    inner[np.cumsum(lengths) - 1] = False
    stream[inner] = ids
    return stream, lengths


def pack(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenize documents (doc_id, text) and cut them into power-of-two sequences.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset, which is 0 because each piece fills its sequence. A null or empty
    text gives the end id alone. Within a partition, pieces of equal length
    follow each other in batches. Repeated rows are packed as often as they
    occur; other columns are ignored. `max_tokens` must be a power of two.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                stream, lengths = token_stream(table, block.column("text"), end)
                doc, start, length = cut(lengths, max_tokens)
                offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(stream.astype("<u4"))])
                columns = [block.column("doc_id").take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), ids, pa.array(lengths[doc], pa.int64())]
                pieces = pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens"])
                for size in np.unique(length)[::-1]:
                    yield pieces.take(pa.array(np.flatnonzero(length == size)))

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, so that a loader can batch equal lengths."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents, with a CRC-32 of their ids in place of the ids."""
    packed = pack(spark.read.parquet(table_path(data_dir, "documents")), vocabulary or default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_vocabulary(name: str = VOCABULARY) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
