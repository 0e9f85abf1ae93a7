"""Quality rules from tokenizer fertility.

A public vocabulary splits ordinary prose into few, varied pieces. Text that
it must cut into very short pieces, spell byte by byte, or build from the same
few pieces again is not prose. Each language has its own band of accepted
values. Entropy grows with a text's length, so its minimum is learned by length
from documents that are known to be clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.packing import default_vocabulary
from polarity.llm.token_counts import PIECES
from polarity.llm.words import Words, WordTable, blocks, is_white, mix, ragged, runs, span_hashes, split_words, sums_per_text, window_hashes, window_starts
from polarity.session import table_path


class Band(NamedTuple):
    """Accepted values of a document."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float | tuple[float, ...]  #: for every length, or at 2 ** LENGTHS tokens with values between them interpolated


#: By language code; "" holds for every other language and for none.
BANDS = {
    "de": Band(1.8, 9.0, 0.1, 5.0),
    "en": Band(1.8, 9.0, 0.1, 5.0),
    "es": Band(1.6, 9.0, 0.1, 5.0),
    "fr": Band(1.6, 9.0, 0.1, 5.0),
    "": Band(0.25, 12.0, 0.8, 4.5),
}
LENGTHS = (6, 8, 10, 12, 14, 16)
MIN_CLEAN = 100  #: documents of one language that a band is fitted on
LOWEST_SHARE = 0.002
ENTROPY_MARGIN = 0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COLUMNS = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
base_failed boolean, kept boolean, chars_per_token double, byte_share double, token_entropy double"""


@lru_cache(maxsize=1)
def _piece_table(path: str) -> WordTable:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64, len(found))

    return WordTable(encode)


def fertility(words: Words, table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and token entropy in bits of every text."""
    ids, counts = table.tokens(words)
    per_text = sums_per_text(counts, words.bounds)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    spelled = sums_per_text((ids >= 3) & (ids < 259), bounds)
    text = np.repeat(np.arange(len(per_text)), per_text)
    first, times = runs(keys := np.sort(text << 32 | ids))
    owner = keys[first] >> 32
    share = times / per_text[owner]
    return per_text, spelled, np.bincount(owner, -share * np.log2(share), len(per_text))


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.text_bounds[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(words.text_bounds, starts, "right") - 1
    keys = span_hashes(words.data, starts, ends) + mix(text.astype(np.uint64) + np.uint64(1))
    distinct = text[np.unique(keys, return_index=True)[1]]
    count = len(words.bounds) - 1
    return np.bincount(text, minlength=count) - np.bincount(distinct, minlength=count)


def repeated_words(words: Words, length: int = 3) -> np.ndarray:
    """Per text, the words inside runs of `length` words that occur twice or more in it."""
    starts = window_starts(words.bounds, length)
    keys = window_hashes(words.hashes, length)[starts] + mix(words.text_of_word[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    first, times = runs(keys[order])
    again = starts[order[ragged(first[times > 1], times[times > 1])]]
    covered = np.zeros(len(words.starts), bool)
    for k in range(length):
        covered[again + k] = True
    return sums_per_text(covered, words.bounds)


def measure(block: pa.RecordBatch, table: WordTable, bands: Mapping[str, Band]) -> pa.RecordBatch:
    """All measures and the verdict for a block of doc_id, text and lang."""
    words = split_words(block.column("text"))
    n_words, data = words.per_text, words.data
    letters = sums_per_text(~is_white(data) & ((data & 0xC0) != 0x80), words.text_bounds)
    symbols = sums_per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), words.text_bounds)
    repeats = repeated_words(words)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    tokens, spelled, entropy = fertility(words, table)
    per_token, share = letters / np.maximum(tokens, 1), spelled / np.maximum(tokens, 1)
    own = [bands.get((lang or "").strip().lower(), bands[""]) for lang in block.column("lang").to_pylist()]
    sizes = np.log2(np.maximum(tokens, 1))
    lowest = [np.interp(size, LENGTHS, np.broadcast_to(band.min_entropy, len(LENGTHS))) for size, band in zip(sizes, own)]
    limits = np.array([band[:3] for band in own], float).reshape(-1, 3).T
    kept = ~failed & (per_token >= limits[0]) & (per_token <= limits[1]) & (share <= limits[2]) & (entropy >= np.array(lowest, float))
    numbers = [n_words, letters, symbols, repeated_lines(words), repeats, failed, kept, per_token, share, entropy]
    return pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, numbers)], names=[part.split()[0] for part in COLUMNS.split(",")])


def judge(docs: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Measure every document (doc_id, text, lang) and say whether to keep it.

    Returns one row per row. A document fails the base rules with under 50
    words, or when over half of its words lie in repeated three-word runs; the
    others are kept if their fertility lies within their language's band. A
    null or empty text has no words and fails. An unknown or null language
    uses the band "". Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                yield measure(block, table, bands)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(run, COLUMNS)


def keep(docs: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """The rows that `judge` keeps, with all their columns, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_table(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                yield block.filter(measure(block, table, bands).column("kept"))

    return docs.mapInArrow(run, docs.schema)


def fitted_bands(docs: DataFrame, labels: DataFrame, vocabulary: str, bands: Mapping[str, Band] = BANDS) -> dict[str, Band]:
    """The bands with each language's minimum entropy set just below that of its clean documents.

    Every document whose `quality` in `labels` is 1 counts. They are counted by
    length (in 16ths of a doubling) and entropy (in 100ths of a bit), so that
    few numbers describe any corpus. The entropy is fitted as a curve over the
    logarithm of the length; the minimum runs below it at the distance of the
    lowest 0.2%. Languages with fewer than MIN_CLEAN such documents keep their band.
    """
    clean = labels.where("quality = 1").select(F.col("doc_id").cast("long"))
    languages = docs.select(F.col("doc_id").cast("long"), F.lower(F.trim("lang")).alias("lang")).where("lang != ''").distinct()
    # Documents are measured before the join, which then moves numbers and no texts.
    measured = judge(docs, vocabulary).where("not base_failed").select(
        "doc_id", (F.round(16 * F.log2(F.col("word_chars") / F.col("chars_per_token"))) / 16).alias("size"), F.round("token_entropy", 2).alias("entropy"))
    cells = measured.join(clean, "doc_id", "left_semi").join(languages, "doc_id").groupBy("lang", "size", "entropy").count()
    by_language = defaultdict(list)
    for lang, *cell in sorted(cells.collect()):
        by_language[lang].append(cell)
    fitted = dict(bands)
    for lang, found in by_language.items():
        size, entropy, count = np.array(found, float).T
        if count.sum() >= MIN_CLEAN:
            curve = np.polynomial.Polynomial.fit(size, entropy, 2, w=np.sqrt(count))
            distance = entropy - curve(size)
            order = np.argsort(distance)
            rank = LOWEST_SHARE * (count.sum() - 1)
            lower, upper = distance[order[np.searchsorted(np.cumsum(count[order]), [np.floor(rank), np.ceil(rank)], "right")]]
            below = lower + rank % 1 * (upper - lower) - ENTROPY_MARGIN
            fitted[lang] = bands.get(lang, bands[""])._replace(min_entropy=tuple((np.maximum.accumulate(curve(np.minimum(LENGTHS, size.max()))) + below).tolist()))
    return fitted


def document_quality(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Quality measures and verdicts of all documents, under bands fitted on the labelled ones."""
    docs, vocabulary = spark.read.parquet(table_path(data_dir, "documents")), vocabulary or default_vocabulary(PIECES)
    return judge(docs, vocabulary, fitted_bands(docs, spark.read.parquet(table_path(data_dir, "labels")), vocabulary))
