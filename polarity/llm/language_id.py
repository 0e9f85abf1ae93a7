"""The languages of a text, as a mixture found by expectation-maximization.

Each language is a distribution over sequences of three bytes inside words,
learned from labelled documents. Every word of a text is taken to come from one
of the languages; expectation-maximization estimates their shares from the
words' likelihoods. A language joins the mixture only if the gain in likelihood
pays for one more parameter (half the logarithm of the number of words).

The model has at most 65,536 values a language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import blocks, ragged, split_words
from polarity.session import table_path

SLOTS = 1 << 16
BACKOFF = 0.02
SWEEPS = 12
BLOCK_BYTES = 2_000_000
FOLDS, HELD_OUT = 5, 0
UNKNOWN = "und"


class Languages(NamedTuple):
    """Names, and the log probability of each slot (column) in each language (row)."""

    names: list[str]
    log_probs: np.ndarray


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the three-byte sequences of all words, where each word's begin, and the words' bounds by text.

    A word is a run of letters and digits with a space on either side, so it
    has as many sequences as bytes.
    """
    words = split_words(texts, only_letters=True)
    sizes = words.ends - words.starts
    firsts = np.cumsum(sizes) - sizes
    spaced = np.full(int(sizes.sum()) + 2 * len(sizes), 32, np.uint32)
    places = ragged(firsts + 2 * np.arange(len(sizes)), sizes)
    spaced[places + 1] = words.data[ragged(words.starts, sizes)]
    grams = spaced[places] << np.uint32(16) | spaced[places + 1] << np.uint32(8) | spaced[places + 2]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16), firsts, words.bounds


def _in_training() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT


def learn(docs: DataFrame) -> Languages:
    """Languages of the labelled documents (text, lang), from the counts of all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in blocks(batch, size=BLOCK_BYTES):
                grams, firsts, bounds = word_grams(block.column("text"))
                cuts = np.append(firsts, len(grams))[bounds]
                langs = block.column("lang").dictionary_encode()
                codes = np.repeat(langs.indices.to_numpy(), np.diff(cuts))
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams[codes == code], minlength=SLOTS)
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots], pa.int64())], names=["lang", "slot", "n"])

    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    found = rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found.column("lang").to_pylist()))
    counts = np.zeros((len(names), SLOTS))
    counts[np.searchsorted(names, found.column("lang").to_pylist()), found.column("slot").to_numpy()] = found.column("n").to_numpy()
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    common = (shares.mean(axis=0) if names else np.zeros(SLOTS)) * (1 - BACKOFF) + BACKOFF / SLOTS
    return Languages(names, np.log(shares * (1 - BACKOFF) + common * BACKOFF).astype(np.float32))


def _fit(likely: np.ndarray, texts: np.ndarray, starts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages in each text, from the given ones on, and each text's log likelihood."""
    sizes = np.diff(np.append(starts, len(likely)))[:, None]
    for _ in range(SWEEPS):
        own = likely * shares[texts]
        own /= own.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(own, starts, axis=0) / sizes
        shares = np.where(shares > 1e-6, shares, 0)
    return shares, np.add.reduceat(np.log((likely * shares[texts]).sum(axis=1)), starts)


def mixtures(log_likely: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of the languages (columns) in each text, 0 for those that its mixture leaves out.

    log_likely has a row for each word; text t has the next sizes[t] words, at least one.
    """
    starts = np.cumsum(sizes) - sizes
    totals = np.add.reduceat(log_likely, starts, axis=0)
    best = np.zeros_like(totals)
    best[np.arange(len(best)), totals.argmax(axis=1)] = 1
    if log_likely.shape[1] == 1:
        return best
    top = log_likely.max(axis=1, keepdims=True)
    likely = np.maximum(np.exp(log_likely - top), 1e-30)
    score = totals.max(axis=1) - np.add.reduceat(top[:, 0], starts)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    full, most = _fit(likely, texts, starts, np.full(totals.shape, 1 / totals.shape[1], likely.dtype))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    cost = 0.5 * np.log(sizes + 1)
    open_ = np.flatnonzero(most - cost > score)  # no mixture of the others can gain enough
    for count in range(2, totals.shape[1] + 1):
        if not len(open_):
            break
        words = ragged(starts[open_], sizes[open_])
        some = np.where(rank[open_] < count, 1 / count, 0).astype(likely.dtype)
        own = sizes[open_]
        shares, found = _fit(likely[words], np.repeat(np.arange(len(open_)), own), np.cumsum(own) - own, some)
        found -= (count - 1) * cost[open_]
        better = found > score[open_]
        best[open_[better]], score[open_[better]] = shares[better], found[better]
        open_ = open_[most[open_] - count * cost[open_] > score[open_]]
    return best


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """The main language of every document (doc_id, text).

    Returns one row per row: doc_id, lang_pred, the language with the largest
    share, score, that share, and n_langs, the languages in the mixture. A text
    that is null or has no letter gets `und`, 0 and 0, and so does every text
    if no language is known. Other columns are ignored.
    """
    names, log_probs = languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=BLOCK_BYTES * 8 // (8 + len(names))):
                grams, firsts, bounds = word_grams(block.column("text"))
                known = np.flatnonzero(block.column("has_letters").to_numpy(zero_copy_only=False) & (len(names) > 0))
                found, share, count = [UNKNOWN] * block.num_rows, np.zeros(block.num_rows), np.zeros(block.num_rows, np.int64)
                if len(known):
                    scores = np.stack([np.add.reduceat(own[grams], firsts) for own in log_probs], axis=1)
                    sizes = np.diff(bounds)[known]
                    shares = mixtures(scores[ragged(bounds[known], sizes)], sizes)
                    share[known], count[known] = np.clip(shares.max(axis=1), 0, 1), (shares > 0).sum(axis=1)
                    for k, best in zip(known.tolist(), shares.argmax(axis=1).tolist()):
                        found[k] = names[best]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, pa.string()), pa.array(share), pa.array(count)], names=["doc_id", "lang_pred", "score", "n_langs"])

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("has_letters", has_letters).mapInArrow(run, "doc_id long, lang_pred string, score double, n_langs long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of the labelled ones.

    held_out marks the documents that take no part in learning: those whose
    CRC-32 of doc_id is divisible by five.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(docs, learn(docs.where(_in_training())))
    return found.select("doc_id", (~_in_training()).alias("held_out"), "lang_pred", "score", "n_langs")
