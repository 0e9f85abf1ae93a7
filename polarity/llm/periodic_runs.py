"""Stretches of a text in which the same words come round again and again.

A run is a maximal stretch of consecutive words that equal the words one
period before, for at least three periods. Short periods are found by
comparing the words with those 1 to 8 places on. Longer ones are found at
several scales: the window minima of hashed word sequences repeat one period
apart inside a run, so each pair of neighbouring equal minima is a seed, and
the seeds are extended to the whole run. A sequence is at least as long as any
period of its scale, and therefore occurs only once in a period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.words import blocks, mix, ragged, split_words

SHORTEST_RUN = 24
TURNS = 3
LAGS = 8
_REPEAT = SHORTEST_RUN - LAGS
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words, from hashes of halves that may overlap."""
    size, out = 1, words
    while size < length:
        step = min(size, length - size)
        out = mix(out[:-step] * _SPREAD + out[step:])
        size += step
    return out


def _over_windows(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick.reduce over each window of `width` values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the least of some window that holds them."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    lowest = _over_windows(np.minimum, values, width)
    edge = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(_over_windows(np.maximum, np.concatenate([edge, lowest, edge]), width) == values)


def _lag_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    for start, end in edges[edges[:, 1] - edges[:, 0] >= max(SHORTEST_RUN, TURNS * period) - period].tolist():
        yield start, end + period - start, period


def _extended(words: np.ndarray, start: int, end: int, period: int, step: int) -> tuple[int, int]:
    """The widest stretch around start to end whose words equal those one period on."""
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        start = low + int(differ[-1]) + 1 if len(differ) else low
        if len(differ):
            break
    last = len(words) - period
    while end < last:
        high = min(last, end + step)
        differ = np.flatnonzero(words[end:high] != words[end + period : high + period])
        end = end + int(differ[0]) if len(differ) else high
        if len(differ):
            break
    return start, end


def _seeded_runs(words: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """Runs with periods from low to high, where high is at most 1.5 times low."""
    hashes = sequence_hashes(words, high)
    at = minimizers(hashes, (TURNS - 1) * low - high + 1)
    at = at[np.argsort(hashes[at], kind="stable")]
    lag = at[1:] - at[:-1]
    seed = (hashes[at[1:]] == hashes[at[:-1]]) & (lag >= low) & (lag <= high)
    at, lag = at[:-1][seed], lag[seed]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    apart = np.flatnonzero((lag[1:] != lag[:-1]) | (at[1:] > at[:-1] + high)) + 1
    for first, last in zip([0, *apart.tolist()] if len(at) else [], [*apart.tolist(), len(at)]):
        period = int(lag[first])
        start, end = _extended(words, int(at[first]), int(at[last - 1]) + high, period, high)
        if end + period - start >= max(SHORTEST_RUN, TURNS * period):
            yield start, end + period - start, period


def _spaced(words: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, each text followed by a value found nowhere else, and where each text starts."""
    sizes = bounds[texts + 1] - bounds[texts]
    ends = np.cumsum(sizes + 1)
    out = mix(np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.uint64) + _SPREAD)
    out[ragged(ends - sizes - 1, sizes)] = words[ragged(bounds[texts], sizes)]
    return out, ends - sizes - 1


def _with_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts in which some 16 words occur twice, as they do in every run."""
    texts = np.flatnonzero(np.diff(bounds) >= SHORTEST_RUN)
    stream, starts = _spaced(words, bounds, texts)
    if not len(stream):
        return texts
    hashes = sequence_hashes(stream, _REPEAT)
    order = np.argsort(hashes, kind="stable")
    text = np.searchsorted(starts, order, "right") - 1
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (text[1:] == text[:-1])
    return texts[np.unique(text[1:][again])]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any, as start, length and smallest period, in that order.

    The words of text t are those from bounds[t] up to bounds[t + 1].
    """
    texts = _with_repeats(words, bounds)
    found: dict[tuple[int, int, int], int] = {}
    low, high = 1, LAGS
    while len(texts):
        stream, starts = _spaced(words, bounds, texts)
        scale = (run for period in range(1, LAGS + 1) for run in _lag_runs(stream, period)) if low == 1 else _seeded_runs(stream, low, high)
        for start, length, period in scale:
            text = int(np.searchsorted(starts, start, "right")) - 1
            key = int(texts[text]), start - int(starts[text]), length
            found[key] = min(period, found.get(key, period))  # a multiple of a run's period gives the same stretch
        low = high + 1
        high = low * 3 // 2
        texts = texts[bounds[texts + 1] - bounds[texts] >= TURNS * low]
    out: dict[int, list[tuple[int, int, int]]] = {}
    for (text, start, length), period in sorted(found.items(), key=lambda item: (item[0][:2], item[1])):
        out.setdefault(text, []).append((start, length, period))
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document (doc_id, text), and the text without them.

    Returns one row per row: doc_id, n_words, runs (start, length and period in
    words, by start and period) and text, in which each run keeps its first
    period and single spaces join the words. A null or empty text has no words
    and becomes empty. Other columns are ignored; repeated rows each count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                found, raw, cuts = find_runs(words.hashes, words.bounds), words.data.tobytes(), words.text_bounds.tolist()
                parts = [raw[a:b].split() for a, b in zip(cuts, cuts[1:])]
                texts = [b" ".join(collapse(part, found[k]) if k in found else part).decode() for k, part in enumerate(parts)]
                runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(k, [])] for k in range(len(parts))]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(words.per_text, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.string())], names=["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every document, its number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length for its period; of equals, the
    first, and then the one with the shortest period. Without runs its columns
    are null.
    """
    ranked = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("turns"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", ranked)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
