"""Words of whole texts as numpy arrays, for operators that run inside Arrow batches.

A word is a maximal run of bytes other than space and the controls 9 to 13.
Each word gets a 64-bit hash of its bytes, so windows, sets and lookups work
on integers. Texts are taken in blocks of a few megabytes, which bounds memory
for ordinary documents; a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000
_STEP = 1 << 16
_RADIX = 0x9E3779B97F4A7C15
_WORD_RADIX = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))
_FOLDED_BYTE = _BYTE.copy()
_FOLDED_BYTE[65:91] = _BYTE[97:123]
_PLAIN_BYTE = np.arange(256, dtype=np.uint8)
_PLAIN_BYTE[65:91] += 32
_PLAIN_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = 32
_UP = _powers(_RADIX, _STEP)
_DOWN = _powers(pow(_RADIX, -1, 1 << 64), _STEP)


@dataclass
class Words:
    """The words of some consecutive texts.

    Word i spans bytes starts[i] to ends[i] of data. The words of text t are
    those from bounds[t] up to bounds[t + 1].
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def spelled(self, index: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist())]


def sums_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of consecutive bounds."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def is_white(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _WHITE[data]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def plain(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case, as far as Latin-1 goes, with ASCII punctuation as spaces."""
    out = _PLAIN_BYTE[data]
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    out[1:][accented] += 0x20
    return out


def split_words(column: pa.Array, fold_case: bool = False, only_letters: bool = False) -> Words:
    """Find and hash the words of a string column.

    fold_case hashes A-Z as a-z; only_letters also drops punctuation, so that
    a word is a run of letters and digits.
    """
    data, texts = text_buffers(column)
    data = plain(data) if only_letters else data
    size = len(data)
    white = _WHITE[data]
    first = ~white
    last = first.copy()
    cuts = texts[(texts > 0) & (texts < size)]
    after_gap = np.ones(size, bool)
    after_gap[1:] = white[:-1]
    after_gap[cuts] = True
    first &= after_gap
    before_gap = np.ones(size, bool)
    before_gap[:-1] = white[1:]
    before_gap[cuts - 1] = True
    last &= before_gap
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(data, starts, ends, fold_case)
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts), hashes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Polynomial hash of each span from running sums, so that the cost does not depend on word length."""
    byte_values = _FOLDED_BYTE if fold_case else _BYTE
    before, upto = np.empty(len(starts), np.uint64), np.empty(len(ends), np.uint64)
    steps = np.arange(0, len(data) + _STEP, _STEP)
    start_cuts, end_cuts = np.searchsorted(starts, steps), np.searchsorted(ends - 1, steps)
    carry, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    scales_down = np.ones(len(steps), np.uint64)
    step_up, step_down = _UP[-1:] * np.uint64(_RADIX), _DOWN[-1:] * _DOWN[1]
    for k, at in enumerate(steps[:-1]):
        part = byte_values[data[at : at + _STEP]]
        terms = part * _UP[: len(part)]
        sums = np.cumsum(terms, dtype=np.uint64)
        a, b = start_cuts[k], start_cuts[k + 1]
        local = starts[a:b] - at
        before[a:b] = carry + scale * (sums[local] - terms[local])
        c, d = end_cuts[k], end_cuts[k + 1]
        upto[c:d] = carry + scale * sums[ends[c:d] - 1 - at]
        carry = carry + scale * sums[-1:]
        scale = scale * step_up
        scales_down[k + 1 : k + 2] = scales_down[k : k + 1] * step_down
    return mix((upto - before) * _DOWN[starts % _STEP] * scales_down[starts // _STEP])


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words; runs may cross texts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, length):
        out *= _WORD_RADIX
        out += hashes[k : k + count]
    return mix(out)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of `length` words lies within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return ragged(bounds[:-1], counts)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count says."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first of each run in sorted keys, and the runs' lengths."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


class WordTable:
    """Token ids of distinct words, kept between batches.

    `encode` maps a list of words to their ids, one after another, and the
    number of ids of each. Beyond `limit` words the table starts afresh, which
    bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def slots_of(self, words: Words) -> np.ndarray:
        """Row of the table for each word; words not seen before are encoded."""
        distinct, sample, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == distinct[known]
        if not known.all():
            new = distinct[~known]
            ids, counts = self.encode(words.spelled(sample[~known]))
            slots = len(self.counts) + np.arange(len(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.keys, self.slots = np.insert(self.keys, at[~known], new), np.insert(self.slots, at[~known], slots)
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse]

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        slots = self.slots_of(words)
        counts = self.counts[slots]
        return self.ids[ragged(self.starts[slots], counts)], counts
