"""Benchmark decontamination: find training passages that contain test items.

The test items form a BM25 inverted index. Every passage of every document is
a query; block-max WAND returns all items whose score reaches a share of the
highest score they can get. An item counts as leaked when the passage also
repeats its question and its answer. A short item must be repeated whole and
in one run. In scripts without spaces every character counts as a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import Words, blocks, split_words, text_buffers
from polarity.session import table_path

MIN_SCORE = 0.6
MIN_OVERLAP = 0.6
SHORT_ITEM_WORDS = 8
TINY_ITEM_WORDS = 3
INDEX_BYTES = 8_000_000
_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 16
_GRAM = 3
_SPACELESS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# First bytes of these scripts' characters in UTF-8; accents, Greek, Cyrillic and most punctuation have others.
_SPACELESS_BYTE = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xF1)])


def parts_of(text: str) -> tuple[str, str]:
    """Question and answer of an item: the answer is its last line, or its last sentence."""
    text = text.strip()
    for mark in ("\n", "? ", ". "):
        question, found, answer = text.rstrip(".?!").rpartition(mark)
        if found and question.strip():
            return question, answer
    return text, text


def grams(hashes: list[int]) -> set[tuple[int, ...]]:
    return set(zip(*(hashes[k:] for k in range(_GRAM))))


def share_in(part: list[int], passage: list[int], spoken: set[int]) -> float:
    """Share of a part's three-word sequences, or of its words if it has fewer, that the passage holds."""
    if len(part) < _GRAM:
        return sum(word in spoken for word in part) / len(part) if part else 1.0
    return len(grams(part) & grams(passage)) / len(grams(part))


def words_of(texts: pa.Array) -> Words:
    """The words of each text, and the characters of scripts without spaces; case and punctuation don't count."""
    if _SPACELESS_BYTE[text_buffers(texts)[0]].any():
        texts = pc.replace_substring_regex(texts, _SPACELESS, r" \1 ")
    return split_words(texts, only_letters=True)


def hashed(texts: list[str]) -> list[list[int]]:
    """Hashes of each text's words."""
    words = words_of(pa.array(texts, pa.string()))
    return [words.hashes[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])]


def lengths(items: list[list[int]]) -> tuple[float, int]:
    """Mean and greatest number of words of the items that have any."""
    sizes = [len(words) for words in items if words] or [1]
    return sum(sizes) / len(sizes), max(sizes)


class Index:
    """BM25 index of test items, with scores as shares of each item's own highest score.

    `holders` says how many of the `documents` hold a word, so that words
    which are common in the searched documents weigh little. `shape` is the
    mean and the greatest length of all items, if these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str]], holders: Mapping[int, int], documents: int, min_score: float = MIN_SCORE, shape: tuple[float, int] | None = None):
        texts = hashed([text for _, text in items])
        rows = sorted((item, words, *hashed([*parts_of(text)])) for (item, text), words in zip(items, texts) if words)
        rows.sort(key=lambda row: -min((holders.get(word, 0) for word in row[1]), default=0))  # blocks of like items have tight bounds
        self.ids = [row[0] for row in rows]
        self.words, self.questions, self.answers = [row[1] for row in rows], [row[2] for row in rows], [row[3] for row in rows]
        mean, self.longest = shape or lengths([row[1] for row in rows])
        self.min_score = min_score
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
        entries = set()
        for number, (_, words, *_) in enumerate(rows):
            norm = _K1 * (1 - _B + _B * len(words) / mean)
            weights = {w: log(1 + (documents - holders.get(w, 0) + 0.5) / (holders.get(w, 0) + 0.5)) * n * (_K1 + 1) / (n + norm) for w, n in Counter(words).items()}
            total, reach = sum(weights.values()), 0.0
            for word, weight in sorted(weights.items(), key=lambda x: (-holders.get(x[0], 0), x)):
                self.postings.setdefault((word, number // _BLOCK_ITEMS), []).append((number, weight / total))
                reach += weight / total
                if reach >= min_score - 1e-9:  # the words before this one can't reach the score alone
                    entries.add(word)
        tops: dict[int, list[tuple[int, float]]] = {}
        for (word, block), found in self.postings.items():
            tops.setdefault(word, []).append((block, max(weight for _, weight in found)))
        self.tops = {word: (np.array([k for k, _ in found]), np.array([top for _, top in found])) for word, found in tops.items()}
        self.entries = np.array(sorted(entries), np.uint64)

    def search(self, query: set[int]) -> list[tuple[int, float]]:
        """All items that score at least min_score, by block-max WAND.

        Blocks of items whose highest weights don't add up to the score are
        skipped. In the others, words are kept in the order of their next
        item; the pivot is the first item at which their highest weights add
        up to enough, and only pivots are scored.
        """
        known = [word for word in query if word in self.tops]
        if not known:
            return []
        bounds = np.bincount(np.concatenate([self.tops[w][0] for w in known]), np.concatenate([self.tops[w][1] for w in known]))
        return [hit for block in np.flatnonzero(bounds >= self.min_score - 1e-9).tolist() for hit in self._search_block(block, known)]

    def _search_block(self, block: int, query: list[int]) -> Iterator[tuple[int, float]]:
        need = self.min_score - 1e-9
        lists = [found for word in query if (found := self.postings.get((word, block)))]
        cursors = [[found[0][0], max(weight for _, weight in found), 0, found] for found in lists]
        while True:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, None
            for item, top, _, _ in cursors:
                bound += top
                if bound >= need:
                    pivot = item
                    break
            if pivot is None:
                return
            score, rest = 0.0, []
            for cursor in cursors:
                _, _, at, found = cursor
                while at < len(found) and found[at][0] <= pivot:
                    score += found[at][1] * (found[at][0] == pivot)
                    at += 1
                if at < len(found):
                    cursor[0], cursor[2] = found[at][0], at
                    rest.append(cursor)
            if score >= need:
                yield pivot, score
            cursors = rest

    def leaks(self, words: Words) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) for passages that hold an item.

        Passages are twice as long as the longest item and overlap by half, so
        every item lies whole in one of them.
        """
        if not len(self.entries):
            return
        at = np.minimum(np.searchsorted(self.entries, words.hashes), len(self.entries) - 1)
        hits = np.flatnonzero(self.entries[at] == words.hashes)
        text = words.text_of_word[hits]
        step = (hits - words.bounds[text]) // self.longest
        for owner, part in np.unique(np.concatenate([np.stack([text, step], 1), np.stack([text, np.maximum(step - 1, 0)], 1)]), axis=0).tolist():
            begin = words.bounds[owner] + part * self.longest
            passage = words.hashes[begin : min(begin + 2 * self.longest, words.bounds[owner + 1])].tolist()
            spoken = set(passage)
            for number, score in self.search(spoken):
                item = self.words[number]
                if len(item) < SHORT_ITEM_WORDS:
                    alone = len(item) >= TINY_ITEM_WORDS or len(item) == words.bounds[owner + 1] - words.bounds[owner]
                    if alone and any(passage[k : k + len(item)] == item for k in range(len(passage) - len(item) + 1)):
                        yield owner, self.ids[number], score, 1.0, 1.0
                    continue
                asked = share_in(self.questions[number], passage, spoken)
                answered = len(spoken.intersection(self.answers[number])) / max(len(set(self.answers[number])), 1)
                if asked >= MIN_OVERLAP and answered >= MIN_OVERLAP:
                    yield owner, self.ids[number], score, asked, answered


def count_holders(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How many documents hold each of some words, given as sorted hashes; the result is no longer than they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch):
                words = words_of(block.column("text"))
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == words.hashes
                pairs = np.unique(words.text_of_word[known] * len(vocabulary) + at[known])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["word", "holders"])

    if not len(vocabulary):
        return {}
    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, holders long")
    return {int(vocabulary[row.word]): row.holders for row in counts.groupBy("word").agg(F.sum("holders").alias("holders")).collect()}


LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _item_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = words_of(batch.column("text")).per_text
        yield pa.RecordBatch.from_arrays([pa.array(sizes[sizes > 0], pa.int64())], names=["n"])


def find_leaks(docs: DataFrame, items: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Test items (item_id, text) that documents (doc_id, text) contain.

    Returns one row per row and item found in it: doc_id, item_id and the
    highest score and overlaps of any passage. Null or empty texts match
    nothing. Items of fewer than eight words must be repeated whole, in one run;
    those of one or two words, which many texts hold by chance, must be all of
    the text. The index is built on the driver from at most about `index_bytes`
    of items at a time; a larger set is split into several indexes, and the
    documents are searched with each, to the same result.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null and item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    documents = docs.count()
    shards = ceil(size / index_bytes) or 1
    counts = items.mapInArrow(_item_lengths, "n long").agg(F.avg("n").alias("mean"), F.max("n").alias("longest")).first()
    found = None
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard)
        rows = [(row.item_id, row.text) for row in part.collect()]
        vocabulary = np.unique(np.array([word for words in hashed([text for _, text in rows]) for word in words], np.uint64))
        leaks = _search(docs, Index(rows, count_holders(docs, vocabulary), documents, shape=(counts.mean or 1.0, counts.longest or 1)))
        found = found.union(leaks) if found is not None else leaks
    return found


def _search(docs: DataFrame, index: Index) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                best: dict[tuple[int, int], tuple[float, float, float]] = {}
                for text, item, *measures in index.leaks(words_of(block.column("text"))):
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), tuple(measures))
                ids = block.column("doc_id").take(pa.array([text for text, _ in best], pa.int64()))
                columns = [ids, pa.array([item for _, item in best], pa.int64()), *(pa.array([m[k] for m in best.values()], pa.float64()) for k in range(3))]
                yield pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in LEAKS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, LEAKS)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and scores."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
