"""Token counts under a unigram model, from a trie of distinct words.

The best segmentation of a word is found by dynamic programming over its
prefixes. Words that begin alike share those prefixes, so each new word is
inserted in a trie whose nodes hold the best score and its number of tokens;
only nodes not yet there are computed. The count at a word's last node is kept
and added up per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.packing import default_vocabulary
from polarity.llm.words import WordTable, blocks, split_words, sums_per_text
from polarity.session import table_path

PIECES = "piece_bpe_32k.model"
WORD_MARK = "▁"
_LAST_BYTE_PIECE = 258


def piece_scores(path: str) -> dict[str, float]:
    """Log weight of every piece of a public vocabulary, by Zipf's law from its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranks = range(_LAST_BYTE_PIECE + 1, model.get_piece_size())
    return {model.id_to_piece(k): -math.log(k - _LAST_BYTE_PIECE + 1) for k in ranks}


def count_tokens(words: list[str], scores: Mapping[str, float], longest: int, byte_score: float) -> list[int]:
    """Number of tokens in each word's best segmentation; of equal ones, the shortest.

    A character may always be spelled as its UTF-8 bytes, one token each.
    """
    edges: dict[tuple[int, str], int] = {}
    best, tokens, counts = [0.0], [0], []
    for word in words:
        marked, node, path = WORD_MARK + word, 0, [0]
        for end, char in enumerate(marked, 1):
            found = edges.get((node, char))
            if found is None:
                spelled = len(char.encode("utf-8", "replace"))
                top = (best[node] + spelled * byte_score, -tokens[node] - spelled)
                for begin in range(max(0, end - longest), end):
                    score = scores.get(marked[begin:end])
                    if score is not None:
                        before = path[begin]
                        top = max(top, (best[before] + score, -tokens[before] - 1))
                found = edges[node, char] = len(best)
                best.append(top[0])
                tokens.append(-top[1])
            node = found
            path.append(node)
        counts.append(tokens[node])
    return counts


@lru_cache(maxsize=1)
def _counts_by_word(path: str) -> WordTable:
    scores = piece_scores(path)
    longest, byte_score = max(map(len, scores)), min(scores.values()) - 1

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array(count_tokens(words, scores, longest, byte_score), np.int64), np.ones(len(words), np.int64)

    return WordTable(encode)


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and unigram tokens of every document (doc_id, text).

    Returns one row per row: doc_id, n_words, n_tokens. A null or empty text
    has none of either. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _counts_by_word(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                totals = sums_per_text(table.tokens(words)[0], words.bounds)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(words.per_text, pa.int64()), pa.array(totals, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan token budgets and shards."""
    return token_counts(spark.read.parquet(table_path(data_dir, "documents")), vocabulary or default_vocabulary(PIECES))
