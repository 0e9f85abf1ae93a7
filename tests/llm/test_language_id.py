"""Language identification: held-out accuracy, a plain version of the mixture, and odd rows. Texts in rows are made up."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from polarity.llm import language_id


def test_held_out_documents_get_their_language(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    row = found.where("held_out").join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[0] > 0.98 and row[1] > 100


def test_words_are_cut_into_bytes_of_three():
    grams, firsts, bounds = language_id.word_grams(pa.array(["Ab, c", None, "É"]))
    slot = lambda text: ((int.from_bytes(text.encode(), "big") * 0x9E3779B1) & 0xFFFFFFFF) >> 16
    assert grams.tolist() == [slot(" ab"), slot("ab "), slot(" c "), slot(" é"), slot("é ")]
    assert firsts.tolist() == [0, 2, 3] and bounds.tolist() == [0, 2, 2, 3]


def test_mixtures_match_a_plain_search():
    """Of all sets of languages, the one whose likelihood best pays for its size, on clear cases."""
    pick = np.random.default_rng(3)
    texts = [[0] * 40, [1] * 25 + [2] * 60, [2] * 3, [0] * 50 + [1] * 50 + [2] * 50, [1]]
    rows = np.concatenate([np.where(np.arange(3) == own, -2.0, -9.0) + pick.normal(0, 0.5, 3) for text in texts for own in text]).reshape(-1, 3)

    def plain(words):
        best = (-math.inf, None)
        for count in (1, 2, 3):
            for some in combinations(range(3), count):
                share = {k: 1 / count for k in some}
                for _ in range(200):
                    parts = [{k: share[k] * math.exp(word[k]) for k in some} for word in words]
                    share = {k: sum(p[k] / sum(p.values()) for p in parts) / len(words) for k in some}
                fit = sum(math.log(sum(share[k] * math.exp(word[k]) for k in some)) for word in words) - (count - 1) * 0.5 * math.log(len(words) + 1)
                best = max(best, (fit, [share.get(k, 0) for k in range(3)]), key=lambda b: b[0])
        return best[1]

    sizes = np.array([len(t) for t in texts])
    found = language_id.mixtures(rows, sizes)
    for k, end in enumerate(np.cumsum(sizes)):
        assert np.allclose(found[k], plain(rows[end - sizes[k] : end]), atol=0.01)


def test_odd_rows(spark):
    rows = [(1, "der Hund und die Katze " * 30, "de", 1), (2, "the dog and the cat " * 30, "en", 1), (3, None, "en", 1), (4, "", None, 1), (5, "12 + 3 = 15 !", "en", 1), (6, "dog", None, 1), (6, "dog", None, 1), (7, "die Katze " * 50_000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, slot int")
    found = sorted(map(tuple, language_id.identify(docs, language_id.learn(docs)).collect()))
    assert [(k, lang, count) for k, lang, _, count in found] == [(1, "de", 1), (2, "en", 1), (3, "und", 0), (4, "und", 0), (5, "und", 0), (6, "en", 1), (6, "en", 1), (7, "de", 1)]
    assert all(0 <= score <= 1 for _, _, score, _ in found)
    nothing = language_id.learn(docs.where("lang is null"))
    assert {row.lang_pred for row in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), nothing).count() == 0
