"""Periodic runs against a search that tries every period at every place. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from polarity.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of at least 24 words and three periods, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(24, 3 * period) and end > start:
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def _texts(seed, count):
    pick = random.Random(seed)
    for _ in range(count):
        alphabet = "abcdefghijklmnopqrstuvwxyz"[: pick.choice([1, 2, 2, 3, 26])]
        words = []
        for _ in range(pick.randint(0, 4)):
            block = [pick.choice(alphabet) for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 12, 13, 14, 21, 22, 40, 75]))]
            words += [pick.choice(alphabet) for _ in range(pick.randint(0, 30))]
            words += (block * 7)[: int(len(block) * pick.uniform(0.5, 6.5))]
        yield words


@pytest.mark.parametrize("seed", range(6))
def test_every_run_is_found(seed):
    texts = list(_texts(seed, 120))
    codes = np.array([ord(w) * 0x9E3779B97F4A7 for words in texts for w in words], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.find_runs(codes, bounds)
    assert [found.get(k, []) for k in range(len(texts))] == [plain_runs(words) for words in texts]
    assert any(period > 20 for runs in found.values() for _, _, period in runs)


def test_report_on_odd_rows(spark):
    words = [f"w{k}" for k in range(9)] * 4
    rows = [(1, " \n".join(words), "mine"), (1, " \n".join(words), "mine"), (2, None, "x"), (3, "", "x"), (4, " \t ", "x"), (5, "x " * 24 + "y " * 30, "x"), (6, "x " * 23 + "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {row.doc_id: row for row in periodic_runs.run_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert periodic_runs.run_report(docs).count() == len(rows) and periodic_runs.run_report(docs.limit(0)).count() == 0
    assert tuple(found[1])[1:] == (1, 0, 36, 9, 4000, digest("0,36,9\n"), digest(" ".join(words[:9])), 36)
    assert all(tuple(found[k])[1:] == (0, None, None, None, None, digest(""), digest(""), 0) for k in (2, 3, 4))
    assert tuple(found[5])[1:] == (2, 24, 30, 1, 30000, digest("0,24,1\n24,30,1\n"), digest("x y"), 54)
    assert found[6].n_runs == 0 and found[6].collapsed_sha256 == digest("x " * 23 + "é")


def test_a_long_text_takes_little_time(spark):
    """200,000 words that repeat one long period and 200,000 equal words."""
    pick = np.random.default_rng(1)
    words = np.tile(pick.integers(0, 1 << 60, 50_000, np.uint64), 4)
    found = periodic_runs.find_runs(np.concatenate([words, np.zeros(200_000, np.uint64)]), np.array([0, 200_000, 400_000]))
    assert found == {0: [(0, 200_000, 50_000)], 1: [(0, 200_000, 1)]}
