"""The trie of conversations against one built turn by turn. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from polarity.llm import prefix_trie
from polarity.llm.prefix_trie import prefix_trie as trie


def plain_trie(convs):
    """Every node's columns, from a dictionary of conv_id to its list of (role, text)."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(path))))
        rows.append((
            min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in below if q) for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _found(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("seed,shard", [(1, 500_000), (2, 20), (3, 5)])
def test_nodes_match_a_plain_trie(spark, monkeypatch, seed, shard):
    """Few distinct turns, so that many conversations begin alike, are equal, or go on from another's end; also over many shards."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", shard)
    pick = random.Random(seed)
    convs = {c: [(pick.choice("ua"), pick.choice(["", "hi", "é?"])) for _ in range(pick.choice([0, 1, 2, 3, 5]))] for c in pick.sample(range(-50, 900), 120)}
    convs |= {1000 + c: [("u", "hi")] * 40 for c in range(30)} | {2000: [("u", "hi")] * 16, 2001: [("u", "hi")] * 17, 2002: [("u", "hi")] * 39 + [("a", "hi")]}
    rows = [(conv, turn, role or None, text or None, "mine") for conv, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string")
    everyone = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert _found(trie(turns, everyone)) == plain_trie(convs)


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, 5, "", ""), (None, 1, "u", "b")]
    assert _found(trie(spark.createDataFrame(rows, schema))) == plain_trie({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", "")]})
    none = spark.createDataFrame([], schema)
    assert trie(none).count() == 0
    assert _found(trie(none, spark.createDataFrame([(3,), (10,), (3,)], "conv_id long"))) == plain_trie({3: [], 10: []})
