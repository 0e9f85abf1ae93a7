"""Connected components of link tables that no single task could hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for links between nodes 0 to count - 1."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def components(links: DataFrame) -> DataFrame:
    """Component of every linked document: doc_id and component, the smallest doc_id reachable.

    `links` has columns a and b. Each round hangs all neighbours of a node on
    the smallest of them, first the larger ones, then the smaller; the links
    become stars in a logarithmic number of rounds. A round is written to the
    shared checkpoint folder, so lost executors don't repeat earlier ones.
    """
    edges = cut_lineage(_downward(links))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = _downward(both.join(lowest, "a").where("b > a").select("b", F.col("low")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        edges = cut_lineage(_downward(smaller.select("b", "low").union(smaller.select("a", "low"))))
        before, state = state, _state(edges)
        if before == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end, without loops."""
    a, b = (F.col(f"`{name}`") for name in links.columns)
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
