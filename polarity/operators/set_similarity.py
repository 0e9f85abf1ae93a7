"""Rows whose set of words nearly equals that of a row in another table.

The similarity of two sets is the number of words in both divided by the
number in either. Sets of n words that reach a threshold t share at least
ceil(t * n) words; with all words in one common order, rare ones first, the
k-th shared word lies within the first n - ceil(t * n) + k of either set. So
sets are compared only if they share a possible first word. Where many sets
share it, they must also share a possible second word, and so on: the number
of comparisons follows the number of sets, however often single words occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.session import cut_lineage

# A word counts as common if more than one in so many sets has it.
COMMON_SHARE = 1000
# Sets that share words are compared if each meets at most so many, or if they share MAX_SHARED words.
CROWD = 4
MAX_SHARED = 4
_MARGIN = 1e-9


def word_set(words: Column) -> Column:
    """The distinct non-empty words of an array, sorted."""
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """Each set's words, the rarest first: id, other, order.

    There are at most COMMON_SHARE common words for each word of a mean set,
    so their table stays small; all other words keep alphabetical order.
    """
    words = sets.select("id", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
    common = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") * COMMON_SHARE > sets.count())
    ordered = (words.join(common, "word", "left").groupBy("id")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("order")))
    return sets.select("id", "other").join(ordered.select("id", F.col("order")["word"].alias("order")), "id")


def _share_one_more(groups: DataFrame, threshold: float, shared: int) -> DataFrame:
    """Split groups of sets by the next word that they may share, which is the ``shared``-th.

    ``at`` is the place of the last shared word in ``order``. A set is in one
    group for each possible word. Groups without sets of both tables are dropped.
    """
    size = F.size("order")
    last = F.least(size, size - F.ceil(threshold * size - _MARGIN) + shared)
    following = F.slice("order", F.col("at") + 1, (last - F.col("at")).cast("int"))
    split = (groups.select("id", "other", "at", "key", (F.ceil(threshold * size - _MARGIN) <= shared).alias("small"), F.posexplode_outer(following).alias("step", "word"))
             .where(F.col("word").isNotNull())
             .select("id", "other", "small", (F.col("at") + F.col("step") + 1).alias("at"), F.xxhash64("key", "word").alias("key")))
    sizes = split.groupBy("key").agg(F.count_if(F.col("other") == 0).alias("n_own"), F.count_if(F.col("other") == 1).alias("n_other"))
    crowded = (F.least("n_own", "n_other") > CROWD).alias("crowded")
    return cut_lineage(split.join(sizes.where("n_own > 0 and n_other > 0").select("key", crowded), "key"))


def _to_compare(sets: DataFrame, threshold: float) -> DataFrame:
    """Groups (key) of sets (id) that are compared with each other; every similar pair shares one."""
    found = _share_one_more(sets.withColumns({"at": F.lit(0), "key": F.lit(0).cast("long")}), threshold, 1)
    ready = []
    for shared in range(2, MAX_SHARED + 1):
        # Small sets may be similar without sharing another word.
        ready.append(found.where("small or not crowded"))
        found = _share_one_more(found.where("crowded").select("id", "at", "key").join(sets, "id"), threshold, shared)
    return reduce(DataFrame.union, [*ready, found]).select("id", "key")


def with_similar(rows: DataFrame, others: DataFrame, threshold: float, words: str = "words") -> DataFrame:
    """The rows whose word set reaches ``threshold`` with at least one of ``others``; no pair is missed.

    Both tables hold sorted distinct words in the column ``words``. Two empty
    sets are equal. Repeated rows all count; equal sets are compared once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    own, theirs = rows.select(F.col(words).alias("words")), others.select(F.col(words).alias("words"))
    tagged = own.select("words", F.lit(1).alias("own"), F.lit(0).alias("other")).union(theirs.select("words", F.lit(0), F.lit(1)))
    sets = tagged.groupBy("words").agg(F.max("own").alias("own"), F.max("other").alias("other"))
    sets = cut_lineage(sets.withColumn("id", F.monotonically_increasing_id()))
    compared = _to_compare(cut_lineage(_rarest_first(sets)), threshold).join(sets, "id")
    a, b = compared.where("other = 0").alias("a"), compared.where("other = 1").alias("b")
    smaller, larger = F.least(F.size("a.words"), F.size("b.words")), F.greatest(F.size("a.words"), F.size("b.words"))
    both = F.size(F.array_intersect("a.words", "b.words"))
    similar = both / (F.size("a.words") + F.size("b.words") - both) >= threshold
    near = a.join(b, (F.col("a.key") == F.col("b.key")) & (smaller >= threshold * larger - _MARGIN) & similar, "left_semi")
    found = near.select("words").union(sets.where("own = 1 and other = 1").select("words")).distinct()
    return rows.join(found.withColumnRenamed("words", words), words, "left_semi")
