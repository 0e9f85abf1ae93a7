"""Word statistics of the labeled corpus: top words, heavy hitters,
vocabulary size and collocations per class. Words are the TF-IDF tokens with empty words
excluded; case matters and every parsed row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.functions.text import word_tokens
from polarity.operators.evaluation import log_likelihood_ratio
from polarity.operators.sketches import approx_distinct_per_group, heavy_hitters, top_k_per_group
from polarity.plans.corpus import parsed_rows
from polarity.session import cut_lineage


def labeled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty word occurrence: label, word."""
    return (parsed_rows(spark, data_dir)
            .select("label", F.explode_outer(word_tokens(F.col("text"))).alias("word"))
            .where(F.col("word").isNotNull() & (F.col("word") != "")))


def top_words_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words per label (ties by word): label, rank, word, n."""
    counts = labeled_words(spark, data_dir).groupBy("label", "word").agg(F.count("*").alias("n"))
    return top_k_per_group(counts, "label", "word", "n", k).select("label", "rank", "word", "n")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words per label with estimated counts, in one bounded pass."""
    return heavy_hitters(labeled_words(spark, data_dir), "label", "word").select(
        "label", "word", "n_estimate")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per label from an HLL sketch."""
    return approx_distinct_per_group(labeled_words(spark, data_dir), "label", "word",
                                     "distinct_words_estimate")


def word_collocations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k word pairs per label that stand side by side far more often than chance.

    Pairs are ranked by the log-likelihood ratio of "the first word is a" and
    "the second word is b": label, rank, word_a, word_b, n, score. They are
    counted before anything else, so a frequent word is a row per neighbour.
    """
    words = F.filter(word_tokens(F.col("text")), lambda w: w != "")
    size = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, size), F.slice("words", 2, size), lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")))
    counts = cut_lineage(parsed_rows(spark, data_dir).withColumn("words", words)
                         .select("label", F.explode_outer(pairs).alias("pair")).where(F.col("pair").isNotNull())
                         .groupBy("label", "pair.word_a", "pair.word_b").agg(F.count("*").alias("n")))
    cells = counts
    for keys, total in ((["label", "word_a"], "n_a"), (["label", "word_b"], "n_b"), (["label"], "total")):
        cells = cells.join(counts.groupBy(*keys).agg(F.sum("n").alias(total)), keys)
    scored = (cells.where(F.col("n").cast("decimal(19,0)") * F.col("total") > F.col("n_a").cast("decimal(19,0)") * F.col("n_b"))
              .withColumn("score", F.round(log_likelihood_ratio(*(F.col(c).cast("double") for c in ("n", "n_a", "n_b", "total"))), 6))
              .withColumn("pair", F.struct("word_a", "word_b")))
    return (top_k_per_group(scored.select("label", "pair", "n", "score"), "label", "pair", "score", k)
            .select("label", "rank", "pair.word_a", "pair.word_b", "n", "score"))
