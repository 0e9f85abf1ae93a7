"""Feature extraction: hashed bigram and word counts, IDF, TF-IDF, byte histograms.

Every feature table is long and sparse: one row per (row, bucket) with a
positive count. Values are counted inside their row, so no feature table needs
a shuffle and its rows are never more than the distinct values of each text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.functions.hashing import WORD_BUCKETS, word_bucket
from polarity.functions.text import bigram_buckets, byte_hex_tokens, utf16_units, word_tokens

# A character beyond U+FFFF (two UTF-16 units).
SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
# Broadcast a bucket-keyed table only when its row count is bounded by this.
MAX_BROADCAST_BUCKETS = 1 << 21


def with_bigram_buckets(rows: DataFrame, num_features: int = 1000, text_col: str = "text",
                        out_col: str = "buckets") -> DataFrame:
    """Add the bucket of every UTF-16 bigram occurrence of the text, in order.

    The text is split into code points once. Texts without characters beyond
    U+FFFF (nearly all) use them as UTF-16 units directly; the others expand
    each such character into its surrogate pair, so an emoji's two halves
    pair with their neighbours. A pair (u, v) goes to (31u + v) mod B.
    Equal to ``bigram_buckets(utf16_units(text), B)``, with less work per row.
    """
    text = F.col(text_col)
    code_points = F.transform(F.split(text, "", -1), lambda c: F.ascii(c))
    surrogates = F.flatten(F.transform(F.col("_cp"), lambda cp: F.when(
        cp > 65535, F.array(F.lit(55296) + F.shiftright(cp - 65536, 10),
                            F.lit(56320) + (cp - 65536).bitwiseAND(1023))).otherwise(F.array(cp))))
    # The bound arrays are only referenced outside lambdas, so even if the
    # optimizer substitutes them into a pushed-down filter the cost stays linear.
    buckets = bigram_buckets(F.col("_u"), num_features)
    return (rows.withColumn("_cp", F.when(text == "", F.array().cast("array<int>")).otherwise(code_points))
            .withColumn("_u", F.when(text.rlike(SUPPLEMENTARY), surrogates).otherwise(F.col("_cp")))
            .withColumn(out_col, buckets)
            .drop("_cp", "_u"))


def value_counts(values: Column, name: str = "bucket", count: str = "count") -> Column:
    """(value, count) pairs of an array without nulls, in ascending value order.

    The sorted array is cut where neighbours differ, which is linear after the
    sort and needs no shuffle.
    """
    s = F.sort_array(values)
    n = F.size(s)
    before = F.concat(F.array(F.lit(None)), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    is_first = F.zip_with(before, s, lambda p, x: ~p.eqNullSafe(x))
    distinct = F.filter(F.zip_with(is_first, s, lambda f, x: F.when(f, x)), lambda x: x.isNotNull())
    starts = F.filter(F.transform(is_first, lambda f, i: F.when(f, i)), lambda i: i.isNotNull())
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(n))
    pairs = F.arrays_zip(distinct.alias("v"), F.zip_with(starts, ends, lambda a, b: (b - a).cast("bigint")).alias("c"))
    return F.when(n > 0, F.transform(pairs, lambda p: F.struct(p["v"].alias(name), p["c"].alias(count)))).otherwise(
        F.transform(F.slice(s, 1, 0), lambda x: F.struct(x.alias(name), F.lit(0).cast("bigint").alias(count))))


def exploded_counts(rows: DataFrame, keys: tuple[str, ...] | list[str], counts_col: str) -> DataFrame:
    """One row per (value, count) pair of ``counts_col``, with the key columns."""
    return (rows.select(*keys, F.explode_outer(counts_col).alias("_pair"))
            .where(F.col("_pair").isNotNull()).select(*keys, "_pair.*"))


def hashed_bigram_tf(rows: DataFrame, num_features: int = 1000,
                     key_cols: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Raw bigram counts per row and bucket; colliding bigrams add up."""
    counted = with_bigram_buckets(rows, num_features).select(*key_cols, value_counts(F.col("buckets")).alias("_counts"))
    return exploded_counts(counted, key_cols, "_counts")


def with_word_counts(rows: DataFrame, num_features: int = WORD_BUCKETS, out_col: str = "counts") -> DataFrame:
    """Add the text's word counts as (bucket, count) pairs (bucket = hash32(word) mod 2^20)."""
    return (rows.withColumn("_b", F.transform(word_tokens(F.col("text")), lambda w: word_bucket(w, num_features)))
            .withColumn(out_col, value_counts(F.col("_b"))).drop("_b"))


def hashed_word_tf(rows: DataFrame, num_features: int = WORD_BUCKETS,
                   key_cols: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Raw word counts per row in 2^20 hash buckets (hash32(word) mod 2^20)."""
    return exploded_counts(with_word_counts(rows, num_features), key_cols, "counts")


def idf_fit(tf: DataFrame, n_rows: int) -> DataFrame:
    """Smoothed IDF per bucket: ln((m + 1) / (df + 1)) over ``n_rows`` = m rows.

    ``tf`` has one row per (row, bucket). A bucket absent from the result has
    idf ln(m + 1); there is no minimum document frequency.
    """
    return with_idf(tf.groupBy("bucket").agg(F.count("*").alias("df")), n_rows)


def with_idf(document_counts: DataFrame, n_rows: int) -> DataFrame:
    """Add ``idf`` and ``n_docs`` to a table of buckets and their document counts ``df``."""
    return (document_counts
            .withColumn("idf", F.log((F.lit(float(n_rows)) + 1.0) / (F.col("df") + 1.0)))
            .withColumn("n_docs", F.lit(int(n_rows)).cast("bigint")))


def tfidf(tf: DataFrame, idf: DataFrame, n_rows: int, num_features: int = WORD_BUCKETS) -> DataFrame:
    """Weight counts by IDF without normalization: weight = count * idf.

    The IDF table has at most ``num_features`` rows, so it is broadcast when
    that bound is small enough; otherwise the join is left to the planner.
    """
    unseen = math.log(float(n_rows) + 1.0)
    side = idf.select("bucket", "idf")
    if num_features <= MAX_BROADCAST_BUCKETS:
        side = F.broadcast(side)
    return (tf.join(side, "bucket", "left")
            .withColumn("weight", F.col("count") * F.coalesce(F.col("idf"), F.lit(unseen)))
            .drop("idf"))


def byte_terms(docs: DataFrame) -> DataFrame:
    """Add ``terms``: every content byte as two upper-case hex digits."""
    return docs.withColumn("terms", byte_hex_tokens(F.col("content")))


def with_byte_counts(docs: DataFrame) -> DataFrame:
    """Add ``counts``: the content's byte histogram as (term, n) pairs."""
    return byte_terms(docs).withColumn("counts", value_counts(F.col("terms"), "term", "n")).drop("terms")


def doc_term_counts(docs: DataFrame) -> DataFrame:
    """Exact byte histogram per document: path, label, term, n. Empty documents have no rows."""
    return exploded_counts(with_byte_counts(docs), ["path", "label"], "counts")


def bucket_collisions(rows: DataFrame, num_features: int = 1000) -> DataFrame:
    """How the bigram hash folds distinct UTF-16 bigrams into buckets.

    A bigram is identified by its unit pair (u * 65536 + v); a one-unit text
    contributes the unit alone (identified by -1 - u). One row per used bucket:
    bucket, n_bigrams (distinct bigrams), n_occurrences.
    """
    units = rows.select(utf16_units(F.col("text")).alias("u"))
    n = F.size("u")
    pairs = F.zip_with(F.slice("u", 1, n - 1), F.slice("u", 2, n - 1),
                       lambda a, b: F.struct(F.pmod(a * 31 + b, F.lit(num_features)).alias("bucket"),
                                             (a.cast("bigint") * 65536 + b).alias("gram")))
    single = F.array(F.struct(F.pmod(F.element_at("u", 1), F.lit(num_features)).alias("bucket"),
                              (F.lit(-1) - F.element_at("u", 1).cast("bigint")).alias("gram")))
    grams = F.when(n >= 2, pairs).when(n == 1, single)
    exploded = (units.select(F.explode_outer(grams).alias("g")).where(F.col("g").isNotNull())
                .select("g.bucket", "g.gram"))
    per_gram = exploded.groupBy("bucket", "gram").agg(F.count("*").alias("n"))
    return (per_gram.groupBy("bucket")
            .agg(F.count("*").alias("n_bigrams"), F.sum("n").alias("n_occurrences"))
            .select(F.col("bucket").cast("int"), F.col("n_bigrams").cast("bigint"),
                    F.col("n_occurrences").cast("bigint")))
