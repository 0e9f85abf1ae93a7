"""Portable hashes.

``hash32(s)`` is the first 8 hex digits of the MD5 of the UTF-8 text, read as
an unsigned 32-bit integer. It is the same on every engine and partitioning,
so splits, folds and word buckets are repeatable and can be checked by SQL
elsewhere (for example DuckDB: ``('0x' || substr(md5(s), 1, 8))::BIGINT``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
WORD_BUCKETS = 1 << 20


def hash32(s: Column) -> Column:
    """First 8 hex digits of MD5(UTF-8 ``s``) as an unsigned integer (BIGINT)."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def split_draw(seed: str, key: Column) -> Column:
    """Uniform draw in [0, 1) for ``key`` under ``seed``: hash32(seed + ':' + key) / 2^32."""
    return hash32(F.concat(F.lit(f"{seed}:"), key)) / F.lit(TWO_POW_32)


def word_bucket(word: Column, num_features: int = WORD_BUCKETS) -> Column:
    """Bucket of a word or term: hash32(word) mod ``num_features``."""
    return F.pmod(hash32(word), F.lit(num_features)).cast("int")
