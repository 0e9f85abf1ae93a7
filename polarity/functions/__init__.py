"""Column expressions used by the operators; all run inside the JVM."""

from polarity.functions.hashing import hash32, split_draw, word_bucket
from polarity.functions.text import (
    bigram_buckets,
    byte_hex_tokens,
    code_point_bigrams,
    strip_one_cr,
    trim_unicode,
    utf16_units,
    word_tokens,
)

__all__ = [
    "bigram_buckets", "byte_hex_tokens", "code_point_bigrams", "hash32", "split_draw",
    "strip_one_cr", "trim_unicode", "utf16_units", "word_bucket",
]
