"""Tokenizers and text helpers as built-in Spark expressions.

Everything here is a JVM expression (regular expressions, array functions),
so no row leaves the executor for a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space at the end is tried only where it begins, which keeps long inner runs linear.
OUTER_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def strip_one_cr(value: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(value, r"\r\z", "")


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing characters with the Unicode White_Space property."""
    return F.regexp_replace(text, OUTER_SPACE, "")


def word_tokens(text: Column) -> Column:
    """Words the TF-IDF way: trim outer white space, split at every U+0020.

    Runs of spaces give empty tokens, tabs and newlines stay inside tokens, and
    an empty or all-white-space text gives ``['']``. Case is kept.
    """
    return F.split(trim_unicode(text), " ", -1)


def code_point_bigrams(text: Column) -> Column:
    """Overlapping two-character windows over whole code points.

    A one-character text yields itself, empty text yields nothing. The lookahead
    takes the pair and the trailing ``.`` steps one whole code point, so an
    emoji beyond U+FFFF is never split.
    """
    pairs = F.regexp_extract_all(text, F.lit(r"(?s)(?=(..))."), 1)
    return F.when(F.length(text) == 1, F.array(text)).otherwise(pairs)


def utf16_units(text: Column) -> Column:
    """The text's UTF-16 code units as integers (an emoji gives two)."""
    hex_units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit(".{4}"), 0)
    return F.transform(hex_units, lambda h: F.conv(h, 16, 10).cast("int"))


def bigram_buckets(units: Column, num_features: int) -> Column:
    """Hash bucket of every adjacent pair of UTF-16 units, in text order.

    A pair (u, v) goes to (31u + v) mod B, which is the Java string hash of the
    two-character string; a one-unit text gives u mod B and an empty text
    gives an empty array. Colliding bigrams share a bucket.
    """
    n = F.size(units)
    pairs = F.zip_with(F.slice(units, 1, n - 1), F.slice(units, 2, n - 1),
                       lambda a, b: F.pmod(a * 31 + b, F.lit(num_features)))
    return (F.when(n >= 2, pairs)
            .when(n == 1, F.array(F.pmod(F.element_at(units, 1), F.lit(num_features))))
            .otherwise(F.array().cast("array<int>")))


def byte_hex_tokens(content: Column) -> Column:
    """Every byte of a binary value as two upper-case hex digits, in order."""
    return F.regexp_extract_all(F.hex(content), F.lit(".."), 0)


# Note for callers: Spark infers a ``size(array) > 0`` filter in front of
# ``explode`` and pushes it below the projection that builds the array, which
# evaluates an expensive array expression (such as ``utf16_units``) again. The
# operators therefore use ``explode_outer`` followed by a not-null filter on
# the element: the same rows, with the array built once.
