"""Character n-grams of text, computed inside the JVM with array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(text: Column) -> Column:
    """Unicode lower case, then every run of two or more white-space characters as one space."""
    return F.regexp_replace(F.lower(text), r"(?U)\s\s+", " ")


def char_ngrams(text: Column, n: int = 2) -> Column:
    """All overlapping n-character substrings of ``text``, unpadded.

    A text of length m gives max(m - n + 1, 0) n-grams. The length guard is
    needed because ``sequence(1, 0)`` counts down instead of being empty.
    """
    length = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), length - n + 1), lambda i: F.substring(text, i, n))
    return F.when(length >= n, grams).otherwise(F.array().cast("array<string>"))


def bigrams(text: Column) -> Column:
    """Bigrams of the normalised text."""
    return char_ngrams(normalize(text), 2)


def ngrams(text: Column, low: int, high: int) -> Column:
    """N-grams of ``low`` to ``high`` characters of the normalised text, the shorter ones first."""
    return F.concat(*[char_ngrams(normalize(text), n) for n in range(low, high + 1)])
