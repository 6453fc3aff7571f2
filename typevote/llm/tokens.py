"""Words of a text as arrays of hashes, in DataFrame expressions only.

Arrays that a lambda reads more than once must be columns of an earlier select:
Spark then computes them once for each row instead of once for each element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from typevote.llm.words import WORD_PATTERN


def word_hashes(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    """64-bit hash of each word; an empty array for a null text."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def selected_hashes(words: str, offsets: Sequence[int], *salt: Column) -> Column:
    """At every position of an array column, the hash of the elements at these offsets from it."""
    count = F.size(words) - max(offsets)
    at = F.sequence(F.lit(0), count - 1)
    return F.when(count > 0, F.transform(at, lambda i: F.xxhash64(*salt, *[F.get(words, i + o) for o in offsets]))
                  ).otherwise(F.array().cast("array<bigint>"))
