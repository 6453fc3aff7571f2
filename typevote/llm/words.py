"""Words of UTF-8 texts as numpy arrays, for Arrow-batched tasks.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. All of
these separators are single bytes that never occur inside a multi-byte
character, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are worked on in groups of about this many bytes, so that a task's arrays stay small.
GROUP_BYTES = 1 << 20

#: Rows of text that go to a Python task at once. Spark's own limit suits short rows:
#: with whole documents, a batch of that many fills memory on both sides.
BATCH_ROWS = 1000
_BATCH_SETTING, _BATCH_DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@cache
def letters() -> np.ndarray:
    """For each code point the lower-case letter, or 0 when it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(low) if len(low := c.lower()) == 1 else code
    return table


def letter_codes(texts: list[str]) -> np.ndarray:
    """``letters`` of all characters, with a 0 after each text."""
    return letters()[np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]


def limit_batches(df: DataFrame) -> None:
    """Have the session send ``BATCH_ROWS`` rows at once, unless it has a limit of its own."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING) == _BATCH_DEFAULT:
        conf.set(_BATCH_SETTING, BATCH_ROWS)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Parts of a column that hold about ``limit`` bytes each, with their first and last row."""
    size = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = (np.cumsum(size) - size) // limit
    bounds = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(column)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield a, b, column.slice(a, b - a)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word in a byte array."""
    inside = np.concatenate(([False], ~_IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


class HashedWords(NamedTuple):
    data: bytes  #: the texts, joined by line breaks
    hashes: np.ndarray  #: 64-bit hash of every word, in order
    starts: np.ndarray  #: offset of each word in ``data``
    ends: np.ndarray
    bounds: np.ndarray  #: where each text's words begin; one entry more than texts


def hashed_words(texts: list[bytes]) -> HashedWords:
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, np.uint8)
    starts, ends = word_spans(data)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    return HashedWords(joined, hashes, starts, ends, bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words (empty when there are fewer)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=prefix[1:])
    return mix((prefix[n:] - prefix[:count]) * _powers(_INVERSE, count))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
