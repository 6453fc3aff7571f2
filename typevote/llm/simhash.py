"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Each fingerprint is cut into three segments, and each segment is decoded with the
binary Golay code of length 23. Every 23-bit value lies within distance 3 of
exactly one codeword; taking all codewords within distance 4 (one, or six)
gives two values that differ in at most 2 bits at least one codeword in common.
Of 4 differing bits, some two segments hold at most 2 together, so a pair of
codewords from two segments is a key that linked fingerprints always share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows
from typevote.llm.words import limit_batches, text_bytes, text_groups
from typevote.operators.components import connected_components
from typevote.sources.store import stage_table

HASH_SEED = 42
MAX_BITS = 4

#: Width and shift of the three segments of a fingerprint.
SEGMENTS = ((22, 0), (21, 22), (21, 43))
SEGMENT_PAIRS = tuple(combinations(range(len(SEGMENTS)), 2))

#: Generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR = 0b110001110101

_LOWER = bytes(range(256)).lower()


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over all word shingles of a UTF-8 text; 0 when it has no words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    total = len(words) - last
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 1 << 16):
        to = min(at + (1 << 16), total)
        spans = zip(starts[at:to].tolist(), ends[at + last:to + last].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", to - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the documents' fingerprints as a signed 64-bit column."""
    limit_batches(documents)

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        values = [fingerprint(t, shingle_words) for _, _, part in text_groups(column) for t in text_bytes(part)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return documents.withColumn(name, fingerprints(F.col(text)))


def _syndromes(values: np.ndarray) -> np.ndarray:
    rest = values.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@cache
def _error_patterns() -> np.ndarray:
    """By syndrome: the patterns of at most 4 bits that lead to codewords, nearest first; -1 fills up."""
    table, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns, _syndromes(patterns)):
            table[syndrome, used[syndrome]] = pattern
            used[syndrome] += 1
    return table


def codeword_keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of 64-bit fingerprints: (index of the fingerprint, key, which codewords are the nearest)."""
    patterns = _error_patterns()
    codewords = []
    for width, shift in SEGMENTS:
        segment = (fingerprints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        errors = patterns[_syndromes(segment)]
        codewords.append(np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11))
    for number, (i, j) in enumerate(SEGMENT_PAIRS):
        for x, y in product(range(6), repeat=2):
            rows = np.flatnonzero((codewords[i][:, x] >= 0) & (codewords[j][:, y] >= 0))
            key = number << 24 | codewords[i][rows, x] << 12 | codewords[j][rows, y]
            yield rows, key, np.full(len(rows), (x == 0) | (y == 0) << 1, np.int8)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        for rows, key, nearest in codeword_keys(values.view(np.uint64)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[rows]), pa.array(key.astype(np.int32)), pa.array(nearest)], ["f", "key", "nearest"])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has one column of distinct 64-bit values. A pair that shares
    several keys is kept for the first pair of segments with at most 2 differing
    bits, and for equal segments only at the nearest codeword.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints up to {MAX_BITS} bits apart, not {max_bits}")
    # Some 80 keys come from each value, which Spark's size estimate can't know: never broadcast them.
    keys = distinct.mapInArrow(_key_batches, "f long, key int, nearest byte").hint("merge")
    pairs = keys.alias("x").join(keys.alias("y"), "key").where("x.f < y.f")
    apart = F.col("x.f").bitwiseXOR(F.col("y.f"))
    off = [F.bit_count(F.shiftrightunsigned(apart, shift).bitwiseAND(F.lit((1 << width) - 1))) for width, shift in SEGMENTS]
    number, first = F.shiftright("key", 24), F.lit(False)
    earlier = F.lit(False)
    for n, (i, j) in enumerate(SEGMENT_PAIRS):
        near = off[i] + off[j] <= 2
        nearest = ((off[i] > 0) | (F.col("x.nearest").bitwiseAND(F.lit(1)) > 0)) & (
            (off[j] > 0) | (F.col("x.nearest").bitwiseAND(F.lit(2)) > 0))
        first = first | ((number == n) & near & ~earlier & nearest)
        earlier = earlier | near
    return pairs.where((F.bit_count(apart) <= max_bits) & first).select(
        F.col("x.f").alias("a"), F.col("y.f").alias("b")).distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, rank, digest, fingerprint`` of every row and ``root``, the smallest fingerprint that links lead to."""
    rows = packed_rows(documents.select("doc_id", "text")).select("row.doc_id", "rank", "digest", "row.text")
    marked = stage_table(with_fingerprint(rows, shingle_words).drop("text"), "fingerprints")
    nodes = marked.select("fingerprint").distinct()
    roots = connected_components(fingerprint_links(nodes, max_bits), "a", "b")
    return marked.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "rank", "digest", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and group: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. Equal
    fingerprints are one node of the search, so copies add no links. A null or
    empty text has fingerprint 0; a null ``doc_id`` keeps its row and never names
    a group that has other ids. Repeated rows stay repeated. Other columns are
    ignored.
    """
    rows = _grouped(documents, shingle_words, max_bits)
    names = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names.hint("merge"), "root").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of :func:`near_duplicates`: the one of smallest ``doc_id``, null last.

    Of different texts with this id one stays, and of rows that repeat it one.
    """
    rows = _grouped(documents, shingle_words, max_bits)
    first = rows.groupBy("root").agg(F.min(F.struct("rank", "digest")).alias("first")).select("first.*")
    kept = packed_rows(documents).join(first, ["rank", "digest"], "left_semi").dropDuplicates(["rank", "digest"])
    return kept.select("row.*")
