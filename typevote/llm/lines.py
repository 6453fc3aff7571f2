"""Removal of repeated passages of lines, found by windows of three consecutive lines."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows
from typevote.llm.words import limit_batches, text_bytes
from typevote.sources.store import stage_table


def line_windows(text: bytes, lines: int) -> list[tuple[int, bytes]]:
    """Position and 128-bit hash of every window of consecutive lines that holds a word."""
    ends = _line_ends(text)
    windows = ((at, text[a + 1:b]) for at, (a, b) in enumerate(zip(ends, ends[lines:])))
    return [(at, xxhash.xxh3_128_digest(window)) for at, window in windows if not window.isspace()]


def _line_ends(text: bytes) -> list[int]:
    ends, at = [-1], text.find(b"\n")
    while at >= 0:
        ends.append(at)
        at = text.find(b"\n", at + 1)
    return [*ends, len(text)]


def without_lines(text: str, starts: list[int], lines: int) -> tuple[str, int]:
    """The text without the lines that windows at ``starts`` cover, and how many those are."""
    kept, parts, at = [], text.split("\n"), 0
    for start in sorted(set(starts)):
        kept += parts[at:max(at, start)]
        at = max(at, start + lines)
    kept += parts[at:]
    return "\n".join(kept), len(parts) - len(kept)


def remove_repeated_lines(documents: DataFrame, lines: int = 3) -> DataFrame:
    """Documents without line passages that occur earlier, plus ``n_removed_lines``.

    Every ``lines`` consecutive lines are a window; windows are equal when their
    text is. The first occurrence (smallest ``doc_id``, then position) stays, and all
    lines that later occurrences cover go, also within one document. Windows of
    blank lines and texts with fewer lines are left alone. A null text stays null.
    Rows without a ``doc_id`` come last; rows with equal id and text are treated
    alike and are no repeats of each other. All input columns are returned; the
    new one replaces an input column of its name.
    """
    limit_batches(documents)

    @F.arrow_udf("array<struct<at:int,hash:binary>>")
    def windows(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.binary())]))
        return pa.array([[{"at": at, "hash": h} for at, h in line_windows(t, lines)] for t in text_bytes(column)], kind)

    @F.arrow_udf("struct<text:string,removed:int>")
    def cleaned(column: pa.Array, starts: pa.Array) -> pa.Array:
        pairs = [(t, 0) if t is None or not s else without_lines(t, s, lines)
                 for t, s in zip(column.to_pylist(), starts.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([p[0] for p in pairs], pa.string()),
                                           pa.array([p[1] for p in pairs], pa.int32())], ["text", "removed"])

    rows = packed_rows(documents)
    found = packed_rows(documents.select("doc_id", "text")).select(
        "rank", "digest", F.explode(windows("row.text")).alias("w")).select("rank", "digest", "w.at", "w.hash")
    found = stage_table(found, "line-windows")
    place = F.struct("rank", "digest", "at")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = found.join(first.where(F.col("first") != F.col("last")), "hash").where(place != F.col("first"))
    starts = later.groupBy("rank", "digest").agg(F.collect_set("at").alias("starts"))
    done = rows.join(starts, ["rank", "digest"], "left").select("row", cleaned("row.text", "starts").alias("clean"))
    names = [c for c in documents.columns if c != "n_removed_lines"]
    return done.select(*[F.col("clean.text") if c == "text" else F.col(f"row.`{c}`") for c in names],
                       F.col("clean.removed").alias("n_removed_lines"))
