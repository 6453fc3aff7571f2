"""Removal of word passages that other documents hold already.

A passage is repeated when a window of consecutive words is. Windows are not sent
around one by one: consecutive windows whose smallest word group is the same (the
minimiser) form one string, which goes to the minimiser's bucket. Equal windows
have equal minimisers, so they always meet there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows
from typevote.llm.words import hashed_words, limit_batches, ngram_hashes, sliding_min, text_bytes, text_groups
from typevote.sources.store import stage_table

#: Words in a minimiser.
GROUP_WORDS = 12

#: Size of the filter of minimisers that several documents hold (16 MiB).
FILTER_BITS = 27

#: A bucket with more strings than this, and than one in ``HOT_SHARE``, is dealt out by single windows.
HOT_RUNS, HOT_SHARE = 10_000, 1_000


def window_runs(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run of windows that share one."""
    group = min(GROUP_WORDS, window)
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    least = sliding_min(ngram_hashes(words, group), window - group + 1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    return starts, np.diff(np.append(starts, len(least))), least[starts]


def _minimisers(window: int):
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ranks = part.column(0).to_numpy()
            for a, b, own in text_groups(part.column(1)):
                words = hashed_words(text_bytes(own))
                found = [np.unique(window_runs(words.hashes[x:y], window)[2])
                         for x, y in zip(words.bounds, words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.repeat(ranks[a:b], [len(f) for f in found]))], ["minimiser", "rank"])
    return batches


def _strings(window: int, known: np.ndarray, hot: np.ndarray):
    """Strings of words for all runs whose minimiser the filter knows; a hot run gives one for each window."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ranks, digests = part.column(0).to_numpy(), part.column(1).to_numpy()
            for a, _, own in text_groups(part.column(2)):
                words, rows = hashed_words([b" ".join(t.split()) for t in text_bytes(own)]), []
                for i, (x, y) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist()), a):
                    starts, counts, keys = window_runs(words.hashes[x:y], window)
                    bits = keys & np.uint64((1 << FILTER_BITS) - 1)
                    met = known[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 > 0
                    single = met & np.isin(keys, hot)
                    if single.any():
                        at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[single], counts[single])])
                        whole = met & ~single
                        keys = np.concatenate((keys[whole], ngram_hashes(words.hashes[x:y], window)[at]))
                        starts = np.concatenate((starts[whole], at))
                        counts = np.concatenate((counts[whole], np.ones(len(at), np.int64)))
                    else:
                        starts, counts, keys = starts[met], counts[met], keys[met]
                    first, last = words.starts[x + starts], words.ends[x + starts + counts + window - 2]
                    rows += zip(keys.view(np.int64).tolist(), [words.data[p:q] for p, q in zip(first.tolist(), last.tolist())],
                                [int(ranks[i])] * len(keys), [int(digests[i])] * len(keys), starts.tolist(), counts.tolist())
                columns = list(zip(*rows)) or [[]] * 6
                kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["bucket", "words", "rank", "digest", "at", "windows"])
    return batches


def _bit_filter(shared: DataFrame) -> np.ndarray:
    """A bit for each minimiser, by its lowest bits; at most 2^``FILTER_BITS`` of them, whatever the input."""
    bit = F.col("minimiser").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    octets = shared.select(F.shiftright(bit, 3).cast("int").alias("octet"), F.expr(
        f"shiftleft(1, cast(minimiser & 7 as int))").alias("bit")).groupBy("octet").agg(F.bit_or("bit").alias("bits"))
    table = octets.toArrow()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[table["octet"].to_numpy()] = table["bits"].to_numpy()
    return known


def _without(text: bytes, spans: list[dict]) -> tuple[str, int, int]:
    words = text.split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [s["a"] for s in spans], 1)
    np.add.at(change, [s["b"] for s in spans], -1)
    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the words that a document of smaller ``doc_id`` holds in a window of ``window`` words.

    Returns the input columns with ``text`` as the kept words, joined by single
    spaces, and adds ``n_words`` and ``n_removed`` (in place of input columns of these
    names). Windows are judged on the input, so removals do not depend on each
    other, and repeats within one document stay. A null text stays null and has no
    words. Rows without a ``doc_id`` come last; rows of equal ``doc_id`` are no repeats
    of each other.

    Minimisers that one document alone holds are left out first, by a filter of
    fixed size; a full filter lets more strings pass but never drops one. Equal
    strings are combined before the shuffle, and a very frequent minimiser's
    windows go to buckets of their own.
    """
    limit_batches(documents)
    slim = packed_rows(documents.select("doc_id", "text")).select("rank", "digest", F.col("row.text").alias("text"))
    shared = slim.select("rank", "text").mapInArrow(_minimisers(window), "minimiser long, rank long").groupBy(
        "minimiser").agg(F.count("*").alias("runs"), F.min("rank").alias("a"), F.max("rank").alias("b"))
    shared = stage_table(shared.where("a < b").select("minimiser", "runs"), "minimisers")
    total = shared.agg(F.sum("runs")).first()[0] or 0
    hot = [r[0] for r in shared.where(F.col("runs") > max(HOT_RUNS, total // HOT_SHARE)).select("minimiser").collect()]
    strings = slim.mapInArrow(_strings(window, _bit_filter(shared), np.array(hot, np.int64).view(np.uint64)),
                              "bucket long, words binary, rank long, digest long, at int, windows int")
    strings = stage_table(strings.withColumn("piece", F.xxhash64("words")), "window-strings")

    distinct = strings.groupBy("bucket", "piece", "words").agg(F.min("rank").alias("first"))
    # From here to the verdicts all stays in the buckets' partitions, with no further shuffle.
    words = F.transform(F.split(F.col("words").cast("string"), " "), lambda w: F.xxhash64(w))
    windows = distinct.repartition("bucket").select("bucket", "piece", "first", words.alias("words"))
    windows = windows.select("bucket", "piece", "first", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("words") - window),
        lambda i: F.xxhash64(F.slice("words", i + 1, window)))).alias("offset", "window"))
    earliest = F.min("first").over(Window.partitionBy("bucket", "window"))
    judged = windows.withColumn("earlier", earliest < F.col("first")).groupBy("bucket", "piece").agg(
        F.min("first").alias("first"), F.collect_list(F.when(F.col("earlier"), F.col("offset"))).alias("offsets"))

    at, later = F.col("at"), F.col("rank") > F.col("first")
    spans = F.when(later, F.array(F.struct(at.alias("a"), (at + F.col("windows") + (window - 1)).alias("b")))).otherwise(
        F.transform("offsets", lambda o: F.struct((at + o).alias("a"), (at + o + window).alias("b"))))
    covered = strings.drop("words").join(judged, ["bucket", "piece"]).where(later | (F.size("offsets") > 0)).groupBy(
        "rank", "digest").agg(F.flatten(F.collect_list(spans)).alias("spans"))

    @F.arrow_udf("struct<text:string,words:long,removed:long>")
    def cleaned(column: pa.Array, spans: pa.Array) -> pa.Array:
        done = [_without(t, s) for t, s in zip(text_bytes(column), spans.to_pylist())]
        kinds = (pa.string(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)],
                                          ["text", "words", "removed"])

    rows = packed_rows(documents).join(covered, ["rank", "digest"], "left")
    rows = rows.select("row", cleaned("row.text", "spans").alias("clean"))
    kept = F.when(F.col("row.text").isNotNull(), F.col("clean.text")).alias("text")
    return rows.select(*[kept if c == "text" else F.col(f"row.`{c}`") for c in documents.columns
                         if c not in ("n_words", "n_removed")],
                       F.col("clean.words").alias("n_words"), F.col("clean.removed").alias("n_removed"))
