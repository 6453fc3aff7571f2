"""Allow and block rules for URLs, looked up in a memory-mapped array of hashes."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.session import scratch_path
from typevote.sources import fs

#: Rules travel to every executor as one file of at most this size.
MAX_INDEX_BYTES = 512 << 20

HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  #: "allow" or "block"
    host: str
    path: str  #: starts with "/", or is empty


def url_host(url: str | Column) -> Column:
    """What lies between ``://`` and the path, with A-Z lower-cased; empty when there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """The path up to a query or fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, PATH, 1), F.lit(""))


class DigestIndex:
    """Sorted 64-bit hashes of strings, with the strings and a small value for each.

    Layout: the number of entries, the hashes, the end of each string, the values,
    the strings. A lookup searches all its hashes at once and then compares the
    strings themselves, stepping over entries of equal hash.
    """

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view("<i8")[0])
        self.hashes, self.ends = data[8:8 + 8 * n].view("<u8"), data[8 + 8 * n:8 + 16 * n].view("<i8")
        self.values, self.strings = data[8 + 16 * n:8 + 20 * n].view("<i4"), data[8 + 20 * n:]

    @staticmethod
    def pack(entries: dict[bytes, int]) -> bytes:
        order = sorted((xxhash.xxh64_intdigest(key), key) for key in entries)
        return b"".join((
            np.array([len(order)], "<i8").tobytes(), np.array([h for h, _ in order], "<u8").tobytes(),
            np.cumsum([len(key) for _, key in order], dtype="<i8").tobytes(),
            np.array([entries[key] for _, key in order], "<i4").tobytes(), b"".join(key for _, key in order)))

    def find(self, keys: Sequence[bytes]) -> list[int | None]:
        """The value of each key, or None for a key that is not in the index."""
        hashes = np.array([xxhash.xxh64_intdigest(key) for key in keys], "<u8")
        places, out = np.searchsorted(self.hashes, hashes), [None] * len(keys)
        inside = places < len(self.hashes)
        inside[inside] = self.hashes[places[inside]] == hashes[inside]
        for i in np.flatnonzero(inside).tolist():
            at = int(places[i])
            while at < len(self.hashes) and self.hashes[at] == hashes[i]:
                if self.strings[self.ends[at - 1] if at else 0:self.ends[at]].tobytes() == keys[i]:
                    out[i] = int(self.values[at])
                    break
                at += 1
        return out


@cache
def _open(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def index_rules(rules: Iterable[Rule]) -> bytes:
    """The index of a rule list.

    Entries are rule strings (value 0: allow, 1: block) and, after a line break that
    no host holds, each host followed by a number and a length: the lengths of its
    rules' paths, so that a lookup builds only path prefixes that a rule may have.
    The longest host is stored under an empty host.
    """
    entries, lengths, longest = {}, defaultdict(set), 0
    for rule in rules:
        host, path = rule.host.encode(), rule.path.encode()
        entries[host + path if path else host + b"\n"] = int(rule.verdict == "block")
        lengths[host].add(len(path))
        longest = max(longest, len(host))
    for host, found in lengths.items():
        entries |= {b"\n%d\n%s" % (i, host): n for i, n in enumerate(sorted(found))}
    return DigestIndex.pack(entries | {b"\n\n": longest})


def _suffixes(host: bytes, longest: int) -> list[bytes]:
    out, at = [host] if host and len(host) <= longest else [], host.find(b".", max(0, len(host) - longest - 1))
    while at >= 0:
        out.append(host[at + 1:])
        at = host.find(b".", at + 1)
    return [s for s in out if s]


def find_rules(index: DigestIndex, urls: Sequence[tuple[bytes, bytes]]) -> list[tuple[bytes, int] | None]:
    """For each (host, path) the longest rule that fits, as its string and value."""
    longest = index.find([b"\n\n"])[0]
    hosts = {host: _suffixes(host, longest) for host in {host for host, _ in urls}}
    open_, lengths, number = list({s for found in hosts.values() for s in found}), defaultdict(list), 0
    while open_:
        values = index.find([b"\n%d\n%s" % (number, s) for s in open_])
        hit = [(s, n) for s, n in zip(open_, values) if n is not None]
        for s, n in hit:
            lengths[s].append(n)
        open_, number = [s for s, _ in hit], number + 1
    keys = [[(s, path[:n]) for s in hosts[host] for n in lengths.get(s, ()) if n <= len(path)] for host, path in urls]
    distinct = list({s + p if p else s + b"\n" for found in keys for s, p in found})
    values = dict(zip(distinct, index.find(distinct)))
    out = []
    for found in keys:
        fits = [(len(s) + len(p), len(s), s + p, v) for s, p in found
                if (v := values[s + p if p else s + b"\n"]) is not None]
        out.append(max(fits)[2:] if fits else None)
    return out


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Iterable[Rule], url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a table of URLs.

    A rule fits its host and all hosts below it when the URL's path starts with the
    rule's path. Of several, the longest string wins, then the longer host. Without
    one, ``rule`` is null and the verdict ``default``. A null URL, or one without
    ``://``, has an empty host and path. The new columns replace input columns of
    their names; rows are never dropped or repeated.

    The rule list becomes one file in the shared checkpoint folder that executors
    fetch once and map into memory, whatever the number of tasks; a list beyond
    ``MAX_INDEX_BYTES`` is refused.
    """
    packed = index_rules(rules)
    if len(packed) > MAX_INDEX_BYTES:
        raise ValueError(f"the rule index takes {len(packed)} bytes, more than {MAX_INDEX_BYTES}")
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{scratch_path(spark, 'url-rules')}/{name}"
    fs.write_bytes(spark, path, packed)
    spark.sparkContext.addFile(path)

    @F.arrow_udf("struct<rule:string,block:int>")
    def matched(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = find_rules(_open(name), list(zip(hosts.cast(pa.binary()).to_pylist(), paths.cast(pa.binary()).to_pylist())))
        return pa.StructArray.from_arrays([
            pa.array([f and f[0].decode() for f in found], pa.string()), pa.array([f and f[1] for f in found], pa.int32()),
        ], ["rule", "block"])

    host, path_ = url_host(F.col(url)), url_path(F.col(url))
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), host.alias("host"), path_.alias("path"))
    judged = judged.withColumn("found", matched("host", "path"))
    verdict = F.when(F.col("found.block") == 1, "block").when(F.col("found.block") == 0, "allow").otherwise(default)
    return judged.select(*[F.col(f"row.`{c}`") for c in names], "host", "path", F.col("found.rule").alias("rule"),
                         verdict.alias("verdict"))
