"""Personal data in texts: by fixed patterns, and by the words that usually stand before such data.

Fixed patterns find what has a reliable form. Other spellings (``0171 5551234``, or
``jo (at) mail (dot) example``) are only candidates: many numbers mean nothing. What
decides is their context. The finds of the fixed patterns are seeds; the words before
seeds become patterns, and a pattern is trusted as far as what follows it is known to
be personal and of one kind. Words that stand before everything (``the``) stand before all
kinds, so they are never trusted. Trusted patterns vouch for new finds, which in turn
lend trust to other patterns, for some rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.llm.words import limit_batches, text_groups
from typevote.sources.store import stage_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Other spellings, by kind: a spelt-out or incomplete host, a longer IP form, and numbers by their digits.
LOOSE_HOST = re.compile(r" ?(?:@|[(\[] ?at ?[)\]]) ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]+)*")
LOOSE_ADDRESS = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*(?![0-9A-Za-z])")
PHONE_DIGITS, CARD_DIGITS = range(7, 16), range(16, 20)
SEPARATORS = str.maketrans("", "", " ()+./-")

#: A pattern is the last one, two or three words before an entity, without their punctuation at either end.
CONTEXT_WORDS = 3
CONTEXT_CHARS = 120
WORD = re.compile(r"[^\s]+")

#: A pattern needs so many different entities of its kind known to be personal, and so large a share of all that follow it.
LEAST_ENTITIES, LEAST_TRUST = 5, 0.8
ROUNDS = 3

FOUND = "array<struct<kind:int,start:int,end:int>>"
MAYBE = "array<struct<kind:int,start:int,end:int,entity:bigint,seed:boolean,patterns:array<bigint>>>"


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(number: str) -> str:
    return number.translate(SEPARATORS)


def fits_byte(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def hosts(text: str, host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of a local part and what ``host`` finds after it. Looking from the host back takes one pass over any text."""
    last = 0
    for match in host.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def fixed_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by position."""
    found = [Span(0, *span) for span in hosts(text, HOST)]
    found += [Span(1, *m.span()) for m in ADDRESS.finditer(text) if all(map(fits_byte, m[0].split(".")))]
    found += [Span(2, *m.span()) for m in CARD.finditer(text) if len(d := digits_of(m[0])) in CARD_DIGITS and passes_luhn(d)]
    return found + [Span(3, *m.span()) for m in PHONE.finditer(text) if len(digits_of(m[0])) in range(8, 16)]


def loose_spans(text: str, fixed: list[Span]) -> list[Span]:
    """Candidates: other spellings that overlap neither a fixed find nor each other."""
    found = [Span(0, *span) for span in hosts(text, LOOSE_HOST)]
    found += [Span(1, *m.span()) for m in LOOSE_ADDRESS.finditer(text)]
    for m in LOOSE_NUMBER.finditer(text):
        count = len(digits_of(m[0]))
        if count in PHONE_DIGITS or count in CARD_DIGITS:
            found.append(Span(2 if count in CARD_DIGITS else 3, *m.span()))
    taken, free = sorted(fixed, key=lambda s: s.start), []
    at = end = 0
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        while at < len(taken) and taken[at].start < span.end:
            end = max(end, taken[at].end)
            at += 1
        if span.start >= end:
            free.append(span)
            end = span.end
    return free


def patterns_before(text: str, span: Span) -> list[int]:
    """Hashes of the last words before a span; none at the start of a text."""
    words = WORD.findall(text[max(0, span.start - CONTEXT_CHARS):span.start].lower())[-CONTEXT_WORDS:]
    words = [w.strip(".,;:!?()[]\"'=") or w for w in words]
    return [hashed(" ".join(words[-n:])) for n in range(1, len(words) + 1)]


def hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _spans(column: pa.Array) -> tuple[list, list]:
    fixed, maybe = [], []
    for text in column.to_pylist():
        own = fixed_spans(text or "")
        fixed.append([s._asdict() for s in own])
        known = set(own)
        maybe.append([s._asdict() | {"entity": hashed(text[s.start:s.end].lower()), "seed": s in known, "patterns": p}
                      for s in [*own, *loose_spans(text or "", own)] if (p := patterns_before(text, s))])
    return fixed, maybe


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns with the ``kind`` that they announce, from ``pattern, kind, entity, seed`` of all mentions.

    Trust of a pattern: the summed trust of the different entities of its main kind
    after it, by the number of all entities after it and one more. Trust of an entity:
    1 for a seed, else that of its best pattern, if that is trusted enough.
    """
    links = stage_table(mentions.groupBy("pattern", "kind", "entity").agg(F.max("seed").alias("seed")), "identifier-links")
    known = links.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        by_kind = F.array(*[F.sum(F.when(F.col("kind") == k, F.col("trust")).otherwise(0.0)) for k in range(len(KINDS))])
        sums = known.groupBy("pattern").agg(by_kind.alias("sure"), F.count("*").alias("n")).select(
            "pattern", (F.array_position("sure", F.array_max("sure")) - 1).cast("int").alias("kind"), F.array_max("sure").alias("sure"),
            (F.array_max("sure") / (F.col("n") + 1)).alias("own"))
        good = stage_table(sums.where((F.col("sure") >= LEAST_ENTITIES) & (F.col("own") >= LEAST_TRUST)), "identifier-patterns")
        vouched = links.where("not seed").join(good, ["pattern", "kind"]).groupBy("kind", "entity").agg(F.max("own").alias("best"))
        known = links.join(vouched, ["kind", "entity"], "left").withColumn("trust", F.when(F.col("seed"), 1.0).otherwise(
            F.coalesce("best", F.lit(0.0))))
    return good.select("pattern", "kind")


def personal_data(documents: DataFrame) -> DataFrame:
    """All input columns but ``text``, and ``found``: personal data by kind and position, in place of a column of this name.

    Each find has ``kind`` (see ``KINDS``), ``start`` and ``end`` (code points, the end
    not included) and ``fixed``, false for what only its context gave away. A null text
    counts as empty. Every row is judged by itself; repeated rows count once in the
    trust of patterns, which goes by different entities.
    """
    limit_batches(documents)

    @F.arrow_udf(f"struct<fixed:{FOUND},maybe:{MAYBE}>")
    def spans(column: pa.Array) -> pa.Array:
        fixed, maybe = [], []
        for _, _, part in text_groups(column):
            own = _spans(part)
            fixed += own[0]
            maybe += own[1]
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        more = pa.struct([*kind, ("entity", pa.int64()), ("seed", pa.bool_()), ("patterns", pa.list_(pa.int64()))])
        return pa.StructArray.from_arrays([pa.array(fixed, pa.list_(kind)), pa.array(maybe, pa.list_(more))], ["fixed", "maybe"])

    names = [c for c in documents.columns if c not in ("text", "found")]
    row = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.lit(None)
    rows = documents.select(row.alias("row"), spans("text").alias("spans"), F.monotonically_increasing_id().alias("number"))
    rows = stage_table(rows, "identifier-spans")
    mentions = rows.select("number", F.explode("spans.maybe").alias("m")).select(
        "number", "m.kind", "m.start", "m.end", "m.entity", "m.seed", F.explode("m.patterns").alias("pattern"))
    good = trusted_patterns(mentions)
    more = mentions.where("not seed").join(good, ["pattern", "kind"], "left_semi").groupBy("number").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    return rows.join(more, "number", "left").select(
        *[F.col(f"row.`{c}`") for c in names], _in_order(F.col("spans.fixed"), F.col("more")).alias("found"))


def _in_order(fixed: Column, more: Column) -> Column:
    def marked(spans: Column, is_fixed: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("number"), s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(is_fixed).alias("fixed")))

    none = F.array().cast(FOUND)
    both = F.array_sort(F.concat(marked(fixed, True), marked(F.coalesce(more, none), False)))
    return F.transform(both, lambda s: F.struct(F.get(F.array(*map(F.lit, KINDS)), s["number"]).alias("kind"), s["start"].alias("start"),
                                                s["end"].alias("end"), s["fixed"].alias("fixed")))
