"""Benchmark passages in documents, found by spaced seeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows, with_lists
from typevote.llm.tokens import selected_hashes, word_hashes
from typevote.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension, sliced_broadcast_join
from typevote.sources.store import stage_table

#: Which of up to 8 consecutive words a seed compares. A substituted word spoils only seeds that look at it.
#: Any 3 substitutions in 15 words leave a seed whole, and so does any fifth of an item of 8 to 14 words.
MASKS = ("110111", "11010011", "11100101")

#: Shorter items are looked up whole and unchanged: with another word, a short question is another question.
LEAST_CHANGED = 8

KEYS = ("rank", "digest", "doc_id")


def _masked() -> list[Column]:
    """For every mask, its seeds at all positions of the array column ``words``."""
    return [selected_hashes("words", [i for i, c in enumerate(mask) if c == "1"], F.lit(n)) for n, mask in enumerate(MASKS)]


def _whole(length: int) -> Column:
    """Seeds of all runs of so many words."""
    return selected_hashes("words", range(length), F.lit(-length))


def _seeds(arrays: list[Column]) -> Column:
    """One array of ``at`` and ``seed`` from arrays that have a seed for every position."""
    return F.flatten(F.array(*[F.transform(a, lambda s, i: F.struct(i.alias("at"), s.alias("seed"))) for a in arrays]))


def _with_surroundings(seeds: str, min_words: int, missing: int) -> Column:
    """Rows of ``at``, ``seed`` and ``near_k``: a byte for each word of any passage of ``min_words`` around the seed.

    Eight words share a number. Where the text has no word the byte is ``missing``,
    which must be 0 or 255 as words never have these.
    """
    shortest = min(map(len, MASKS))

    def byte(i: Column) -> Column:
        return F.coalesce(F.pmod(F.get("words", i), F.lit(254)) + 1, F.lit(missing).cast("long"))

    def packed(at: Column, first: int) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(byte(at + (first + k)), 8 * k) for k in range(8)])

    starts = range(shortest - min_words, min_words, 8)
    return F.inline(F.transform(seeds, lambda s: F.struct(
        s["at"].alias("at"), s["seed"].alias("seed"), *[packed(s["at"], at).alias(f"near_{k}") for k, at in enumerate(starts)])))


def _equal_bytes(a: Column, b: Column) -> Column:
    """How many of the eight bytes of two numbers are equal."""
    apart = a.bitwiseXOR(b)
    for bits in (4, 2, 1):
        apart = apart.bitwiseOR(F.shiftrightunsigned(apart, bits))
    return 8 - F.bit_count(apart.bitwiseAND(F.lit(0x0101010101010101)))


def _look_up(found: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join seeds of documents to those of the benchmark, which are broadcast, in slices when they are many."""
    count = seeds.count()
    if count <= DEFAULT_MAX_BROADCAST_ROWS:
        return found.join(F.broadcast(seeds), "seed")
    return sliced_broadcast_join(found, seeds, ["seed"], "seed", count, DEFAULT_MAX_BROADCAST_ROWS)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _passages(documents: DataFrame, benchmark: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """``rank, digest, doc_id, item, item_id, at, n_words, n_equal`` of every alignment with a common passage.

    ``item`` tells items apart by id and text, as ids may be missing or stand for several texts.
    """
    if similarity < 0.8:
        raise ValueError("the seeds are sure to find passages only at a similarity of 0.8 or more")
    key = F.xxhash64(F.col("item_id").isNull(), "item_id", "text").alias("item")
    items = benchmark.select(key, "item_id", word_hashes(F.lower("text")).alias("words")).where(F.size("words") > 0)
    items = items.dropDuplicates(["item"])
    size = F.size("words")
    lengths = sorted(n for n, in items.where(size < LEAST_CHANGED).select(size).distinct().collect())
    whole = [F.when(size == n, _whole(n)).otherwise(F.array().cast("array<bigint>")) for n in lengths]
    masked = [F.when(size >= LEAST_CHANGED, m).otherwise(F.array().cast("array<bigint>")) for m in _masked()]
    need = F.least(F.lit(min_words), size)
    least = F.when(size < LEAST_CHANGED, need).otherwise(F.ceil(need * F.lit(similarity)))
    seeds = items.select("item", "words", least.alias("least"), _seeds(masked + whole).alias("seeds"))
    seeds = seeds.select("item", "least", _with_surroundings("seeds", min_words, 255)).withColumnRenamed("at", "item_at")
    near = [c for c in seeds.columns if c.startswith("near_")]
    seeds = stage_table(seeds.withColumnsRenamed({c: f"item_{c}" for c in near}), "benchmark-seeds")

    texts = packed_rows(documents.select("doc_id", "text"))
    words = texts.select("rank", "digest", word_hashes(F.lower("row.text")).alias("words"))
    found = words.select("rank", "digest", F.explode(F.array(*_masked(), *map(_whole, lengths))).alias("seeds"))
    found = _look_up(found.select("rank", "digest", F.posexplode("seeds").alias("at", "seed")), seeds.select("seed").distinct())
    found = stage_table(found.distinct().groupBy("rank", "digest").agg(
        F.collect_list(F.struct("at", "seed")).alias("seeds")), "benchmark-seeds-found")

    # Many items may share a phrase: only where enough words around it are equal too does an item leave the join.
    found = with_lists(texts, found).select(
        "rank", "digest", word_hashes(F.lower("row.text")).alias("words"), "seeds")
    hits = _look_up(found.select("rank", "digest", _with_surroundings("seeds", min_words, 0)), seeds)
    equal = reduce(Column.__add__, [_equal_bytes(F.col(c), F.col(f"item_{c}")) for c in near])
    hits = hits.where(equal >= F.col("least")).select(
        "rank", "digest", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    hits = stage_table(hits.groupBy("rank", "digest").agg(
        F.collect_list(F.struct("item", "shift")).alias("hits")), "benchmark-hits")

    pairs = with_lists(texts, hits).select(
        "rank", "digest", "row.doc_id", word_hashes(F.lower("row.text")).alias("words"), "hits")
    pairs = pairs.select(*KEYS, "words", F.explode("hits").alias("hit")).select(*KEYS, "words", "hit.*")
    pairs = join_dimension(pairs, items.withColumnRenamed("words", "asked"), ["item"])
    start = F.greatest(F.lit(0), F.col("shift"))
    stop = F.least(F.size("words"), F.col("shift") + F.size("asked"))
    need = F.least(F.lit(min_words), F.size("asked"))
    least = F.when(F.size("asked") < LEAST_CHANGED, need).otherwise(F.ceil(need * F.lit(similarity)))
    pairs = pairs.select(*KEYS, "item", "item_id", start.alias("start"), need.alias("need"), least.alias("least"), F.transform(
        F.sequence(start, stop - 1), lambda i: (F.get("words", i) == F.get("asked", i - F.col("shift"))).cast("int")).alias("equal"))
    pairs = pairs.where(F.size("equal") >= F.col("need"))
    good = F.filter(F.sequence(F.lit(1), F.size("equal") - F.col("need") + 1),
                    lambda i: _total(F.slice("equal", i, F.col("need"))) >= F.col("least"))
    pairs = pairs.withColumn("good", good).where(F.size("good") > 0)
    first, last = F.array_min("good"), F.array_max("good") + F.col("need") - 1
    return pairs.select(*KEYS, "item", "item_id", (F.col("start") + first - 1).alias("at"), (last - first + 1).alias("n_words"),
                         _total(F.slice("equal", first, last - first + 1)).alias("n_equal"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_words: int = 15,
                       similarity: float = 0.8) -> DataFrame:
    """Passages that documents share with benchmark items: ``doc_id, item_id, at, n_words, n_equal``.

    A passage is one or more stretches of ``min_words`` words (all words of a shorter
    item) in which at least ``similarity`` of the document's words equal the item's,
    position by position; upper and lower case are equal. For each document and item
    the row tells the alignment with most equal words: where its passage begins in
    the document, how long it is, and how many words are equal. Items of fewer than
    ``LEAST_CHANGED`` words count only where all their words stand unchanged.

    The benchmark's seeds are broadcast, in slices when they are many. Documents with
    a common seed are read again, and once more those with a passage. A phrase that many
    items share gives a document no rows for items that go on in other words. Rows with a null text or an
    empty benchmark give nothing; repeated rows give their result once. Documents without
    an id are told apart by their texts. Items may lack an id, and several texts under one
    id are items of their own. A ``similarity`` below 0.8 is refused.
    """
    pairs = _passages(documents, benchmark, min_words, similarity)
    best = F.max(F.struct("n_equal", (-F.col("at")).alias("before"), "n_words")).alias("best")
    unnamed = F.when(F.col("doc_id").isNull(), F.col("digest")).alias("unnamed")
    return pairs.groupBy("doc_id", unnamed, "item", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.n_words", "best.n_equal")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, min_words: int = 15,
                      similarity: float = 0.8) -> DataFrame:
    """The documents without those that :func:`benchmark_overlaps` finds, rows without an id included."""
    found = _passages(documents, benchmark, min_words, similarity).select("rank", "digest").distinct()
    found = stage_table(found, "benchmark-leaks")
    return join_dimension(packed_rows(documents), found, ["rank", "digest"], "left_anti").select("row.*")
