"""Mixing document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typevote.llm.rows import packed_rows
from typevote.llm.words import WORD_PATTERN
from typevote.sources.store import stage_table

#: Documents of a source are dealt to blocks by size (so many steps for each doubling) and hash.
SIZE_STEPS = 32
#: There are ``PARTS`` blocks for each size, or more, so that all documents would fill blocks of ``PART_ROWS``.
PARTS, PART_ROWS = 16, 1_000_000


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: the weights in turn over the distinct sources in order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_copies: float) -> DataFrame:
    """``source, source_size, target`` from one row of size and one of weight for each source.

    Targets follow the weights and add up to ``share`` of all sizes; one that would
    pass ``max_copies`` times its source's size stops there, and the others take its
    excess by weight. With sources in the order in which a rising level reaches
    their limits, filling up from any source on gives at most the level sought, and
    gives it exactly once: it is the largest.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    weights = weights.select(F.col("source").alias("name"), "weight")
    table = sizes.join(weights, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "source_size", "weight", limit.alias("limit"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    table = table.withColumn("level", (budget - full) / open_weight)
    return table.select("source", "source_size", F.least(
        "limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] | DataFrame, share: float = 1.0,
                max_copies: float = 2.0, seed: int = 7) -> DataFrame:
    """How often to take each document so that sources meet their target sizes.

    Sizes are word counts. ``weights`` is a table ``source, weight`` (every source,
    positive weights) or numbers given in turn to the sources in order, null last.
    Returns the input columns and ``size``, ``source_size``, ``target`` (see
    :func:`source_targets`) and ``copies``, which replace input columns of these
    names. Each document of a source expects the same number of copies, target over
    size. With the documents in a row, each one's expected copies are a stretch of
    a line, which one offset for the source shifts; a document is taken once for
    each whole number inside its stretch. Nearly equal sizes lie together in the
    row, so that a source misses its target by little more than one document.

    The row of a source consists of blocks by size and hash. Only block counts are
    summed up in order, so a large source is spread over many tasks, even if its documents
    are all of one size. Reruns agree.
    A null text has size 0; a null source is a source of its own.
    """
    size = word_count("text").alias("size")
    source = F.col("row.source")
    step = F.floor(F.log2(F.col("size") + 1) * SIZE_STEPS).cast("int")
    parts = max(PARTS, documents.count() // PART_ROWS)
    part = F.pmod(F.xxhash64("rank", "digest"), F.lit(parts)).cast("int")
    sized = packed_rows(documents, size).withColumns({"source": source, "step": step, "part": part})

    blocks = stage_table(sized.groupBy("source", "step", "part").agg(
        F.count("*").alias("documents"), F.sum("size").alias("words")), "mixing-blocks")
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = repeating_weights(sizes, weights)
    targets = source_targets(sizes, weights, share, max_copies)
    row = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("documents").over(row), F.lit(0)))
    blocks = blocks.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("step").alias("t"), F.col("part").alias("p"), "before", "source_size", "target")

    placed = sized.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("step") == F.col("t"))
                        & (F.col("part") == F.col("p")))
    block = Window.partitionBy("source", "step", "part").orderBy("size", "rank", "digest")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    at = F.col("before") + F.row_number().over(block)
    copies = F.floor(at * rate + offset) - F.floor((at - 1) * rate + offset)
    added = {"size", "source_size", "target", "copies"}
    return placed.select("row", "size", "source_size", "target", copies.alias("copies")).select(
        *[F.col(f"row.`{c}`") for c in documents.columns if c not in added],
        "size", "source_size", "target", "copies")


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each row as many times as its ``copies`` say, numbered from 1 in ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
