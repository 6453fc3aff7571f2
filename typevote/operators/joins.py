"""Join helpers that broadcast only behind a size check.

A broadcast copies one side to every executor, so it is used only when the
side's row count has been checked against a limit. Beyond the limit, a join on
high-cardinality keys falls back to a shuffle (adaptive skew handling splits hot
partitions). A join on a handful of low-cardinality keys, where a shuffle would
send each key to one task, is instead done as several broadcast joins of slices
of the smaller side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 500_000
SLICE = "_slice"


def rows_at_most(df: DataFrame, limit: int) -> int | None:
    """The row count of ``df`` when it is at most ``limit``, else None.

    Stops counting one row past the limit, so a large input costs little more
    than ``limit`` rows of work after its last shuffle.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def join_dimension(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                   max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a dimension table: broadcast when it has at most ``max_rows`` rows."""
    if rows_at_most(small, max_rows) is not None:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small.hint("merge"), list(on), how)


def sliced_broadcast_join(big: DataFrame, small: DataFrame, on: Sequence[str], slice_by: str, rows: int,
                          max_rows: int) -> DataFrame:
    """Inner join with a side too large to broadcast whole, one broadcast slice at a time.

    ``small`` is cut by a hash of ``slice_by`` into slices of about half the
    broadcast limit; each slice is broadcast and joined, and the results are
    unioned. ``big`` is never shuffled, so it keeps its partitioning, and each
    output row comes from exactly one slice.
    """
    slices = max(2, math.ceil(2 * rows / max_rows))
    tagged = small.withColumn(SLICE, F.pmod(F.xxhash64(F.col(slice_by)), F.lit(slices)))
    parts = [big.join(F.broadcast(tagged.where(F.col(SLICE) == i).drop(SLICE)), list(on)) for i in range(slices)]
    return reduce(DataFrame.unionByName, parts)
