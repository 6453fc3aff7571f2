"""Scores turned into probabilities, learnt from resources whose true types are known.

The curve from score to probability never falls and is otherwise as close to the
labels as it can be (isotonic regression). It is found by pooling: neighbouring
scores whose shares of right pairs are in the wrong order are taken together. Each
task pools a range of scores, which leaves few groups; those are pooled once more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_SCHEMA = "level double, pairs bigint, right_pairs bigint"


def pool(levels: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Groups of (lowest level, pairs, right pairs) whose shares rise, from ascending levels."""
    groups: list[tuple[float, int, int]] = []
    for level, pairs, right in levels:
        while groups and groups[-1][2] * pairs >= right * groups[-1][1]:
            level, more, also = groups.pop()
            pairs, right = pairs + more, right + also
        groups.append((level, pairs, right))
    return groups


def _pooled(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups: list[tuple[float, int, int]] = []
    for part in parts:
        groups = pool([*groups, *zip(*(c.to_pylist() for c in part.columns))])
    if groups:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*groups)], ["level", "pairs", "right_pairs"])


def calibrated_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``probability`` to ``resource, type, score``.

    A pair is labelled if ``labels`` (resource, type) has its resource, and right if it
    has the pair. Scores compare after rounding to 9 decimals. A score between two
    labelled ones takes the lower one's probability, a score below all of them the
    lowest one's. Without labelled pairs the probability is null.
    """
    level = F.round("score", 9).alias("level")
    known = labels.select("resource").distinct()
    right = labels.select("resource", "type").distinct().withColumn("_right", F.lit(1))
    levels = (scores.select("resource", "type", level).join(known, "resource", "left_semi")
              .join(right, ["resource", "type"], "left").groupBy("level")
              .agg(F.count(F.lit(1)).alias("pairs"), F.count("_right").alias("right_pairs")))
    groups = (levels.repartitionByRange("level").sortWithinPartitions("level")
              .mapInArrow(_pooled, LEVEL_SCHEMA).orderBy("level").collect())
    curve = pool(map(tuple, groups))
    if not curve:
        return scores.select("resource", "type", "score", F.lit(None).cast("double").alias("probability"))
    starts = np.array([g[0] for g in curve])
    shares = np.array([g[2] / g[1] for g in curve])

    @F.arrow_udf("double")
    def probability(levels: pa.Array) -> pa.Array:
        at = np.searchsorted(starts, levels.to_numpy(zero_copy_only=False), side="right") - 1
        return pa.array(shares[np.maximum(at, 0)])

    return scores.select("resource", "type", "score", probability(level).alias("probability"))
