"""Approximate counts: distinct resources, heavy objects and score quantiles.

These avoid exact distinct counts and full per-key groupings, whose shuffles
grow with the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DS = "dataset"

#: Each sketch keeps up to two to this power of its smallest hashes (512 KiB).
SKETCH_BITS = 16


def approx_resource_counts(edges: DataFrame, types: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per dataset: exact edge rows, and sketched sizes of V and U.

    Edge ends and typed resources are each summed up in a theta sketch; the untyped
    resources are the difference of the two. No row is joined or made distinct, and
    only sketches are shuffled, so no resource becomes a hot key.
    """
    ends = edges.select(DS, F.explode(F.array("subject", "object")).alias("resource"))
    found = ends.groupBy(DS).agg((F.count(F.lit(1)) / 2).cast("bigint").alias("edges"),
                                 F.theta_sketch_agg("resource", bits).alias("seen"))
    typed = types.groupBy(DS).agg(F.theta_sketch_agg("resource", bits).alias("typed"))
    untyped = F.when(F.col("typed").isNull(), F.col("seen")).otherwise(F.theta_difference("seen", "typed"))
    return found.join(typed, DS, "left").select(
        DS, "edges", F.theta_sketch_estimate("seen").cast("double").alias("resources_est"),
        F.theta_sketch_estimate(untyped).cast("double").alias("untyped_est"))


def approx_heavy_objects(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Objects receiving at least about ``min_share`` of a dataset's edges (down to three quarters of it).

    Every object is counted; each task sums up a hub's edges before the shuffle, so
    the more often an object occurs, the less of it travels.
    """
    counts = edges.groupBy(DS, "object").agg(F.count(F.lit(1)).alias("_count"))
    sizes = edges.groupBy(DS).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("object").isNotNull()).join(F.broadcast(sizes), DS)  # one row per dataset
            .select(DS, "object", (F.col("_count") / F.col("_rows")).alias("share_est"))
            .where(F.col("share_est") >= (min_share * 0.75)))


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: pair count and approximate median and 90th percentile of the scores."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scores.groupBy("type").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("type", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
