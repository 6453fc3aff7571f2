"""Reports on scores, statistics and graph shape.

Ranked reports use ``row_number`` filters, which Spark plans as a partial
per-task limit before the shuffle and a final one after it, so only k rows per
group and task cross the network. Threshold and bin tables are built from
per-row levels and cumulative sums over at most 21 levels: no join of scores
against a list of thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typevote.operators.graph import By, cols
from typevote.operators.inference import SCORE_DECIMALS, THRESHOLD, passes
from typevote.operators.joins import join_dimension
from typevote.operators.stats import Statistics

STEPS = 20  # thresholds and bins are multiples of 1/20


def score_level(score: str = "score", steps: int = STEPS):
    """The largest k with round(score, 9) >= k/steps (0 when below 1/steps).

    Compares against k/steps exactly as a threshold literal would, so a score on
    a threshold lands on its level whatever the floating-point product gives.
    """
    r = F.round(F.col(score), SCORE_DECIMALS)
    f = F.floor(r * steps).cast("int")
    return (F.when(r >= (f + 1) / F.lit(float(steps)), f + 1)
            .when(r >= f / F.lit(float(steps)), f)
            .otherwise(f - 1))


def threshold_sweep(scores: DataFrame, steps: int = STEPS) -> DataFrame:
    """For each threshold k/steps: pairs and distinct resources at or above it."""
    spark = scores.sparkSession
    # Repeated assertions can push a score above 1; it then passes every threshold.
    level = F.least(score_level(), F.lit(steps))
    pair_levels = (scores.select(level.alias("level"))
                   .groupBy("level").agg(F.count(F.lit(1)).alias("_pairs")))
    resource_levels = (scores.groupBy("resource").agg(F.max(level).alias("level"))
                       .groupBy("level").agg(F.count(F.lit(1)).alias("_resources")))
    grid = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("level"))
    down = Window.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(pair_levels, "level", "left").join(resource_levels, "level", "left")
            .select((F.col("level") / F.lit(float(steps))).alias("threshold"),
                    F.sum(F.coalesce("_pairs", F.lit(0))).over(down).cast("bigint").alias("pairs"),
                    F.sum(F.coalesce("_resources", F.lit(0))).over(down).cast("bigint").alias("resources")))


def score_histogram(scores: DataFrame, steps: int = STEPS) -> DataFrame:
    """Scores in bins of 1/steps; a score of exactly 1 falls in the last bin below it.

    Scores above 1 (possible with repeated assertions) keep their own bins.
    """
    b = F.floor(F.round(F.col("score"), SCORE_DECIMALS) * steps).cast("int")
    binned = scores.withColumn("bin", F.when(b == steps, F.lit(steps - 1)).otherwise(b))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("untyped"), 1)).alias("untyped_pairs"),
        F.countDistinct("resource").alias("resources"))


def top_types_per_predicate(distribution: DataFrame, k: int = 3, by: By = ()) -> DataFrame:
    w = Window.partitionBy(*cols(by, "predicate", "outin")).orderBy(F.col("percentage").desc(), F.col("type"))
    return (distribution.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*cols(by, "predicate", "outin", "rank", "type", "percentage")))


def predicate_weight_ranking(weights: DataFrame) -> DataFrame:
    """All predicate ends by weight. The table has at most 2 x predicates rows."""
    order = Window.orderBy(F.col("weight").desc(), F.col("predicate"), F.col("outin"))
    everything = Window.partitionBy(F.lit(1))
    return weights.select(F.row_number().over(order).alias("rank"), "predicate", "outin", "weight",
                          F.try_divide(F.col("weight"), F.sum("weight").over(everything)).alias("share"))


def top_type_per_resource(accepted: DataFrame, by: By = ()) -> DataFrame:
    w = Window.partitionBy(*cols(by, "resource"))
    order = w.orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("type"))
    return (accepted.withColumn("_rank", F.row_number().over(order))
            .withColumn("accepted", F.count(F.lit(1)).over(w))
            .where(F.col("_rank") == 1).select(*cols(by, "resource", "type", "score", "accepted")))


def inferred_type_counts(types: DataFrame, accepted: DataFrame) -> DataFrame:
    asserted = types.select("type", "resource").distinct().groupBy("type").agg(F.count(F.lit(1)).alias("asserted"))
    inferred = accepted.groupBy("type").agg(F.count(F.lit(1)).alias("inferred"))
    joined = asserted.join(inferred, "type", "full")
    filled = joined.select("type", F.coalesce("asserted", F.lit(0)).alias("asserted"),
                           F.coalesce("inferred", F.lit(0)).alias("inferred"))
    return filled.withColumn("growth", F.try_divide(F.col("inferred").cast("double"), F.col("asserted")))


def score_explanation(accepted: DataFrame, stats: Statistics) -> DataFrame:
    """The votes behind each accepted pair and their shares; links vote on accepted types only."""
    by = stats.by
    links = stats.tf.where(~F.col("typed")).join(accepted.select(*cols(by, "resource", "type")), cols(by, "resource"))
    votes = join_dimension(links, stats.model, cols(by, "predicate", "outin", "type"))
    pair = Window.partitionBy(*cols(by, "resource", "type"))
    vote_weight = F.col("tf") * F.col("weight")
    return votes.select(*cols(by, "resource", "predicate", "outin", "type", "tf", "percentage", "weight"),
                        (vote_weight / F.sum(vote_weight).over(pair)).alias("share"))


def missing_types_of_typed(stats: Statistics, scores: DataFrame, types: DataFrame) -> DataFrame:
    by = stats.by
    typed = scores.where(passes("score", THRESHOLD) & ~F.col("untyped")).drop("untyped")
    # Assertions are many, but compress so well in files that Spark would take them for few and broadcast them.
    return typed.join(types.select(*cols(by, "resource", "type")).hint("merge"), cols(by, "resource", "type"), "left_anti")


def untyped_without_votes(stats: Statistics, scores: DataFrame) -> DataFrame:
    """Untyped resources with no score, and whether any vote reached them at all."""
    by = stats.by
    voted_ends = stats.model.select(*cols(by, "predicate", "outin")).distinct()
    voters = (join_dimension(stats.tf, voted_ends, cols(by, "predicate", "outin"), "left_semi")
              .select(*cols(by, "resource")).distinct().withColumn("_voted", F.lit(True)))
    silent = stats.untyped.join(scores.select(*cols(by, "resource")), cols(by, "resource"), "left_anti")
    return (silent.join(voters, cols(by, "resource"), "left")
            .select(*cols(by, "resource"),
                    F.when(F.col("_voted"), "no_score").otherwise("no_votes").alias("reason")))


def inference_coverage(stats: Statistics, scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per partition: untyped resources, and how many got votes, scores and accepted types."""
    by = list(stats.by)
    voted_ends = stats.model.select(*cols(by, "predicate", "outin")).distinct()
    voted = (join_dimension(stats.tf.where(~F.col("typed")), voted_ends, cols(by, "predicate", "outin"), "left_semi")
             .select(*cols(by, "resource")).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("voted")))
    untyped = stats.untyped.groupBy(*by).agg(F.count(F.lit(1)).alias("untyped"))
    scored = scores.select(*cols(by, "resource")).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("scored"))
    accepted = scores.where(passes("score", threshold))
    gained = accepted.groupBy(*cols(by, "resource")).agg(F.count(F.lit(1)).alias("_pairs")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("accepted_resources"), F.sum("_pairs").alias("accepted_pairs"))
    out = stats.resources.select(*by).distinct()
    for part in (untyped, voted, scored, gained):
        out = out.join(part, by, "left")
    names = ["untyped", "voted", "scored", "accepted_resources", "accepted_pairs"]
    return out.select(*by, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def predicate_inference_coverage(stats: Statistics, accepted: DataFrame) -> DataFrame:
    """Per predicate end: edges, edges at untyped ends, and edges at ends that gained a type."""
    by = list(stats.by)
    gained = accepted.select(*cols(by, "resource")).distinct().withColumn("_gained", F.lit(True))
    tf = stats.tf.join(gained, cols(by, "resource"), "left")
    untyped_tf = F.when(~F.col("typed"), F.col("tf")).otherwise(F.lit(0))
    agg = tf.groupBy(*cols(by, "predicate", "outin")).agg(
        F.sum("tf").alias("edges"), F.sum(untyped_tf).alias("untyped_edges"),
        F.sum(F.when(F.col("_gained"), F.col("tf")).otherwise(F.lit(0))).alias("gained_edges"))
    return (agg.join(stats.weights, cols(by, "predicate", "outin"), "left")
            .select(*cols(by, "predicate", "outin"), *[F.col(c).cast("bigint").alias(c) for c in
                                                       ("edges", "untyped_edges", "gained_edges")], "weight"))
