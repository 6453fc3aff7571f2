"""How good are the inferred types? Hold-out labels, threshold choice, cross-validation.

Cross-validation runs all five folds in one job. Counts add up over folds, so what
a fold's model is built from is the total without the fold's own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typevote.operators.inference import accept_types, join_votes, prune_model, score_types
from typevote.operators.reports import score_level
from typevote.operators.stats import (predicate_frequencies, predicate_totals, predicate_weights, resource_set,
                                      type_distribution, type_multiplicities, type_pairs)
from typevote.sources.store import stage_table

DS = "dataset"


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def holdout_evaluation(accepted: DataFrame, labels: DataFrame, untyped: DataFrame) -> DataFrame:
    """Per type: predictions, correct ones, labels of untyped resources, precision, recall."""
    lab = labels.select("resource", "type").join(untyped.select("resource"), "resource", "left_semi")
    pred = accepted.select("resource", "type")
    flagged = pred.join(lab.distinct().withColumn("_hit", F.lit(1)), ["resource", "type"], "left")
    p = flagged.groupBy("type").agg(F.count(F.lit(1)).alias("predicted"), F.count("_hit").alias("correct"))
    lc = lab.groupBy("type").agg(F.count(F.lit(1)).alias("labelled"))
    joined = p.join(lc, "type", "full")
    filled = joined.select("type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("predicted", "correct", "labelled")])
    return filled.select("type", "predicted", "correct", "labelled",
                         _ratio("correct", "predicted").alias("precision"),
                         _ratio("correct", "labelled").alias("recall"))


def threshold_tuning(scored: DataFrame, labels: DataFrame, thresholds: int = 19, steps: int = 20) -> DataFrame:
    """Per dataset: the threshold k/steps (k = 1..thresholds) with the best F1.

    ``scored`` holds (dataset, resource, type, score) for untyped resources and
    ``labels`` (dataset, resource, type) restricted to them. Ties go to the
    higher threshold.
    """
    flagged = scored.join(labels.distinct().withColumn("_hit", F.lit(1)), [DS, "resource", "type"], "left")
    per_level = (flagged.withColumn("level", F.least(score_level(), F.lit(thresholds)))
                 .groupBy(DS, "level").agg(F.count(F.lit(1)).alias("_pred"), F.count("_hit").alias("_correct")))
    label_counts = labels.groupBy(DS).agg(F.count(F.lit(1)).alias("_labels"))
    grid = label_counts.select(DS, "_labels", F.explode(F.sequence(F.lit(1), F.lit(thresholds))).alias("level"))
    down = (Window.partitionBy(DS).orderBy(F.col("level").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (grid.join(per_level, [DS, "level"], "left")
           .withColumn("predicted", F.sum(F.coalesce("_pred", F.lit(0))).over(down))
           .withColumn("correct", F.sum(F.coalesce("_correct", F.lit(0))).over(down)))
    zero = F.lit(0.0)
    p = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("predicted")), zero)
    r = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("_labels")), zero)
    # From counts alone, so that equal values are equal to the last bit.
    f1 = F.coalesce(F.try_divide(2.0 * F.col("correct"), F.col("predicted") + F.col("_labels")), zero)
    scoredk = cum.select(DS, (F.col("level") / F.lit(float(steps))).alias("threshold"),
                         p.alias("precision"), r.alias("recall"), f1.alias("f1"))
    best = Window.partitionBy(DS).orderBy(F.col("f1").desc(), F.col("threshold").desc())
    return (scoredk.withColumn("_rank", F.row_number().over(best))
            .where(F.col("_rank") == 1).drop("_rank"))


def fold_of(resource: Column, folds: int = 5) -> Column:
    """The first hex digit of the resource's MD5, modulo ``folds``."""
    return (F.conv(F.substring(F.md5(resource), 1, 1), 16, 10).cast("int") % folds).cast("int")


def _without_own(counts: DataFrame, keys: list[str], value: str, folds: int) -> DataFrame:
    """Counts by fold and ``keys`` turned into what is left without each fold's own, where anything is."""
    every = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    total = counts.groupBy(*keys).agg(F.sum(value).alias("_all")).select(every, *keys, "_all")
    rest = F.col("_all") - F.coalesce(value, F.lit(0))
    return total.join(counts, ["fold", *keys], "left").select("fold", *keys, rest.alias(value)).where(F.col(value) > 0)


def fold_evaluation(edges: DataFrame, types: DataFrame, folds: int = 5, min_score: float = 0.05,
                    threshold: float = 0.7) -> DataFrame:
    """Hide the types of one fold of resources at a time and measure what comes back.

    Edges are counted once. A fold's statistics are the totals without the fold's own
    share, and each typed resource is scored in its own fold alone.
    """
    by, home = ("fold",), fold_of(F.col("resource"), folds)
    multiplicities = stage_table(type_multiplicities(types).withColumn("fold", home), "type-multiplicities")
    frequencies = stage_table(predicate_frequencies(edges), "frequencies")
    resources = resource_set(frequencies).count()
    hidden_resources = multiplicities.select("fold", "resource").distinct()
    tf = frequencies.withColumn("fold", home).join(hidden_resources, ["fold", "resource"], "left_semi")

    own = stage_table(type_pairs(tf, multiplicities, by), "fold-pairs")
    pairs = _without_own(own, ["type", "predicate", "outin"], "pairs", folds)
    counts = multiplicities.groupBy("fold", "type").agg(F.sum("m").alias("type_count"))
    priors = _without_own(counts, ["type"], "type_count", folds).select(
        "fold", "type", F.try_divide(F.col("type_count"), F.lit(resources)).alias("probability"))
    totals = predicate_totals(frequencies).select(
        F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"), "predicate", "outin", "edges")
    distribution = type_distribution(pairs, totals, by)
    model = distribution.join(predicate_weights(distribution, priors, by), ["fold", "predicate", "outin"])
    votes = join_votes(tf, stage_table(prune_model(model, by, min_score), "fold-model"), by)
    predicted = accept_types(score_types(votes, min_score, by), threshold, by=by)

    flagged = predicted.join(multiplicities.select("fold", "resource", "type", F.lit(1).alias("_hit")),
                             ["fold", "resource", "type"], "left")
    pc = flagged.groupBy("fold").agg(F.count(F.lit(1)).alias("predicted"), F.count("_hit").alias("correct"))
    hc = multiplicities.groupBy("fold").agg(F.count(F.lit(1)).alias("hidden"))
    grid = edges.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    out = grid.join(hc, "fold", "left").join(pc, "fold", "left")
    filled = out.select("fold", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("hidden", "predicted", "correct")])
    return filled.select("fold", "hidden", "predicted", "correct",
                         _ratio("correct", "predicted").alias("precision"),
                         _ratio("correct", "hidden").alias("recall"))
