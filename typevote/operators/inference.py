"""Votes, scores and acceptance.

Every ``tf`` row of a resource votes for each type seen at that end of that
predicate. The score of (r, t) is the weighted mean of t's percentages over the
votes r casts *for t*:

    score(r, t) = sum(tf * percentage * weight) / sum(tf * weight)

Both sums run over the (p, d) of r where t was seen, so a predicate never seen
with t does not count against it. Pairs with a zero denominator give no row.
Thresholds are inclusive and compared after rounding to 9 decimals, so a score
that is mathematically on the threshold passes whatever the summation order.

The model (predicate x direction x type) is joined to ``tf`` by broadcast when its
counted size is small; otherwise by broadcasting it in slices, because its keys
are only a few (predicate, direction) pairs and a shuffle would give each to
one task. Before a resource votes, its few ``tf`` rows are brought to one task, so
its many votes are counted where they arise and none is shuffled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typevote.operators.graph import cols
from typevote.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, sliced_broadcast_join
from typevote.operators.stats import Statistics, deal_resources

MIN_SCORE = 0.05
THRESHOLD = 0.7
SCORE_DECIMALS = 9

#: ``tf`` rows whose votes one task counts, which bounds its memory: each row votes for up to all types,
#: and the task holds a sum for every resource and type until its last vote.
VOTING_ROWS = 10_000


def passes(column: str, bound: float):
    """Inclusive threshold test on the value rounded to 9 decimals."""
    return F.round(F.col(column), SCORE_DECIMALS) >= F.lit(bound)


def join_votes(tf: DataFrame, model: DataFrame, by,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Fan each ``tf`` row out to the model rows of its (predicate, outin).

    The model is counted first (it is staged, so the count reads a small
    table). Within the limit it is broadcast; beyond it, it is broadcast in
    slices by type. ``tf`` is never shuffled on (predicate, outin), whose few
    values would each land on one task, and it keeps its clustering by resource.
    """
    keys = cols(by, "predicate", "outin")
    rows = model.count()
    if rows <= max_broadcast_rows:
        return tf.join(F.broadcast(model), keys)
    return sliced_broadcast_join(tf, model, keys, "type", rows, max_broadcast_rows)


def gather_resources(tf: DataFrame, by=()) -> DataFrame:
    """Bring the rows of each resource to the task that counts its votes; ``tf`` is a stored table."""
    return deal_resources(tf, by, VOTING_ROWS)


def type_evidence(stats: Statistics, targets: DataFrame | None = None, model: DataFrame | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, flagged: bool = False) -> DataFrame:
    """One vote per (resource, predicate, outin, type); ``flagged`` keeps whether the resource is typed.

    ``targets`` (rows with the ``by`` columns and ``resource``) limits the votes
    to those resources; the semi join runs before the fan-out. None votes for
    every member of V.
    """
    by = stats.by
    tf = stats.tf
    if targets is not None and targets is stats.untyped and "typed" in tf.columns:
        tf = tf.where(~F.col("typed"))
    elif targets is not None:
        tf = tf.join(targets.select(*cols(by, "resource")), cols(by, "resource"), "left_semi")
    model = stats.model if model is None else model
    votes = join_votes(tf, model, by, max_broadcast_rows)
    flag = ["typed"] if flagged else []
    return votes.select(*cols(by, "resource", "predicate", "outin", "type", "tf", "percentage", "weight"), *flag)


def prune_model(model: DataFrame, by, min_score: float) -> DataFrame:
    """Drop types whose every percentage is below ``min_score``.

    A score is a weighted mean of percentages, so such a type can never reach
    the floor; dropping it after the weights are computed changes no result.
    The model is small (bounded by predicates x types), so the per-type maximum
    is a window over it rather than a join.
    """
    top = F.max("percentage").over(Window.partitionBy(*cols(by, "type")))
    return model.withColumn("_top", top).where(passes("_top", min_score)).drop("_top")


def vote_sums(evidence: DataFrame, by=()) -> DataFrame:
    """Per (resource, type): the sums ``votes`` and ``weights`` whose ratio is the score.

    Both add up over parts of the graph. A ``typed`` flag of the votes is kept.
    """
    flag = ["typed"] if "typed" in evidence.columns else []
    vote_weight = F.col("tf") * F.col("weight")
    return (evidence.groupBy(*cols(by, "resource", "type"))
            .agg(F.sum(vote_weight * F.col("percentage")).alias("votes"), F.sum(vote_weight).alias("weights"),
                 *[F.first(c).alias(c) for c in flag]))


def mean_votes(sums: DataFrame, min_score: float = MIN_SCORE, by=()) -> DataFrame:
    """Scores from :func:`vote_sums`, kept at ``min_score`` or more; a ``typed`` flag gives an ``untyped`` one."""
    flag = ["typed"] if "typed" in sums.columns else []
    return (sums.where(F.col("weights") != 0)
            .select(*cols(by, "resource", "type"), (F.col("votes") / F.col("weights")).alias("score"),
                    *[(~F.col(c)).alias("untyped") for c in flag])
            .where(passes("score", min_score)))


def score_types(evidence: DataFrame, min_score: float = MIN_SCORE, by=()) -> DataFrame:
    """Per (resource, type): the weighted mean of its votes, kept at ``min_score`` or more."""
    return mean_votes(vote_sums(evidence, by), min_score, by)


def score_resources(stats: Statistics, targets: DataFrame | None = None, min_score: float = MIN_SCORE,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, flagged: bool = False) -> DataFrame:
    """Votes and scores in one step, with types that cannot pass pruned first."""
    model = prune_model(stats.model, stats.by, min_score) if min_score > 0 else None
    evidence = type_evidence(replace(stats, tf=gather_resources(stats.tf, stats.by)), targets, model, max_broadcast_rows, flagged)
    return score_types(evidence, min_score, stats.by)


def accept_types(scores: DataFrame, threshold: float = THRESHOLD, only: DataFrame | None = None,
                 by=(), keep_score: bool = False) -> DataFrame:
    """Every (resource, type) whose score reaches ``threshold``; ``only`` restricts resources."""
    accepted = scores.where(passes("score", threshold))
    if only is not None:
        accepted = accepted.join(only.select(*cols(by, "resource")), cols(by, "resource"), "left_semi")
    out = cols(by, "resource", "type") + (["score"] if keep_score else [])
    return accepted.select(*out)
