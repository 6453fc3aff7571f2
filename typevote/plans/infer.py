"""End-to-end inference on DataFrames.

``infer_missing_types`` answers: which types should the untyped resources have?
``score_all`` scores every resource, typed or not, from existing statistics, so
typed resources can be checked for missing or wrong types too. With
``by=("dataset",)`` each dataset is scored independently in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.operators.graph import By, cols, graph_edges, graph_types
from typevote.operators.inference import MIN_SCORE, THRESHOLD, accept_types, passes, score_resources
from typevote.operators.stats import Statistics, build_statistics


def infer_missing_types(edges: DataFrame, types: DataFrame, min_score: float = MIN_SCORE,
                        threshold: float = THRESHOLD, by: By = ()) -> DataFrame:
    """Accepted (resource, type, score) for the untyped resources of a graph.

    ``edges`` has subject, predicate, object; ``types`` has resource, type; both
    also carry the ``by`` columns. Rows with a null term are ignored.
    """
    stats = build_statistics(graph_edges(edges, by), graph_types(types, by), by)
    return infer_from_statistics(stats, min_score, threshold)


def infer_from_statistics(stats: Statistics, min_score: float = MIN_SCORE,
                          threshold: float = THRESHOLD) -> DataFrame:
    scores = score_resources(stats, targets=stats.untyped, min_score=min_score)
    return accept_types(scores, threshold, by=stats.by, keep_score=True)


def score_all(stats: Statistics, min_score: float = MIN_SCORE, flagged: bool = False) -> DataFrame:
    """(resource, type, score) for every resource of V with a score at or above ``min_score``.

    ``flagged`` adds ``untyped``, whether the resource is in U. It comes with the
    votes, so scores are not joined with U.
    """
    return score_resources(stats, targets=None, min_score=min_score, flagged=flagged)


def infer_per_dataset(edges: DataFrame, types: DataFrame, min_score: float = MIN_SCORE,
                      threshold: float = THRESHOLD, by: By = ("dataset",)) -> DataFrame:
    """All scores per dataset with ``accepted``: untyped in its dataset and at the threshold."""
    stats = build_statistics(graph_edges(edges, by), graph_types(types, by), by)
    return scored_with_acceptance(stats, min_score, threshold)


def scored_with_acceptance(stats: Statistics, min_score: float = MIN_SCORE,
                           threshold: float = THRESHOLD) -> DataFrame:
    scored = score_all(stats, min_score, flagged=True)
    return (scored.withColumn("accepted", F.col("untyped") & passes("score", threshold))
            .select(*cols(stats.by, "resource", "type", "score", "accepted")))
