"""Infer missing entity types in knowledge graphs with Spark.

Each link of a resource votes for the types usually found at that end of that
predicate; votes are weighted by how far the predicate's type distribution lies
from the overall one. See :mod:`typevote.plans.infer` for the end-to-end jobs.
"""

from typevote.plans.infer import infer_missing_types, infer_per_dataset, score_all

__all__ = ["infer_missing_types", "infer_per_dataset", "score_all"]
