"""Statistics, votes, scores and keys over a folder of tables, one function per question.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame. Unless its
name says otherwise, all datasets of ``edge_rows`` and ``type_rows`` form one
graph; the ``*_per_dataset`` variants keep them apart. The ``*_SQL`` constants
state the same results in SQL over the same tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typevote.operators import keys, stats
from typevote.operators.inference import accept_types, score_resources, type_evidence
from typevote.operators.stats import build_statistics
from typevote.plans import catalog
from typevote.plans.graph_sql import graph_cte
from typevote.plans.infer import infer_from_statistics, infer_per_dataset as infer_by, score_all
from typevote.session import scratch_path

PER_DATASET = ("dataset",)


def graph_statistics(spark: SparkSession, folder: str, by=(), stage_model: bool = True):
    """Staged statistics of the folder's graph; ``by=("dataset",)`` keeps datasets apart."""
    return build_statistics(catalog.edges(spark, folder, by), catalog.types(spark, folder, by), by,
                            stage_model=stage_model)


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.type_counts(catalog.types(spark, folder))


def type_priors(spark: SparkSession, folder: str) -> DataFrame:
    return graph_statistics(spark, folder, stage_model=False).priors


def predicate_tf_out(spark: SparkSession, folder: str) -> DataFrame:
    return stats.predicate_frequencies(catalog.edges(spark, folder), "out")


def predicate_tf_in(spark: SparkSession, folder: str) -> DataFrame:
    return stats.predicate_frequencies(catalog.edges(spark, folder), "in")


def _distribution(spark: SparkSession, folder: str, direction: str) -> DataFrame:
    tf = stats.predicate_frequencies(catalog.edges(spark, folder), direction)
    multiplicities = stats.type_multiplicities(catalog.types(spark, folder))
    return stats.type_distribution(stats.type_pairs(tf, multiplicities), stats.predicate_totals(tf))


def type_distribution_out(spark: SparkSession, folder: str) -> DataFrame:
    return _distribution(spark, folder, "out")


def type_distribution_in(spark: SparkSession, folder: str) -> DataFrame:
    return _distribution(spark, folder, "in")


def predicate_weights(spark: SparkSession, folder: str) -> DataFrame:
    return graph_statistics(spark, folder).weights


def untyped_resources(spark: SparkSession, folder: str) -> DataFrame:
    return stats.with_md5(graph_statistics(spark, folder, stage_model=False).untyped, "resource")


def evidence_untyped(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return type_evidence(s, targets=s.untyped)


def evidence_all(spark: SparkSession, folder: str) -> DataFrame:
    return type_evidence(graph_statistics(spark, folder))


def type_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return score_resources(s, targets=s.untyped)


def accepted_types(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return accept_types(score_resources(s, targets=s.untyped))


def accepted_types_untyped(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return accept_types(score_all(s, flagged=True).where("untyped"))


def infer_missing_types(spark: SparkSession, folder: str) -> DataFrame:
    return infer_from_statistics(graph_statistics(spark, folder))


def score_all_resources(spark: SparkSession, folder: str) -> DataFrame:
    return score_all(graph_statistics(spark, folder))


def infer_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Scores and acceptance per dataset, written partitioned by dataset and read back."""
    scored = infer_by(catalog.table(spark, folder, "edge_rows"), catalog.table(spark, folder, "type_rows"),
                      by=PER_DATASET)
    path = scratch_path(spark, "per-dataset-scores")
    scored.write.mode("overwrite").partitionBy(*PER_DATASET).parquet(path)
    return (spark.read.schema("resource string, type string, score double, accepted boolean, dataset string")
            .parquet(path).select("dataset", "resource", "type", "score", "accepted"))


def hash_types(spark: SparkSession, folder: str) -> DataFrame:
    return keys.hash_types(catalog.types(spark, folder))


def hash_edges(spark: SparkSession, folder: str) -> DataFrame:
    return keys.hash_edges(catalog.edges(spark, folder))


def type_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return keys.type_dictionary(catalog.types(spark, folder))


def resource_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return keys.resource_dictionary(catalog.edges(spark, folder))


def predicate_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return keys.predicate_dictionary(catalog.edges(spark, folder))


def _hashed_statistics(spark: SparkSession, folder: str):
    edges = catalog.edges(spark, folder)
    types = catalog.types(spark, folder)
    hashed = build_statistics(keys.hash_edges(edges), keys.hash_types(types))
    return hashed, keys.resource_dictionary(edges), keys.type_dictionary(types)


def decode_scores(spark: SparkSession, folder: str) -> DataFrame:
    hashed, resources, type_dict = _hashed_statistics(spark, folder)
    return keys.decode_scores(score_resources(hashed, targets=hashed.untyped), resources, type_dict)


def infer_missing_types_hashed(spark: SparkSession, folder: str) -> DataFrame:
    hashed, resources, type_dict = _hashed_statistics(spark, folder)
    return keys.decode_scores(infer_from_statistics(hashed), resources, type_dict)


_G = graph_cte()

TYPE_COUNTS_SQL = _G + "SELECT type, type_count FROM TC"
TYPE_PRIORS_SQL = _G + "SELECT type, probability FROM PRIORS"
PREDICATE_TF_OUT_SQL = _G + "SELECT resource, predicate, tf, outin FROM TF WHERE outin = 0"
PREDICATE_TF_IN_SQL = _G + "SELECT resource, predicate, tf, outin FROM TF WHERE outin = 1"
TYPE_DISTRIBUTION_OUT_SQL = _G + "SELECT type, predicate, outin, percentage FROM DIST WHERE outin = 0"
TYPE_DISTRIBUTION_IN_SQL = _G + "SELECT type, predicate, outin, percentage FROM DIST WHERE outin = 1"
PREDICATE_WEIGHTS_SQL = _G + "SELECT predicate, outin, weight FROM W"
UNTYPED_RESOURCES_SQL = _G + "SELECT resource, md5(resource) AS resource_md5 FROM U"
EVIDENCE_UNTYPED_SQL = _G + "SELECT resource, predicate, outin, type, tf, percentage, weight FROM EVU"
EVIDENCE_ALL_SQL = _G + "SELECT resource, predicate, outin, type, tf, percentage, weight FROM EV"
TYPE_SCORES_SQL = _G + "SELECT resource, type, score FROM SCORES_U"
ACCEPTED_TYPES_SQL = _G + "SELECT DISTINCT resource, type FROM SCORES_U WHERE round(score, 9) >= 0.7"
ACCEPTED_TYPES_UNTYPED_SQL = ACCEPTED_TYPES_SQL
INFER_MISSING_TYPES_SQL = _G + "SELECT resource, type, score FROM SCORES_U WHERE round(score, 9) >= 0.7"
INFER_MISSING_TYPES_HASHED_SQL = INFER_MISSING_TYPES_SQL
DECODE_SCORES_SQL = TYPE_SCORES_SQL
SCORE_ALL_RESOURCES_SQL = _G + "SELECT resource, type, score FROM SCORES_ALL"
INFER_PER_DATASET_SQL = graph_cte(per_dataset=True) + """
SELECT S.dataset, S.resource, S.type, S.score,
       (round(S.score, 9) >= 0.7 AND EXISTS (
           SELECT 1 FROM U WHERE U.dataset = S.dataset AND U.resource = S.resource)) AS accepted
FROM SCORES_ALL S"""
HASH_TYPES_SQL = _G + "SELECT md5(resource) AS resource, md5(type) AS type FROM T"
HASH_EDGES_SQL = _G + "SELECT md5(subject) AS subject, md5(predicate) AS predicate, md5(object) AS object FROM E"
TYPE_DICTIONARY_SQL = _G + "SELECT DISTINCT type, md5(type) AS type_md5 FROM T"
RESOURCE_DICTIONARY_SQL = _G + "SELECT resource, md5(resource) AS resource_md5 FROM V"
PREDICATE_DICTIONARY_SQL = _G + "SELECT DISTINCT predicate, md5(predicate) AS predicate_md5 FROM E"

