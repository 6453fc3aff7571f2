"""MD5 surrogate keys and the dictionaries that map them back to IRIs.

Long IRIs can be replaced by fixed 32-character keys; every operator treats
terms as opaque strings, so the statistics and scores are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.operators.graph import By, cols
from typevote.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension
from typevote.sources.store import stage_table


def hash_types(types: DataFrame, by: By = ()) -> DataFrame:
    """Both terms of every assertion replaced by their MD5; repeats kept."""
    return types.select(*by, F.md5("resource").alias("resource"), F.md5("type").alias("type"))


def hash_edges(edges: DataFrame, by: By = ()) -> DataFrame:
    """The three terms of every edge replaced by their MD5; repeats kept."""
    return edges.select(*by, F.md5("subject").alias("subject"), F.md5("predicate").alias("predicate"),
                        F.md5("object").alias("object"))


def type_dictionary(types: DataFrame, by: By = ()) -> DataFrame:
    """Distinct types with ``type_md5``."""
    return types.select(*cols(by, "type")).distinct().withColumn("type_md5", F.md5("type"))


def resource_dictionary(edges: DataFrame, by: By = ()) -> DataFrame:
    """V with ``resource_md5``: distinct subjects and objects."""
    ends = edges.select(*by, F.explode(F.array("subject", "object")).alias("resource"))
    return ends.distinct().withColumn("resource_md5", F.md5("resource"))


def predicate_dictionary(edges: DataFrame, by: By = ()) -> DataFrame:
    """Distinct predicates with ``predicate_md5``."""
    return edges.select(*cols(by, "predicate")).distinct().withColumn("predicate_md5", F.md5("predicate"))


def decode_scores(scores: DataFrame, resources: DataFrame, type_dict: DataFrame, by: By = (),
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Map hashed (resource, type) keys of ``scores`` back to IRIs.

    The resource dictionary is as large as the graph and is shuffle-joined; the
    type dictionary is computed once and broadcast when it is small enough.
    """
    res = resources.select(*by, F.col("resource").alias("_iri"), F.col("resource_md5").alias("resource"))
    typ = stage_table(type_dict.select(*by, F.col("type").alias("_type_iri"), F.col("type_md5").alias("type")), "type-names")
    decoded = scores.join(res, cols(by, "resource"), "left")
    decoded = join_dimension(decoded, typ, cols(by, "type"), "left", max_broadcast_rows)
    rest = [c for c in scores.columns if c not in (*by, "resource", "type")]
    return decoded.select(*by, F.col("_iri").alias("resource"), F.col("_type_iri").alias("type"), *rest)
