"""A folder of Parquet tables, one ``<name>.parquet`` per table.

Tables this library reads:

* ``edge_rows(subject, predicate, object, dataset)``: edges as loaded from CSV.
* ``type_rows(resource, type, dataset)``: type assertions as loaded from CSV.
* ``held_out_types(resource, type, dataset)``: true types kept aside for evaluation.
* ``triple_lines`` / ``type_lines(line_id, dataset, file, line)``: raw dump lines.
* ``csv_lines(line_id, dataset, kind, line)``: raw CSV lines.
* ``datasets(dataset, language, resource_namespace)``: one row per language dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typevote.operators.graph import By, graph_edges, graph_types


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def edges(spark: SparkSession, folder: str, by: By = ()) -> DataFrame:
    """E over the folder's edge rows (null objects dropped); ``by`` columns kept."""
    return graph_edges(table(spark, folder, "edge_rows"), by)


def types(spark: SparkSession, folder: str, by: By = ()) -> DataFrame:
    """T over the folder's type rows (null types dropped); ``by`` columns kept."""
    return graph_types(table(spark, folder, "type_rows"), by)
