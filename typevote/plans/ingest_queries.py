"""Dump and CSV lines to tables, checks on rejected lines, and the sinks, over a table folder.

Functions take ``(spark, folder)``; those that write put their output in a fresh
folder under the shared checkpoint folder and return what they wrote, read back.
The ``*_SQL`` constants restate the results in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.functions.terms import RDF_TYPE
from typevote.plans.graph_sql import graph_cte
from typevote.operators import extract
from typevote.operators.graph import graph_edges
from typevote.plans import catalog
from typevote.plans.infer import infer_from_statistics
from typevote.plans.inference_queries import graph_statistics
from typevote.sources import sinks
from typevote.sources.text import csv_line_problems, parse_edges, parse_types, read_lines
from typevote.session import scratch_path

LINE_KEYS = ("line_id", "dataset")


def extract_edges(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_edges(catalog.table(spark, folder, "triple_lines"), keep=LINE_KEYS)


def extract_types(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_types(catalog.table(spark, folder, "type_lines"), keep=LINE_KEYS)


def extract_types_any_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_types(catalog.table(spark, folder, "type_lines"), predicate=None, keep=LINE_KEYS)


def filter_object_namespace(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_object_namespace(extract_edges(spark, folder), catalog.table(spark, folder, "datasets"))


def decode_iri_escapes(spark: SparkSession, folder: str) -> DataFrame:
    return extract.decode_terms(extract_edges(spark, folder), ["subject", "predicate", "object"])


def rejected_lines_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    lines = catalog.table(spark, folder, "triple_lines")
    return (lines.select("dataset", extract.rejection_reason(F.col("line")).alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("lines")))


def load_csv_with_quarantine(lines: DataFrame, out: str) -> DataFrame:
    """Load ``csv_lines``-shaped input into edge and type tables, quarantining bad lines.

    Writes ``<out>/quarantine`` (empty, short and over-long lines with their field
    counts), ``<out>/edges`` and ``<out>/types``: short lines are dropped and
    extra fields ignored, so a bad line never stops the load. Returns the
    quarantine table, read back.
    """
    needed = F.when(F.col("kind") == "properties", 3).otherwise(2)
    problems = csv_line_problems(lines.withColumn("_needed", needed), "_needed",
                                 keep=("line_id", "dataset", "kind"))
    problems.write.mode("overwrite").parquet(f"{out}/quarantine")
    parse_edges(lines.where(F.col("kind") == "properties"), keep=("dataset",)).write.mode("overwrite").partitionBy(
        "dataset").parquet(f"{out}/edges")
    parse_types(lines.where(F.col("kind") == "types"), keep=("dataset",)).write.mode("overwrite").partitionBy(
        "dataset").parquet(f"{out}/types")
    return lines.sparkSession.read.schema(problems.schema).parquet(f"{out}/quarantine")


def quarantine_bad_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_csv_with_quarantine(catalog.table(spark, folder, "csv_lines"), scratch_path(spark, "csv-load"))


def quoted_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "quoted-csv")
    edges = graph_edges(catalog.table(spark, folder, "edge_rows"), ("dataset",))
    sinks.write_quoted_csv(edges, path, ["subject", "predicate", "object"])
    return spark.read.text(path).select("dataset", F.col("value").alias("line"))


def type_triples_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "type-triples")
    accepted = infer_from_statistics(graph_statistics(spark, folder))
    sinks.write_type_triples(accepted, path)
    return read_lines(spark, path).select("line")


# Java's \s as an explicit class, for engines whose \s differs.
_WS = r"[ \t\n\x0B\f\r]"
_IRI = r'<([^<>"\s]*)>'.replace(r"\s", r" \t\n\x0B\f\r")
TRIPLE_SQL_PATTERN = f"^{_WS}*{_IRI}{_WS}*{_IRI}{_WS}*{_IRI}{_WS}*\\.{_WS}*$"


def _sql_term(i: int) -> str:
    return f"regexp_extract(line, '{TRIPLE_SQL_PATTERN}', {i})"


def decode_sql(expr: str) -> str:
    r"""Decode \uXXXX in SQL: double every backslash, restore those of escapes, parse as JSON."""
    doubled = f"replace({expr}, '\\', '\\\\')"
    restored = f"regexp_replace({doubled}, '\\\\\\\\(u[0-9A-Fa-f]{{4}})', '\\\\\\1', 'g')"
    return f"coalesce(try(json_extract_string('\"' || {restored} || '\"', '$')), {expr})"


EXTRACT_EDGES_SQL = f"""
SELECT line_id, dataset, {_sql_term(1)} AS subject, {_sql_term(2)} AS predicate, {_sql_term(3)} AS object
FROM triple_lines WHERE regexp_matches(line, '{TRIPLE_SQL_PATTERN}')"""

EXTRACT_TYPES_SQL = f"""
SELECT line_id, dataset, {_sql_term(1)} AS resource, {_sql_term(3)} AS type
FROM type_lines WHERE regexp_matches(line, '{TRIPLE_SQL_PATTERN}') AND {_sql_term(2)} = '{RDF_TYPE}'"""

EXTRACT_TYPES_ANY_PREDICATE_SQL = f"""
SELECT line_id, dataset, {_sql_term(1)} AS resource, {_sql_term(3)} AS type
FROM type_lines WHERE regexp_matches(line, '{TRIPLE_SQL_PATTERN}')"""

FILTER_OBJECT_NAMESPACE_SQL = f"""
SELECT e.* FROM ({EXTRACT_EDGES_SQL}) e JOIN datasets d USING (dataset)
WHERE starts_with(e.object, d.resource_namespace)"""

DECODE_IRI_ESCAPES_SQL = f"""
SELECT line_id, dataset, {decode_sql('subject')} AS subject, {decode_sql('predicate')} AS predicate,
       {decode_sql('object')} AS object
FROM ({EXTRACT_EDGES_SQL})"""

QUOTED_CSV_SINK_SQL = """
SELECT dataset, '''' || replace(replace(subject, '\\', '\\\\'), '''', '\\''') || ''',''' ||
       replace(replace(predicate, '\\', '\\\\'), '''', '\\''') || ''',''' ||
       replace(replace(object, '\\', '\\\\'), '''', '\\''') || '''' AS line
FROM edge_rows WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL"""

_WSQL = "[ \\t\\n\\x0B\\f\\r]"
REJECTED_LINES_BY_REASON_SQL = f"""
SELECT dataset, reason, count(*) AS lines FROM (
  SELECT dataset, CASE
    WHEN starts_with(line, '#') THEN 'comment'
    WHEN regexp_matches(line, '^{_WSQL}*$') THEN 'empty'
    WHEN regexp_matches(line, '^{_WSQL}*_:') THEN 'blank_node'
    WHEN contains(line, '"') THEN 'literal'
    WHEN regexp_matches(line, '^{_WSQL}*(<[^<>" \\t\\n\\x0B\\f\\r]*>{_WSQL}*){{4,}}\\.{_WSQL}*$') THEN 'extra_term'
    WHEN NOT regexp_matches(line, '\\.{_WSQL}*$') THEN 'truncated'
    ELSE 'other' END AS reason
  FROM triple_lines WHERE NOT regexp_matches(line, '{TRIPLE_SQL_PATTERN}'))
GROUP BY dataset, reason"""


def triple_line_sql(resource: str, type_: str) -> str:
    """SQL for the rdf:type line of a (resource, type) pair, IRIs escaped for N-Triples."""
    def esc(x: str) -> str:
        return (f"replace(replace(replace(replace({x}, '<', '\\u003C'), '>', '\\u003E'), '\"', '\\u0022'), "
                f"' ', '\\u0020')")
    return f"'<' || {esc(resource)} || '> <{RDF_TYPE}> <' || {esc(type_)} || '> .'"


TYPE_TRIPLES_SINK_SQL = graph_cte() + f"""
SELECT {triple_line_sql('resource', 'type')} AS line FROM SCORES_U WHERE round(score, 9) >= 0.7"""
