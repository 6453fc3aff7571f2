"""Dump lines to tables: edges, type assertions, and why a line was rejected.

Every function maps rows to rows with column expressions: one pass, no shuffle.
Input frames carry a ``line`` column; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.functions.terms import EXTRA_TERM_PATTERN, RDF_TYPE, decode_escapes, is_triple, triple_term
from typevote.operators.joins import join_dimension

_WS = r"[ \t\n\x0B\f\r]"


def _passthrough(lines: DataFrame, keep: Sequence[str] | None) -> list[str]:
    return [c for c in lines.columns if c != "line"] if keep is None else list(keep)


def extract_edges(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Lines of exactly three IRIs as (subject, predicate, object), brackets stripped.

    Comments, empty and truncated lines, literals, blank nodes and lines with a
    fourth term give no row. Escapes are left as written.
    """
    line = F.col("line")
    return (lines.where(is_triple(line))
            .select(*_passthrough(lines, keep), triple_term(line, 1).alias("subject"),
                    triple_term(line, 2).alias("predicate"), triple_term(line, 3).alias("object")))


def extract_types(lines: DataFrame, predicate: str | None = RDF_TYPE,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Type lines as (resource, type). ``predicate=None`` accepts any middle term."""
    line = F.col("line")
    cond = is_triple(line)
    if predicate is not None:
        cond = cond & (triple_term(line, 2) == F.lit(predicate))
    return (lines.where(cond)
            .select(*_passthrough(lines, keep), triple_term(line, 1).alias("resource"),
                    triple_term(line, 3).alias("type")))


def decode_terms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    r"""Decode ``\uXXXX`` escapes in the given columns, keeping column order."""
    wanted = set(columns)
    return df.select(*[decode_escapes(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def filter_object_namespace(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    """Edges whose object starts with the resource namespace of the edge's dataset."""
    namespaces = datasets.select("dataset", F.col("resource_namespace").alias("_ns"))
    joined = join_dimension(edges, namespaces, ["dataset"], "inner")
    return joined.where(F.col("object").startswith(F.col("_ns"))).select(*edges.columns)


REJECTION_REASONS = ("comment", "empty", "blank_node", "literal", "extra_term", "truncated", "other")


def rejection_reason(line: Column) -> Column:
    """Why edge extraction drops a line (null when it keeps it); the first reason that applies."""
    return (F.when(is_triple(line), F.lit(None).cast("string"))
            .when(line.startswith("#"), "comment")
            .when(line.rlike(rf"^{_WS}*$"), "empty")
            .when(line.rlike(rf"^{_WS}*_:"), "blank_node")
            .when(F.instr(line, '"') > 0, "literal")
            .when(line.rlike(EXTRA_TERM_PATTERN), "extra_term")
            .when(~line.rlike(rf"\.{_WS}*$"), "truncated")
            .otherwise("other"))
