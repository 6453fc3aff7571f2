"""Dump lines, escapes and quoted CSV: the accepted and rejected shapes."""

from __future__ import annotations

import bz2
import os

from pyspark.sql import functions as F
from typevote.operators.extract import decode_terms, extract_edges, extract_types, rejection_reason

# Made-up IRIs and lines for the tests; several lines are deliberately malformed.
R = "http://r.example/"
O = "http://o.example/"
X = "http://x.example/"


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, "en", text) for i, text in enumerate(lines)], "line_id long, dataset string, line string")


def test_edge_line_shapes(spark):
    cases = {
        f"<{R}a> <{O}p> <{R}b> .": True,
        "# comment": False,
        "": False,
        f"<{R}a> <{O}p>": False,
        f'<{R}a> <{O}p> "x"@en .': False,
        f'<{R}a> <{O}p> "1"^^<{X}int> .': False,
        f'<{R}a> <{O}p> "x> <y" .': False,
        f"<{R}a> <{O}p> <{X}b> .": True,
        f"_:b <{O}p> <{R}b> .": False,
        f"<{R}a>\t<{O}p>\t<{R}b>\t.": True,
        f"<{R}a> <{O}p> <{R}b> <{X}g> .": False,
        f"<{R}a> <{O}p> <{R}b> .  \r": True,
    }
    frame = lines_frame(spark, list(cases))
    kept = {r.line_id for r in extract_edges(frame).collect()}
    assert kept == {i for i, keep in enumerate(cases.values()) if keep}


def test_rejection_reasons(spark):
    cases = [("# c", "comment"), ("  \t", "empty"), (f"_:b <{O}p> <{R}b> .", "blank_node"),
             (f'<{R}a> <{O}p> "x" .', "literal"), (f"<{R}a> <{O}p> <{R}b> <{X}g> .", "extra_term"),
             (f"<{R}a> <{O}p>", "truncated"), (f"<{R}a> <{O}p> {R}b .", "other"), (f"<{R}a> <{O}p> <{R}b> .", None)]
    frame = lines_frame(spark, [c[0] for c in cases])
    got = [r.reason for r in frame.orderBy("line_id").select(rejection_reason(F.col("line")).alias("reason")).collect()]
    assert got == [c[1] for c in cases]


def test_types_keep_only_rdf_type(spark):
    rdf_type = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    frame = lines_frame(spark, [f"<{R}a> <{rdf_type}> <{O}T> .", f"<{R}a> <{O}other> <{O}T> ."])
    assert [r.line_id for r in extract_types(frame).collect()] == [0]
    assert sorted(r.line_id for r in extract_types(frame, predicate=None).collect()) == [0, 1]


def test_escape_decoding(spark):
    cases = [
        ("K\\u00F6ln", "Köln"),
        ("plain", "plain"),
        ("\\U0001F600 stays", "\\U0001F600 stays"),
        ("pair \\uD83D\\uDE00", "pair \U0001F600"),
        ("lone \\uD83D end", "lone \\uD83D end"),
        ("lone low \\uDE00", "lone low \\uDE00"),
        ("back\\\\u00F6", "back\\ö"),
        ("other \\n backslash \\u00e9", "other \\n backslash é"),
    ]
    frame = spark.createDataFrame([(c[0],) for c in cases], "subject string")
    got = [r.subject for r in decode_terms(frame, ["subject"]).collect()]
    assert got == [c[1] for c in cases]
