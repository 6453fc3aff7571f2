"""Small graphs built by the tests (all names are made up)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "subject string, predicate string, object string"
TYPE_SCHEMA = "resource string, type string"

GOLDEN_EDGES = [
    ("a1", "bornIn", "c1"), ("a2", "bornIn", "c1"), ("a3", "bornIn", "c2"), ("u1", "bornIn", "u2"),
    ("a2", "worksFor", "f1"), ("u1", "worksFor", "f1"), ("u1", "worksFor", "f1"),
    ("u3", "knows", "u1"), ("u3", "knows", "u4"),
]
GOLDEN_TYPES = [
    ("a1", "Person"), ("a2", "Person"), ("a3", "Person"), ("z9", "Person"), ("a1", "Athlete"),
    ("c1", "City"), ("c2", "City"), ("f1", "Company"),
]

GOLDEN_PRIORS = {"Person": Fraction(2, 5), "City": Fraction(1, 5), "Athlete": Fraction(1, 10),
                 "Company": Fraction(1, 10)}
GOLDEN_WEIGHTS = {("bornIn", 0): Fraction(29, 200), ("bornIn", 1): Fraction(121, 400),
                  ("worksFor", 0): Fraction(1, 225), ("worksFor", 1): Fraction(81, 100)}
GOLDEN_UNTYPED_SCORES = {("u1", "Person"): Fraction(2413, 3324), ("u1", "Athlete"): Fraction(1, 4),
                         ("u2", "City"): Fraction(3, 4)}
GOLDEN_TYPED_SCORES = {("a1", "Person"): Fraction(3, 4), ("a3", "Person"): Fraction(3, 4),
                       ("a2", "Person"): Fraction(2381, 3228), ("a1", "Athlete"): Fraction(1, 4),
                       ("a2", "Athlete"): Fraction(1, 4), ("a3", "Athlete"): Fraction(1, 4),
                       ("c1", "City"): Fraction(3, 4), ("c2", "City"): Fraction(3, 4),
                       ("f1", "Company"): Fraction(1)}


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def golden(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return frame(spark, GOLDEN_EDGES, EDGE_SCHEMA), frame(spark, GOLDEN_TYPES, TYPE_SCHEMA)
