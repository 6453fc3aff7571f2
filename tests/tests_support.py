"""A two-dataset graph made up for the job tests."""

from __future__ import annotations

from test_properties import random_graph


def per_dataset_graph(spark):
    parts = {"en": random_graph(21), "de": random_graph(22)}
    e = [(d, *row) for d, (edges, _) in parts.items() for row in edges]
    t = [(d, *row) for d, (_, types) in parts.items() for row in types]
    edges = spark.createDataFrame(e, "dataset string, subject string, predicate string, object string")
    types = spark.createDataFrame(t, "dataset string, resource string, type string")
    return edges, types
