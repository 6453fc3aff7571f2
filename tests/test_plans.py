"""Physical plans: built-in expressions only, bounded broadcasts, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from typevote.operators import inference, stats
from typevote.plans import inference_queries, ingest_queries, report_queries


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    inference_queries.infer_missing_types, inference_queries.score_all_resources, inference_queries.infer_per_dataset,
    inference_queries.evidence_all, ingest_queries.decode_iri_escapes, ingest_queries.rejected_lines_by_reason,
    report_queries.hub_resources, report_queries.predicate_profile, report_queries.case_variant_resources,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, data_root, query):
    text = plan_text(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_votes_broadcast_the_counted_model(spark, data_root):
    text = plan_text(inference_queries.score_all_resources(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text


def test_votes_are_not_shuffled(spark, data_root):
    """A resource has few rows of counts but many votes, so the counts travel."""
    text = plan_text(inference_queries.score_all_resources(spark, os.path.join(data_root, "sf0.001")))
    assert "REPARTITION_BY_NUM" in text
    assert not re.search(r"hashpartitioning\(resource#\d+, type#", text)


def test_line_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(ingest_queries.decode_iri_escapes(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("file" not in line for line in schemas)


def test_only_the_prior_is_a_cross_join(spark, data_root):
    text = plan_text(inference_queries.type_priors(spark, os.path.join(data_root, "sf0.001")))
    headers = [line for line in text.splitlines() if line.startswith("(") and "BroadcastNestedLoopJoin" in line]
    assert len(headers) <= 1
    assert "CartesianProduct" not in text


def test_assertions_are_never_broadcast(spark, data_root):
    """Files of assertions are small for what they hold, so Spark would broadcast very many."""
    text = plan_text(report_queries.missing_types_of_typed(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"SortMergeJoin LeftAnti", text)


def test_tasks_join_bounded_parts_of_a_graph(spark):
    """One resource's rows stay together, and a task's sorted rows don't grow with the graph."""
    tf = spark.range(60_000).selectExpr("cast(id div 4 as string) AS resource", "id % 4 AS predicate")
    dealt = stats.deal_resources(tf, (), 20_000)
    assert dealt.rdd.getNumPartitions() == 3
    assert dealt.selectExpr("resource", "spark_partition_id() AS task").distinct().count() == 15_000


def test_assertions_meet_edge_counts_once(spark):
    """What a type's share of a predicate needs is stored with the counts, so it takes no second join of resources."""
    edges = spark.createDataFrame([("a", "p", "b"), ("c", "p", "b")], "subject string, predicate string, object string")
    types = spark.createDataFrame([("a", "T"), ("a", "U"), ("b", "T")], "resource string, type string")
    distribution = stats.build_statistics(edges, types, stage_model=False).distribution
    assert not re.search(r"resource#\d+ = resource#\d+", distribution._jdf.queryExecution().optimizedPlan().toString())
    assert {tuple(r) for r in distribution.collect()} == {("T", "p", 0, 0.5), ("U", "p", 0, 0.5), ("T", "p", 1, 1.0)}


def test_a_task_counts_few_votes(spark):
    """Each row votes for up to all types, and their sums fill the memory of the task."""
    tf = spark.range(60_000).selectExpr("cast(id div 4 as string) AS resource", "id % 4 AS predicate")
    assert inference.gather_resources(tf).rdd.getNumPartitions() == 6
