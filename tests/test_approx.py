"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math
import os

from compare import duckdb_rows
from typevote.operators.approx import approx_heavy_objects
from typevote.plans import report_queries
from typevote.plans.graph_sql import graph_cte


def test_resource_counts_within_three_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.dataset: r for r in report_queries.approx_resource_counts(spark, folder).collect()}
    _, exact = duckdb_rows(folder, graph_cte(per_dataset=True) + """
        SELECT d.dataset, (SELECT count(*) FROM E WHERE E.dataset = d.dataset),
               (SELECT count(*) FROM V WHERE V.dataset = d.dataset),
               (SELECT count(*) FROM U WHERE U.dataset = d.dataset)
        FROM (SELECT DISTINCT dataset FROM E) d""")
    assert set(got) == {row[0] for row in exact}
    for dataset, edges, resources, untyped in exact:
        assert got[dataset].edges == edges
        assert abs(got[dataset].resources_est - resources) <= 0.03 * resources
        assert abs(got[dataset].untyped_est - untyped) <= 0.03 * untyped


def test_heavy_objects(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.dataset, r.object): r.share_est for r in report_queries.approx_heavy_objects(spark, folder).collect()}
    _, exact = duckdb_rows(folder, graph_cte(per_dataset=True) + """
        SELECT dataset, object, count(*) / any_value(n) AS share
        FROM E JOIN (SELECT dataset, count(*) AS n FROM E GROUP BY dataset) USING (dataset)
        GROUP BY dataset, object""")
    share = {(d, o): s for d, o, s in exact}
    assert all(key in got for key, s in share.items() if s >= 0.01)
    assert all(share[key] >= 0.005 for key in got)
    assert all(abs(got[key] - share[key]) <= 0.02 * share[key] for key in got)


def test_score_quantiles_by_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r.type: r for r in report_queries.approx_score_quantiles(spark, folder).collect()}
    _, scores = duckdb_rows(folder, graph_cte() + "SELECT type, score FROM SCORES_ALL")
    by_type: dict[str, list[float]] = {}
    for t, s in scores:
        by_type.setdefault(t, []).append(s)
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].pairs == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, rel_tol=1e-12)]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_every_object_at_one_percent_is_reported(spark):
    # 120,000 edges made up for the test: ten objects with exactly 1% each, the others once.
    n = 120_000
    rows = spark.range(n).selectExpr("'en' AS dataset", "'s' AS subject", "'p' AS predicate",
                                     f"IF(id < {n // 10}, concat('hub', id % 10), concat('o', id)) AS object")
    got = {r.object: r.share_est for r in approx_heavy_objects(rows, 0.01).collect()}
    assert got == {f"hub{i}": 0.01 for i in range(10)}
