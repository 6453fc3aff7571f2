"""Which rules of a URL list decide which pages, on rows made up for the tests."""

from __future__ import annotations

from typevote.operators.url_lists import url_rule_hits

PAGES = [("http://a.example.org/en/1",), ("http://a.example.org/en/1",), ("https://b.example.net/casino",),
         ("example.org",), (None,), ("http://other.example.com/",)]
RULES = [(1, "domain", "example.org"), (2, "prefix", "A.example.org/en "), (3, "word", "casino"), (4, "word", "no"),
         (5, "prefix", "other.example.com/"), (6, "domain", "")]


def rule_hits(spark):
    return url_rule_hits(spark.createDataFrame(PAGES, "url string"),
                         spark.createDataFrame(RULES, "rule_id long, kind string, pattern string"))


def test_lowest_fitting_rule_decides(spark):
    assert sorted(map(tuple, rule_hits(spark).collect())) == [(1, 3, 2), (2, 0, 0), (3, 1, 1), (4, 0, 0), (5, 1, 1), (6, 0, 0)]


def test_neither_rules_nor_parts_of_addresses_are_broadcast(spark):
    plan = rule_hits(spark)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [kind" in plan and "BroadcastHashJoin [kind" not in plan
