"""The nine-edge graph with exact fractions for every statistic, and the edge cases."""

from __future__ import annotations

import math

from graphs import (EDGE_SCHEMA, GOLDEN_PRIORS, GOLDEN_TYPED_SCORES, GOLDEN_UNTYPED_SCORES, GOLDEN_WEIGHTS,
                    TYPE_SCHEMA, frame, golden)
from typevote.operators.inference import accept_types, score_resources
from typevote.operators.stats import build_statistics, predicate_frequencies
from typevote.plans.infer import infer_missing_types, score_all


def close(a, b):
    return math.isclose(a, float(b), rel_tol=1e-12, abs_tol=1e-12)


def test_statistics(spark):
    edges, types = golden(spark)
    s = build_statistics(edges, types)
    assert s.resources.count() == 10
    assert s.tf.count() == 13
    priors = {r.type: r.probability for r in s.priors.collect()}
    assert set(priors) == set(GOLDEN_PRIORS)
    assert all(close(priors[t], p) for t, p in GOLDEN_PRIORS.items())
    weights = {(r.predicate, r.outin): r.weight for r in s.weights.collect()}
    assert set(weights) == set(GOLDEN_WEIGHTS)
    assert all(close(weights[k], w) for k, w in GOLDEN_WEIGHTS.items())
    assert sorted(r.resource for r in s.untyped.collect()) == ["u1", "u2", "u3", "u4"]


def test_untyped_scores_use_per_pair_denominator(spark):
    edges, types = golden(spark)
    s = build_statistics(edges, types)
    got = {(r.resource, r.type): r.score for r in score_resources(s, targets=s.untyped).collect()}
    assert set(got) == set(GOLDEN_UNTYPED_SCORES)
    assert all(close(got[k], v) for k, v in GOLDEN_UNTYPED_SCORES.items())


def test_accepted_and_all_scores(spark):
    edges, types = golden(spark)
    accepted = {(r.resource, r.type) for r in infer_missing_types(edges, types).collect()}
    assert accepted == {("u1", "Person"), ("u2", "City")}
    s = build_statistics(edges, types)
    everything = {(r.resource, r.type): r.score for r in score_all(s).collect()}
    expected = {**GOLDEN_UNTYPED_SCORES, **GOLDEN_TYPED_SCORES}
    assert set(everything) == set(expected)
    assert all(close(everything[k], v) for k, v in expected.items())


def test_zero_weight_gives_no_score_and_no_error(spark):
    edges = frame(spark, [("a", "p", "b"), ("u", "p", "c")], EDGE_SCHEMA)
    types = frame(spark, [("a", "T"), ("z9", "T")], TYPE_SCHEMA)
    s = build_statistics(edges, types)
    assert [r.weight for r in s.weights.collect()] == [0.0]
    assert score_all(s).count() == 0


def _distinct_ends(n, prefix):
    return [(f"{prefix}{i}", "p", f"o{i}") for i in range(n)]


def test_tie_at_threshold_passes(spark):
    edges = frame(spark, _distinct_ends(10, "s"), EDGE_SCHEMA)
    types = frame(spark, [(f"s{i}", "T") for i in range(7)], TYPE_SCHEMA)
    got = {r.resource for r in infer_missing_types(edges, types).collect()}
    assert got == {"s7", "s8", "s9"}


def test_tie_at_floor_is_a_candidate(spark):
    edges = frame(spark, _distinct_ends(20, "s"), EDGE_SCHEMA)
    types = frame(spark, [("s0", "T")], TYPE_SCHEMA)
    s = build_statistics(edges, types)
    scored = score_resources(s, targets=s.untyped).collect()
    assert len([r for r in scored if r.resource.startswith("s")]) == 19
    assert all(close(r.score, 0.05) for r in scored)
    assert accept_types(score_resources(s, targets=s.untyped)).count() == 0


def test_prior_above_one(spark):
    edges = frame(spark, [("a", "p", "b")], EDGE_SCHEMA)
    types = frame(spark, [("a", "T"), ("y", "T"), ("z", "T")], TYPE_SCHEMA)
    s = build_statistics(edges, types)
    assert [r.probability for r in s.priors.collect()] == [1.5]


def test_self_loop_counts_twice(spark):
    edges = frame(spark, [("a", "p", "a")], EDGE_SCHEMA)
    tf = predicate_frequencies(edges)
    assert sorted((r.resource, r.outin, r.tf) for r in tf.collect()) == [("a", 0, 1), ("a", 1, 1)]
    s = build_statistics(edges, frame(spark, [], TYPE_SCHEMA))
    assert s.resources.count() == 1


def test_case_is_significant(spark):
    edges = frame(spark, [("Paris", "p", "x"), ("PARIS", "p", "x")], EDGE_SCHEMA)
    types = frame(spark, [("Paris", "City")], TYPE_SCHEMA)
    s = build_statistics(edges, types)
    assert sorted(r.resource for r in s.untyped.collect()) == ["PARIS", "x"]


def test_empty_inputs_give_empty_results(spark):
    empty_edges = frame(spark, [], EDGE_SCHEMA)
    empty_types = frame(spark, [], TYPE_SCHEMA)
    edges, types = golden(spark)
    for e, t in ((empty_edges, types), (edges, empty_types), (empty_edges, empty_types)):
        out = infer_missing_types(e, t)
        assert out.columns == ["resource", "type", "score"]
        assert out.count() == 0


def test_priors_are_null_without_edges(spark):
    s = build_statistics(frame(spark, [], EDGE_SCHEMA), frame(spark, [("a", "T")], TYPE_SCHEMA))
    assert [r.probability for r in s.priors.collect()] == [None]


def test_nulls_are_ignored(spark):
    edges, types = golden(spark)
    noisy_edges = edges.unionByName(frame(spark, [("u1", "bornIn", None)], EDGE_SCHEMA))
    noisy_types = types.unionByName(frame(spark, [("u1", None)], TYPE_SCHEMA))
    got = {(r.resource, r.type) for r in infer_missing_types(noisy_edges, noisy_types).collect()}
    assert got == {("u1", "Person"), ("u2", "City")}
