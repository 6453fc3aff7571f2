"""Results from links alone, on small graphs made up for the tests, against plain versions of their definitions."""

from __future__ import annotations

import random
from itertools import chain, combinations

import numpy as np
import pytest

from graphs import EDGE_SCHEMA, TYPE_SCHEMA, frame
from typevote.operators import itemsets
from typevote.plans.calibration import calibrated_scores


def isotonic(levels):
    """The best curve that never falls, from its min-max formula over (pairs, right pairs)."""
    def mean(a, b):
        return sum(r for _, r in levels[a:b + 1]) / sum(n for n, _ in levels[a:b + 1])

    return [max(min(mean(a, b) for b in range(i, len(levels))) for a in range(i + 1)) for i in range(len(levels))]


@pytest.mark.parametrize("seed", range(3))
def test_calibrated_scores(spark, seed):
    pick = random.Random(seed)
    scores = [(f"r{i}", f"t{j}", pick.randint(1, 40) / 41 + pick.choice([0, 1e-12])) for i in range(80) for j in range(3)]
    right = {(r, t) for r, t, s in scores if r < "r5" and pick.random() < s}
    labels = [*right, *((f"r{i}", "else") for i in range(50)), ("nobody", "t1")] * 2
    known = {r for r, _ in labels}
    levels = {}
    for r, t, s in scores:
        if r in known:
            n, k = levels.get(round(s, 9), (0, 0))
            levels[round(s, 9)] = (n + 1, k + ((r, t) in right))
    curve = dict(zip(sorted(levels), isotonic([levels[x] for x in sorted(levels)])))
    found = calibrated_scores(frame(spark, scores, "resource string, type string, score double").repartition(5),
                              frame(spark, labels, "resource string, type string")).collect()
    assert len(found) == len(scores)
    for row in found:
        below = max([x for x in curve if x <= round(row.score, 9)], default=min(curve))
        assert row.probability == pytest.approx(curve[below])
    assert sum(r.probability for r in found if r.resource in known) == pytest.approx(len(right))


def test_calibration_without_labels(spark):
    scores, none = frame(spark, [("a", "t", 0.5)], "resource string, type string, score double"), "resource string, type string"
    assert calibrated_scores(scores, frame(spark, [], none)).first().probability is None
    assert calibrated_scores(scores.limit(0), frame(spark, [("a", "t")], none)).count() == 0


def subsets(items):
    return chain.from_iterable(combinations(sorted(items), n) for n in range(len(items) + 1))


def minimal(sets):
    return {s for s in sets if not any(set(less) < set(s) for less in sets)}


def small_graph(seed, resources=40, edges=160, predicates=5):
    pick = random.Random(seed)
    return [(f"r{pick.randrange(resources)}", f"p{pick.randrange(predicates)}", f"r{int(pick.random() ** 3 * resources)}") for _ in range(edges)]


@pytest.mark.parametrize("seed, least", [(1, 1), (2, 20), (3, 30)])
def test_type_rules(spark, monkeypatch, seed, least):
    monkeypatch.setattr(itemsets, "LEAST_SHARE", least)
    edges = small_graph(seed, predicates=4)
    has = {r: {f"0 {p}" for s, p, _ in edges if s == r} | {f"1 {p}" for _, p, o in edges if o == r} for r in {x for s, _, o in edges for x in (s, o)}}
    types = [(r, t) for r, own in has.items() for t, need in [("A", {"0 p1"}), ("B", {"0 p2", "1 p3"}), ("C", set()), ("D", {"1 p0"})]
             if need <= own and r != "r7"] * 2
    types += [("r3", "A"), ("nobody", "B")]
    counted = {r: {t for x, t in types if x == r} for r in has if any(x == r for x, _ in types)}
    expected = {}
    for kind in "ABCD":
        implying = {}
        for features in subsets({f for r in counted for f in has[r]}):
            held = [r for r in counted if set(features) <= has[r]]
            matching = sum(kind in counted[r] for r in held)
            if held and 100 * len(held) >= least * len(counted) and 10 * matching >= 9 * len(held):
                implying[features] = (len(held), matching)
        expected |= {(features, kind): implying[features] for features in minimal(implying) if features}
    found = itemsets.type_rules(frame(spark, edges, EDGE_SCHEMA), frame(spark, types, TYPE_SCHEMA)).collect()
    assert {(tuple(r.features), r.type): (r.resources, r.matching) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("seed, unique", [(1, 99), (2, 80), (3, 60)])
def test_identifying_sets(spark, seed, unique):
    edges = small_graph(seed, resources=30)
    values = {}
    for s, p, o in edges:
        values.setdefault(s, {}).setdefault(p, set()).add(o)
    identifying = {}
    for chosen in subsets({p for _, p, _ in edges}):
        covered = [tuple(frozenset(own[p]) for p in chosen) for own in values.values() if set(chosen) <= set(own)]
        single = sum(covered.count(v) == 1 for v in covered)
        if chosen and covered and 100 * single >= unique * len(covered):
            identifying[chosen] = (len(covered), single)
    found = itemsets.identifying_sets(frame(spark, edges * 2, EDGE_SCHEMA), unique).collect()
    assert {tuple(r.predicates): tuple(r)[1:] for r in found} == {s: identifying[s] for s in minimal(identifying)}


def test_rules_without_rows(spark):
    none = frame(spark, [], EDGE_SCHEMA)
    assert itemsets.type_rules(none, frame(spark, [("a", "T")], TYPE_SCHEMA)).count() == itemsets.identifying_sets(none).count() == 0
