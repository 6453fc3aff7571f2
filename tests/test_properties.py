"""Laws that hold on random graphs: equivalent routes agree, repeats and keys do not matter."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from graphs import EDGE_SCHEMA, TYPE_SCHEMA, frame
from typevote.operators import keys
from typevote.operators.inference import accept_types, score_resources, type_evidence
from typevote.operators.stats import build_statistics, predicate_frequencies
from typevote.plans.infer import infer_missing_types, infer_per_dataset, score_all


def random_graph(seed: int, resources: int = 60, edges: int = 220):
    rnd = random.Random(seed)
    names = [f"r{i}" for i in range(resources)]
    preds = ["p", "q", "s", "t"]
    kinds = ["A", "B", "C", "D", "E"]
    kind = {n: rnd.choice(kinds) for n in names}
    e = []
    ends = {"p": ("A", "C"), "q": ("B", "D"), "s": ("E", None), "t": (None, None)}
    for _ in range(edges):
        p = rnd.choice(preds)
        sk, ok = ends[p]
        s = rnd.choice([n for n in names if sk is None or kind[n] == sk])
        o = rnd.choice([n for n in names if ok is None or kind[n] == ok])
        e.append((s, p, o))
    t = [(n, kind[n]) for n in names if rnd.random() < 0.85]
    t += [(n, "Thing") for n, _ in t if rnd.random() < 0.5]
    t += rnd.sample(t, 5)
    return e, t


def rows(df):
    return {(r.resource, r.type): r.score for r in df.collect()}


def same_scores(a, b):
    return set(a) == set(b) and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_untyped_scoring_equals_scoring_all_then_filtering(spark, seed):
    e, t = random_graph(seed)
    edges, types = frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA)
    s = build_statistics(edges, types)
    direct = {(r.resource, r.type) for r in infer_missing_types(edges, types).collect()}
    via_all = {(r.resource, r.type) for r in accept_types(score_all(s), only=s.untyped).collect()}
    assert direct == via_all


@pytest.mark.parametrize("seed", [4, 5])
def test_hashed_keys_give_the_same_result(spark, seed):
    e, t = random_graph(seed)
    edges, types = frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA)
    plain = rows(infer_missing_types(edges, types))
    hashed_stats = build_statistics(keys.hash_edges(edges), keys.hash_types(types))
    hashed = score_resources(hashed_stats, targets=hashed_stats.untyped)
    decoded = keys.decode_scores(accept_types(hashed, keep_score=True), keys.resource_dictionary(edges),
                                 keys.type_dictionary(types))
    assert same_scores(plain, rows(decoded))


def test_datasets_are_independent(spark):
    parts = {"en": random_graph(6), "de": random_graph(7)}
    e = [(d, *row) for d, (edges, _) in parts.items() for row in edges]
    t = [(d, *row) for d, (_, types) in parts.items() for row in types]
    edges = spark.createDataFrame(e, "dataset string, " + EDGE_SCHEMA)
    types = spark.createDataFrame(t, "dataset string, " + TYPE_SCHEMA)
    together = infer_per_dataset(edges, types).collect()
    for d, (de, dt) in parts.items():
        alone = score_all(build_statistics(frame(spark, de, EDGE_SCHEMA), frame(spark, dt, TYPE_SCHEMA)))
        mine = {(r.resource, r.type): r.score for r in together if r.dataset == d}
        assert same_scores(mine, rows(alone))


def test_tf_sums_to_edge_count(spark):
    e, _ = random_graph(8)
    tf = predicate_frequencies(frame(spark, e, EDGE_SCHEMA))
    sums = {r.outin: r.total for r in tf.groupBy("outin").agg(F.sum("tf").alias("total")).collect()}
    assert sums == {0: len(e), 1: len(e)}


def test_repeating_every_edge_leaves_scores_unchanged(spark):
    e, t = random_graph(9)
    once = rows(score_all(build_statistics(frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA))))
    twice = rows(score_all(build_statistics(frame(spark, e + e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA))))
    assert same_scores(once, twice)


def test_score_lies_between_its_votes(spark):
    e, t = random_graph(10)
    s = build_statistics(frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA))
    bounds = (type_evidence(s).groupBy("resource", "type")
              .agg(F.min("percentage").alias("lo"), F.max("percentage").alias("hi")))
    joined = score_all(s).join(bounds, ["resource", "type"]).collect()
    assert joined
    assert all(r.lo - 1e-12 <= r.score <= r.hi + 1e-12 for r in joined)


def test_pruning_changes_no_score(spark):
    e, t = random_graph(11)
    s = build_statistics(frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA))
    from typevote.operators.inference import score_types
    unpruned = rows(score_types(type_evidence(s)))
    assert same_scores(unpruned, rows(score_all(s)))


def test_sliced_model_join_gives_the_same_scores(spark):
    e, t = random_graph(12)
    s = build_statistics(frame(spark, e, EDGE_SCHEMA), frame(spark, t, TYPE_SCHEMA))
    whole = rows(score_resources(s))
    sliced = rows(score_resources(s, max_broadcast_rows=4))
    assert same_scores(whole, sliced)
    assert len(type_evidence(s, max_broadcast_rows=4).collect()) == type_evidence(s).count()
