"""Multi-step jobs: stored statistics, rescoring, upserts, incremental counts, propagation, folds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from graphs import EDGE_SCHEMA, TYPE_SCHEMA, frame, golden
from tests_support import per_dataset_graph
from typevote.operators.stats import build_statistics
from typevote.plans import incremental, jobs
from typevote.plans.evaluation import fold_evaluation, fold_of
from typevote.plans.infer import infer_missing_types, infer_per_dataset, score_all
from typevote.sources.store import load_statistics, save_statistics


def test_statistics_reload_and_replace(spark, workdir):
    edges, types = golden(spark)
    s = build_statistics(edges, types)
    path = os.path.join(workdir, "stats")
    save_statistics(s, path)
    save_statistics(s, path)
    loaded = load_statistics(spark, path)
    assert loaded.tf.count() == 13
    before = {(r.resource, r.type): r.score for r in score_all(s).collect()}
    after = {(r.resource, r.type): r.score for r in score_all(loaded).collect()}
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k], after[k]) for k in before)


def test_rescore_flags_untyped(spark, workdir):
    edges, types = per_dataset_graph(spark)
    jobs.store_statistics(edges, types, os.path.join(workdir, "stats"))
    scores = jobs.rescore_from_statistics(spark, os.path.join(workdir, "stats"), os.path.join(workdir, "out"))
    accepted = {(r.dataset, r.resource, r.type) for r in scores.where(F.col("untyped") & (F.round("score", 9) >= 0.7))
                .collect()}
    expected = {(r.dataset, r.resource, r.type) for r in infer_per_dataset(edges, types).where("accepted").collect()}
    assert accepted == expected
    triples = spark.read.text(os.path.join(workdir, "out", "triples"))
    assert triples.count() == len(expected)


def test_jobs_without_types_give_no_rows(spark, workdir):
    edges, types = per_dataset_graph(spark)
    jobs.store_statistics(edges, types.limit(0), os.path.join(workdir, "stats"))
    assert jobs.rescore_from_statistics(spark, os.path.join(workdir, "stats"), os.path.join(workdir, "out")).count() == 0
    stats = load_statistics(spark, os.path.join(workdir, "stats"), ("dataset",))
    assert jobs.export_accepted(stats, os.path.join(workdir, "export")).count() == 0


def test_every_dataset_gets_a_folder(spark, workdir):
    edges, types = per_dataset_graph(spark)
    only_types = spark.createDataFrame([("xx", "r", "t")], types.schema)
    jobs.infer_all_datasets(edges, types.unionByName(only_types), os.path.join(workdir, "all"))
    assert {"dataset=en", "dataset=de", "dataset=xx"} <= set(os.listdir(os.path.join(workdir, "all")))


def test_upsert_replaces_covered_datasets_only(spark, workdir):
    edges, types = per_dataset_graph(spark)
    table = os.path.join(workdir, "table")
    jobs.upsert_accepted_types(edges, types, table, run=1)
    first = {(r.dataset, r.resource, r.type) for r in jobs.read_accepted_table(spark, table).collect()}
    assert {d for d, _, _ in first} == {"en", "de"}
    # Rerun 'de' with all of its types removed: its rows must all go, 'en' must stay.
    jobs.upsert_accepted_types(edges.where("dataset = 'de'"), types.where("dataset = 'xx'"), table, run=2)
    second = {(r.dataset, r.resource, r.type) for r in jobs.read_accepted_table(spark, table).collect()}
    assert second == {row for row in first if row[0] == "en"}


def test_deliveries_equal_one_pass(spark, workdir):
    edges, types = per_dataset_graph(spark)
    counts, table = os.path.join(workdir, "counts"), os.path.join(workdir, "table")
    part = F.pmod(F.xxhash64("resource"), F.lit(3))
    edge_part = F.pmod(F.xxhash64("subject"), F.lit(3))
    for number in range(3):
        # The last delivery is stored twice, as after a failure.
        for _ in range(1 + number // 2):
            jobs.infer_delivery(edges.where(edge_part == number), types.where(part == number), counts, table, number)
    full = build_statistics(edges, types, ("dataset",))
    weights = {(r.dataset, r.predicate, r.outin): r.weight for r in full.weights.collect()}
    got = {(r.dataset, r.predicate, r.outin): r.weight
           for r in incremental.stored_statistics(spark, counts, stage=False).weights.collect()}
    assert got.keys() == weights.keys()
    assert all(math.isclose(got[k], weights[k], abs_tol=1e-12) for k in weights)
    accepted = {(r.dataset, r.resource, r.type) for r in infer_per_dataset(edges, types).where("accepted").collect()}
    assert accepted and accepted == {(r.dataset, r.resource, r.type) for r in jobs.read_accepted_table(spark, table).collect()}


def test_a_delivery_withdraws_types(spark, workdir):
    edges, types = per_dataset_graph(spark)
    counts, table = os.path.join(workdir, "counts"), os.path.join(workdir, "table")
    jobs.infer_delivery(edges, types, counts, table, 1)
    before = {(r.dataset, r.resource) for r in jobs.read_accepted_table(spark, table).collect()}
    now_typed = min(r for r in before if r[0] == "en")
    # Made up: the resource gets its first assertion.
    jobs.infer_delivery(edges.limit(0), spark.createDataFrame([(*now_typed, "T")], types.schema), counts, table, 2)
    after = {(r.dataset, r.resource) for r in jobs.read_accepted_table(spark, table).collect()}
    assert now_typed not in after and {r for r in before if r[0] == "de"} == {r for r in after if r[0] == "de"}


def test_complete_types_tell_their_origin(spark, workdir):
    edges, types = per_dataset_graph(spark)
    rows = jobs.publish_complete_types(edges, types.unionByName(types), os.path.join(workdir, "out")).collect()
    asserted = {tuple(r) for r in types.where("type is not null").collect()}
    assert {(r.dataset, r.resource, r.type) for r in rows if r.origin == "asserted"} == asserted
    assert {r.score is None for r in rows if r.origin == "asserted"} == {True}
    assert len(rows) == len({tuple(r)[:3] for r in rows}) > len(asserted)
    assert sorted(r.value for r in spark.read.text(os.path.join(workdir, "out", "triples")).collect()) == sorted(
        r.line for r in rows)


def test_propagation_first_round_is_plain_inference(spark):
    edges, types = golden(spark)
    rounds = jobs.iterative_type_propagation(edges, types).collect()
    first = {(r.resource, r.type) for r in rounds if r.round == 1}
    assert first == {(r.resource, r.type) for r in infer_missing_types(edges, types).collect()}
    assert len({r.resource for r in rounds}) == len({(r.resource, r.round) for r in rounds})


def test_fold_evaluation_matches_separate_runs(spark):
    edges, types = per_dataset_graph(spark)
    edges, types = edges.drop("dataset"), types.drop("dataset")
    got = {r.fold: (r.hidden, r.predicted, r.correct) for r in fold_evaluation(edges, types).collect()}
    typed = types.withColumn("_f", fold_of(F.col("resource")))
    for f in range(5):
        hidden = {(r.resource, r.type) for r in typed.where(F.col("_f") == f).collect()}
        kept = typed.where(F.col("_f") != f).drop("_f")
        hidden_res = {r for r, _ in hidden}
        acc = {(r.resource, r.type) for r in infer_missing_types(edges, kept).collect() if r.resource in hidden_res}
        assert got[f] == (len(hidden), len(acc), len(acc & hidden))


def test_empty_graph_jobs(spark):
    e = frame(spark, [], EDGE_SCHEMA)
    t = frame(spark, [], TYPE_SCHEMA)
    assert jobs.iterative_type_propagation(e, t).count() == 0


def test_jobs_remove_their_staging_folders(spark, workdir):
    from typevote.session import checkpoint_dir
    from typevote.sources import fs

    edges, types = per_dataset_graph(spark)
    base = checkpoint_dir(spark)
    before = set(fs.list_names(spark, base))
    jobs.upsert_accepted_types(edges, types, os.path.join(workdir, "table"), run=1)
    assert set(fs.list_names(spark, base)) == before
    assert jobs.read_accepted_table(spark, os.path.join(workdir, "table")).count() > 0


def test_two_stored_runs_are_compared(spark, workdir):
    schema = "dataset string, resource string, type string, score double"
    first = [("en", "a", "T", 0.8), ("en", "b", "T", 0.9), ("en", "c", "T", 0.7), ("de", "a", "T", 0.7)]
    second = [("en", "a", "T", 0.8), ("en", "b", "T", 0.7), ("en", "d", "T", 0.7), ("fr", "a", "T", 0.7)]
    table = os.path.join(workdir, "runs")
    for run, rows in enumerate((first, second), 1):
        jobs.store_accepted_run(spark.createDataFrame(rows, schema), table, run)
    found = {r[0]: tuple(r)[1:] for r in jobs.compare_accepted_runs(spark, table, 1, 2).collect()}
    assert found["en"][:4] == (1, 1, 1, 1) and math.isclose(found["en"][4], 0.1)
    assert found["de"] == (0, 1, 0, 0, None) and found["fr"] == (1, 0, 0, 0, None)
    swapped = {r[0]: tuple(r)[1:] for r in jobs.compare_accepted_runs(spark, table, 2, 1).collect()}
    assert swapped == {d: (lost, gained, *rest) for d, (gained, lost, *rest) in found.items()}


def test_accepted_types_vote_in_the_next_round(spark):
    # Made up: three of four objects of "p" are known to be a T, so the fourth, b, becomes
    # one. Then two of three objects of "q" are, and the third, c, follows.
    edges = [("s", "p", "a"), ("s", "p", "a2"), ("s", "p", "a3"), ("s", "p", "b"), ("s2", "q", "b"), ("s2", "q", "a"), ("s2", "q", "c")]
    edges = frame(spark, edges, EDGE_SCHEMA)
    types = frame(spark, [("a", "T"), ("a2", "T"), ("a3", "T")], TYPE_SCHEMA)
    rounds = {r.resource: r.round for r in jobs.iterative_type_propagation(edges, types, threshold=0.6).collect()}
    known, expected = types, {}
    for number in range(1, 11):
        found = infer_missing_types(edges, known, threshold=0.6).select("resource", "type").collect()
        if not found:
            break
        expected |= {r.resource: number for r in found}
        known = known.unionByName(spark.createDataFrame(found, TYPE_SCHEMA))
    assert rounds == expected == {"b": 1, "c": 2}
