"""Batch jobs that read files and write tables: conversion, inference, rescoring, export.

Every job takes its input paths and output folder as arguments. Outputs are
written with Spark writers in one pass; per-dataset outputs use one partitioned
write, so fifteen datasets cost one job, not fifteen.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.operators import extract
from typevote.operators.graph import cols, graph_edges, graph_types
from typevote.operators.inference import MIN_SCORE, THRESHOLD, accept_types, score_resources
from typevote.operators.stats import Statistics, build_statistics, predicate_frequencies
from typevote.operators.anomalies import score_drift
from typevote.plans.incremental import add_delivery, stored_statistics, touched_datasets
from typevote.plans.infer import infer_from_statistics, score_all
from typevote.sources import sinks
from typevote.sources.store import (load_statistics, read_latest, read_run, save_statistics, stage_table, staging_scope,
                                    write_run)
from typevote.sources.text import read_edges_csv, read_lines, read_ntriples, read_types_csv

DS = ("dataset",)
TERMS = ("subject", "predicate", "object")


def dump_edges(spark: SparkSession, paths: str | Sequence[str], decode: bool = True,
               datasets: DataFrame | None = None) -> DataFrame:
    """(dataset, subject, predicate, object) from property dumps in one folder per dataset.

    ``decode`` turns ``\\uXXXX`` escapes into characters; ``datasets`` (with
    ``resource_namespace``) keeps only objects in the edge's own namespace.
    """
    edges = extract.extract_edges(read_ntriples(spark, paths, dataset_from_folder=True), keep=DS)
    if datasets is not None:
        edges = extract.filter_object_namespace(edges, datasets)
    return extract.decode_terms(edges, TERMS) if decode else edges


def dump_types(spark: SparkSession, paths: str | Sequence[str], decode: bool = True) -> DataFrame:
    """(dataset, resource, type) from rdf:type lines of type dumps in one folder per dataset."""
    types = extract.extract_types(read_ntriples(spark, paths, dataset_from_folder=True), keep=DS)
    return extract.decode_terms(types, ("resource", "type")) if decode else types


def convert_property_dump(spark: SparkSession, paths: str | Sequence[str], out: str, decode: bool = True,
                          datasets: DataFrame | None = None) -> DataFrame:
    """Property dumps to quoted edge CSV, one folder per dataset; returns the CSV read back."""
    sinks.write_quoted_csv(dump_edges(spark, paths, decode, datasets), out, TERMS)
    return read_edges_csv(spark, out, dataset_from_folder=True)


def convert_type_dump(spark: SparkSession, paths: str | Sequence[str], out: str, decode: bool = True) -> DataFrame:
    """Type dumps to quoted type CSV, one folder per dataset; returns the CSV read back."""
    sinks.write_quoted_csv(dump_types(spark, paths, decode), out, ("resource", "type"))
    return read_types_csv(spark, out, dataset_from_folder=True)


def export_accepted(stats: Statistics, out: str, min_score: float = MIN_SCORE, threshold: float = THRESHOLD,
                    datasets: Sequence[str] = ()) -> DataFrame:
    """Store readable scores of untyped resources, the accepted pairs and their triples.

    Writes ``<out>/scores`` and ``<out>/accepted`` (partitioned like the
    statistics) and ``<out>/triples`` (one folder per dataset); returns the
    accepted pairs with scores, read back.
    """
    by = list(stats.by)
    spark = stats.tf.sparkSession
    scores = score_resources(stats, targets=stats.untyped, min_score=min_score)
    scores.write.mode("overwrite").partitionBy(*by).parquet(f"{out}/scores")
    accepted = accept_types(spark.read.schema(scores.schema).parquet(f"{out}/scores"), threshold, by=stats.by, keep_score=True)
    accepted.write.mode("overwrite").partitionBy(*by).parquet(f"{out}/accepted")
    stored = spark.read.schema(accepted.schema).parquet(f"{out}/accepted")
    sinks.write_type_triples(stored, f"{out}/triples", partition_by=tuple(by), datasets=datasets)
    return stored.select(*cols(by, "resource", "type", "score"))


def infer_untyped_job(spark: SparkSession, property_csv: str | Sequence[str], type_csv: str | Sequence[str],
                      out: str, min_score: float = MIN_SCORE, threshold: float = THRESHOLD) -> DataFrame:
    """CSV files in (one folder per dataset), statistics and accepted types out, per dataset."""
    edges = graph_edges(read_edges_csv(spark, property_csv, dataset_from_folder=True), DS)
    types = graph_types(read_types_csv(spark, type_csv, dataset_from_folder=True), DS)
    with staging_scope(spark):
        save_statistics(build_statistics(edges, types, DS), f"{out}/statistics")
    return export_accepted(load_statistics(spark, f"{out}/statistics", DS), out, min_score, threshold)


def store_statistics(edges: DataFrame, types: DataFrame, path: str, by: Sequence[str] = DS) -> None:
    """First run of a two-step job: compute and store the statistics."""
    by = tuple(by)
    with staging_scope(edges.sparkSession):
        save_statistics(build_statistics(graph_edges(edges, by), graph_types(types, by), by), path)


def rescore_from_statistics(spark: SparkSession, stats_path: str, out: str, min_score: float = MIN_SCORE,
                            threshold: float = THRESHOLD, by: Sequence[str] = DS) -> DataFrame:
    """Second run: score every resource from stored statistics alone.

    Stores readable scores of all resources with an ``untyped`` flag in
    ``<out>/scores`` and writes the untyped resources' accepted pairs as triples
    per dataset in ``<out>/triples``. Returns the stored scores.
    """
    by = tuple(by)
    stats = load_statistics(spark, stats_path, by)
    scored = score_all(stats, min_score, flagged=True)
    scored.write.mode("overwrite").partitionBy(*by).parquet(f"{out}/scores")
    stored = spark.read.schema(scored.schema).parquet(f"{out}/scores")
    accepted = accept_types(stored.where(F.col("untyped")), threshold, by=by)
    sinks.write_type_triples(accepted, f"{out}/triples", partition_by=by)
    return stored.select(*cols(by, "resource", "type", "score", "untyped"))


def infer_all_datasets(edges: DataFrame, types: DataFrame, out: str, min_score: float = MIN_SCORE,
                       threshold: float = THRESHOLD) -> DataFrame:
    """Infer and export triples for every dataset in one job, one folder per dataset.

    A dataset of which no pair is accepted still gets an (empty) folder.
    """
    spark = edges.sparkSession
    with staging_scope(spark):
        stats = build_statistics(graph_edges(edges, DS), graph_types(types, DS), DS)
        accepted = stage_table(infer_from_statistics(stats, min_score, threshold), "accepted")
        # The dataset list is bounded by the number of datasets (one row each).
        named = edges.select("dataset").union(types.select("dataset")).where("dataset is not null").distinct()
        present = [r[0] for r in named.collect()]
        sinks.write_type_triples(accepted, out, partition_by=DS, datasets=present)
    return read_lines(spark, out, dataset_from_folder=True).select("dataset", "line")


def dump_to_type_triples(spark: SparkSession, property_paths: str | Sequence[str], type_paths: str | Sequence[str],
                         out: str, min_score: float = MIN_SCORE, threshold: float = THRESHOLD) -> DataFrame:
    """Dumps in, rdf:type triples for untyped resources out, per dataset.

    Writes ``<out>/triples`` (one folder per dataset) and ``<out>/accepted``
    (the pairs with scores); returns the accepted pairs with their lines.
    """
    with staging_scope(spark):
        stats = build_statistics(graph_edges(dump_edges(spark, property_paths), DS),
                                 graph_types(dump_types(spark, type_paths), DS), DS)
        accepted = infer_from_statistics(stats, min_score, threshold)
        accepted.write.mode("overwrite").partitionBy(*DS).parquet(f"{out}/accepted")
    stored = spark.read.schema(accepted.schema).parquet(f"{out}/accepted")
    sinks.write_type_triples(stored, f"{out}/triples", partition_by=DS)
    return sinks.type_triple_lines(stored, keep=("dataset", "resource", "type", "score"))


def upsert_accepted_types(edges: DataFrame, types: DataFrame, table: str, run: int | None = None,
                          min_score: float = MIN_SCORE, threshold: float = THRESHOLD) -> None:
    """Replace, in a stored table, the accepted rows of every dataset the input covers."""
    with staging_scope(edges.sparkSession):
        stats = build_statistics(graph_edges(edges, DS), graph_types(types, DS), DS)
        accepted = stage_table(infer_from_statistics(stats, min_score, threshold), "accepted")
        # The covered datasets are one row each; the list is bounded by the dataset count.
        covered = sorted({r[0] for r in edges.select("dataset").union(types.select("dataset")).distinct().collect()})
        write_run(accepted, table, run if run is not None else time.time_ns(), covered)


def infer_delivery(edges: DataFrame, types: DataFrame, counts: str, table: str, delivery: int,
                   min_score: float = MIN_SCORE, threshold: float = THRESHOLD) -> None:
    """Take in new edges and assertions and bring the stored accepted types up to date.

    ``counts`` is the folder of the stored counts. Earlier rows are not read again. Every
    dataset that the delivery touches has its rows in ``table`` replaced, so pairs
    that no longer hold go, and so do those of resources that are typed by now.
    """
    spark = edges.sparkSession
    add_delivery(edges, types, counts, delivery, DS)
    touched = touched_datasets(spark, counts, delivery)
    if touched:
        with staging_scope(spark):
            stats = stored_statistics(spark, counts, DS, touched)
            write_run(infer_from_statistics(stats, min_score, threshold), table, delivery, touched)


def publish_complete_types(edges: DataFrame, types: DataFrame, out: str, min_score: float = MIN_SCORE,
                           threshold: float = THRESHOLD) -> DataFrame:
    """All types of each dataset: the asserted ones, and the accepted ones of untyped resources.

    Writes ``<out>/types`` (``origin`` is ``asserted`` or ``inferred``; only inferred pairs
    have a score) and ``<out>/triples``, one folder per dataset each. Returns the
    pairs with their triples, read back.
    """
    spark = edges.sparkSession
    with staging_scope(spark):
        types = graph_types(types, DS)
        accepted = infer_from_statistics(build_statistics(graph_edges(edges, DS), types, DS), min_score, threshold)
        asserted = types.distinct().withColumns({"origin": F.lit("asserted"), "score": F.lit(None).cast("double")})
        complete = sinks.type_triple_lines(asserted.unionByName(accepted.withColumn("origin", F.lit("inferred"))),
                                           keep=("dataset", "resource", "type", "origin", "score"))
        complete.write.mode("overwrite").partitionBy(*DS).parquet(f"{out}/types")
    stored = spark.read.schema(complete.schema).parquet(f"{out}/types").select(*complete.columns)
    sinks.write_lines(stored, f"{out}/triples", DS)
    return stored


def store_accepted_run(accepted: DataFrame, table: str, run: int) -> None:
    """Keep a run's accepted ``dataset, resource, type, score`` beside those of earlier runs."""
    # One row for each dataset comes to the driver.
    covered = sorted(r[0] for r in accepted.select("dataset").distinct().collect())
    write_run(accepted.select("dataset", "resource", "type", "score"), table, run, covered)


def compare_accepted_runs(spark: SparkSession, table: str, earlier: int, later: int) -> DataFrame:
    """How two stored runs differ by dataset; nothing is inferred again."""
    schema = "resource string, type string, score double, dataset string"
    return score_drift(*[read_run(spark, table, run, schema) for run in (earlier, later)])


def read_accepted_table(spark: SparkSession, table: str) -> DataFrame:
    schema = "resource string, type string, score double, run bigint, dataset string"
    return read_latest(spark, table, schema=schema).select("dataset", "resource", "type", "score")


def iterative_type_propagation(edges: DataFrame, types: DataFrame, max_rounds: int = 10,
                               min_score: float = MIN_SCORE, threshold: float = THRESHOLD) -> DataFrame:
    """Feed accepted types back as assertions until a round accepts nothing.

    Each round's statistics and accepted pairs are staged as written tables, so
    the lineage never grows with the number of rounds. The driver only counts
    each round's result to decide whether to stop.
    """
    edges = graph_edges(edges)
    base = graph_types(types)
    frequencies = stage_table(predicate_frequencies(edges), "frequencies")  # edges stay the same in all rounds
    found: DataFrame | None = None
    for round_no in range(1, max_rounds + 1):
        current = base if found is None else base.unionByName(found.select("resource", "type"))
        accepted = stage_table(
            infer_from_statistics(build_statistics(edges, current, frequencies=frequencies), min_score, threshold)
            .withColumn("round", F.lit(round_no)), f"round-{round_no}")
        if accepted.limit(1).count() == 0:
            break
        found = accepted if found is None else stage_table(found.unionByName(accepted), f"found-{round_no}")
    if found is None:
        return edges.sparkSession.createDataFrame([], "resource string, type string, score double, round int")
    return found

