"""Structured Streaming jobs over dump lines arriving as Parquet files.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point and counts every input row exactly once:

* Appending jobs use the file sink, whose commit log drops the output of a
  batch that was written but not committed before a stop.
* Running counts keep their state in the state store; each batch's updated
  rows go to a folder named by batch id, rewritten if the batch is replayed,
  and readers keep the latest value per key.
* Re-inference replaces a dataset's accepted types through run-versioned
  tables (see :mod:`typevote.sources.store`), with the batch id as the run.

Jobs return the started query; with ``available_now`` (the default) the query
processes what has arrived, in several batches, and stops.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typevote.operators import extract
from typevote.operators.graph import graph_edges, graph_types
from typevote.operators.inference import THRESHOLD, gather_resources, join_votes, mean_votes, prune_model, vote_sums
from typevote.operators.stats import build_statistics, predicate_frequencies
from typevote.plans.jobs import infer_delivery
from typevote.sources.store import load_tables, read_latest, save_tables, stage_table, staging_scope

LINE_SCHEMA = "line_id bigint, dataset string, file string, line string"
ACCEPTED_SCHEMA = "resource string, type string, score double, run bigint, dataset string"
TERMS = ("subject", "predicate", "object")
DS = ("dataset",)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: Columns, besides the dataset, of what :func:`store_vote_model` writes.
MODEL_TABLES = {"model": "type string, predicate string, outin int, percentage double, weight double",
                "typed": "resource string"}


def line_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Lines (line_id, dataset, file, line) from Parquet files arriving in ``source``."""
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def decoded_edges(lines: DataFrame) -> DataFrame:
    return extract.decode_terms(extract.extract_edges(lines, keep=("line_id", "dataset")), TERMS)


def decoded_types(lines: DataFrame) -> DataFrame:
    return extract.decode_terms(extract.extract_types(lines, keep=("line_id", "dataset")), ("resource", "type"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines edge extraction cannot use, except comments, with the reason."""
    reason = extract.rejection_reason(F.col("line"))
    return (lines.withColumn("reason", reason)
            .where(F.col("reason").isNotNull() & (F.col("reason") != "comment"))
            .select("line_id", "dataset", "file", "line", "reason"))


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, so it may exceed the memory of the executors.

    A restarted query stays with the store that its checkpoint was begun with.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _start(frame: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    with _state_on_disk(frame.sparkSession):
        return _started(frame, checkpoint, available_now, **sink)


def _started(frame: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = frame.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if "foreach_batch" in sink:
        return writer.outputMode(sink["mode"]).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


def ingest_edges(spark: SparkSession, source: str, table: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append decoded edges of arriving property lines to ``table``."""
    return _start(decoded_edges(line_stream(spark, source, files_per_batch)), checkpoint, available_now, path=table)


def ingest_distinct_edges(spark: SparkSession, source: str, table: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append each decoded edge of arriving property lines to ``table`` when it first arrives in its dataset.

    Every edge passed on is remembered for good, over restarts too, so the state grows
    with the number of distinct edges. It is dealt out by edge and kept on disk.
    """
    edges = decoded_edges(line_stream(spark, source, files_per_batch)).select(*DS, *TERMS)
    return _start(edges.dropDuplicates(), checkpoint, available_now, path=table)


def ingest_types(spark: SparkSession, source: str, table: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append decoded rdf:type assertions of arriving type lines to ``table``."""
    return _start(decoded_types(line_stream(spark, source, files_per_batch)), checkpoint, available_now, path=table)


def quarantine(spark: SparkSession, source: str, table: str, checkpoint: str,
               available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Append every unusable, non-comment property line to a quarantine table."""
    return _start(quarantined_lines(line_stream(spark, source, files_per_batch)), checkpoint, available_now, path=table)


def _write_updates(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")
    return write


def read_running(spark: SparkSession, table: str, keys: list[str], value: str) -> DataFrame:
    """The latest value per key of a table written by a running-count job."""
    rows = spark.read.parquet(table)
    return rows.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def running_type_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep assertion counts per (dataset, type) up to date as type lines arrive."""
    counts = (decoded_types(line_stream(spark, source, files_per_batch))
              .groupBy("dataset", "type").agg(F.count(F.lit(1)).alias("assertions")))
    return _start(counts, checkpoint, available_now, mode="update", foreach_batch=_write_updates(table))


def running_predicate_tf(spark: SparkSession, source: str, table: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep per-resource predicate frequencies in both directions up to date."""
    edges = decoded_edges(line_stream(spark, source, files_per_batch)).drop("line_id")
    tf = predicate_frequencies(edges, "both", ("dataset",))
    return _start(tf, checkpoint, available_now, mode="update", foreach_batch=_write_updates(table))


def infer_on_arrival(spark: SparkSession, property_source: str, type_source: str, state: str, table: str,
                     checkpoint: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """After each batch, bring the accepted types of the datasets it touched up to date.

    Each batch is a delivery to the counts stored under ``state``, rewritten on
    replay (see :mod:`typevote.plans.incremental`), so no earlier line is read again.
    """
    lines = (line_stream(spark, property_source, files_per_batch).withColumn("_kind", F.lit("p"))
             .unionByName(line_stream(spark, type_source, files_per_batch).withColumn("_kind", F.lit("t"))))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        edges = decoded_edges(batch.where(F.col("_kind") == "p"))
        types = decoded_types(batch.where(F.col("_kind") == "t"))
        infer_delivery(edges, types, state, table, batch_id)

    return _start(lines, checkpoint, available_now, mode="append", foreach_batch=refresh)


def read_accepted(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, schema=ACCEPTED_SCHEMA).select("dataset", "resource", "type", "score")


def store_vote_model(edges: DataFrame, types: DataFrame, path: str, threshold: float = THRESHOLD) -> None:
    """Store what :func:`score_arrivals` needs of each dataset: its vote model and its typed resources.

    Types whose share is below ``threshold`` at every predicate end can never reach it and are left out.
    """
    with staging_scope(edges.sparkSession):
        types = graph_types(types, DS)
        stats = build_statistics(graph_edges(edges, DS), types, DS)
        save_tables({"model": prune_model(stats.model, DS, threshold),
                     "typed": types.select("dataset", "resource").distinct()}, path)


def score_arrivals(spark: SparkSession, source: str, model: str, table: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Let untyped resources of arriving property lines vote by a stored model, which never changes.

    Votes are summed for each batch, in a folder named by batch id and rewritten on
    replay; the sums of all batches add up to the scores (see :func:`read_arrival_scores`).
    """
    stored = load_tables(spark, model, MODEL_TABLES, DS)

    def add(batch: DataFrame, batch_id: int) -> None:
        tf = predicate_frequencies(decoded_edges(batch), "both", DS).join(stored["typed"], ["dataset", "resource"], "left_anti")
        with staging_scope(batch.sparkSession):
            tf = gather_resources(stage_table(tf, "arrived-tf"), DS)
            _write_updates(table)(vote_sums(join_votes(tf, stored["model"], DS), DS), batch_id)

    return _start(line_stream(spark, source, files_per_batch), checkpoint, available_now, mode="append", foreach_batch=add)


def read_arrival_scores(spark: SparkSession, table: str, model: str, threshold: float = THRESHOLD) -> DataFrame:
    """``dataset, resource, type, score`` of the resources that arrived, are untyped in the model and pass ``threshold``."""
    sums = spark.read.schema("dataset string, resource string, type string, votes double, weights double").parquet(table)
    sums = sums.groupBy("dataset", "resource", "type").agg(F.sum("votes").alias("votes"), F.sum("weights").alias("weights"))
    typed = load_tables(spark, model, MODEL_TABLES, DS)["typed"]
    return mean_votes(sums, threshold, DS).join(typed, ["dataset", "resource"], "left_anti")
