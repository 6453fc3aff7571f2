"""Streaming jobs: several batches, a stop and a restart, every line counted once."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from typevote.streaming import ingest

# Made-up IRIs and dump lines for the tests, including a literal and a truncated line.
R = "http://r.example/"
P = "http://o.example/p"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def drop_batch(folder: str, name: str, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"line_id": [r[0] for r in rows], "dataset": [r[1] for r in rows],
                      "file": ["dump.nt"] * len(rows), "line": [r[2] for r in rows]})
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.rename(tmp, os.path.join(folder, f"{name}.parquet"))


PROPERTY_LINES = [
    (5, "en", f"<{R}K\\u00F6ln> <{P}> <{R}b> ."),
    (1, "en", "# started"),
    (3, "en", f'<{R}a> <{P}> "lit" .'),
    (2, "en", f"<{R}a> <{P}> <{R}b> ."),
    (4, "de", f"<{R}c> <{P}> <{R}a> ."),
    (6, "de", f"<{R}c> <{P}>"),
]


def test_edges_survive_restart(spark, workdir):
    source, table, ckpt = (os.path.join(workdir, n) for n in ("src", "edges", "ckpt"))
    drop_batch(source, "b0", PROPERTY_LINES[:3])
    ingest.ingest_edges(spark, source, table, ckpt).awaitTermination()
    drop_batch(source, "b1", PROPERTY_LINES[3:])
    ingest.ingest_edges(spark, source, table, ckpt).awaitTermination()
    ingest.ingest_edges(spark, source, table, ckpt).awaitTermination()
    got = sorted((r.line_id, r.subject) for r in spark.read.parquet(table).collect())
    assert got == [(2, f"{R}a"), (4, f"{R}c"), (5, f"{R}Köln")]


def test_running_counts_and_quarantine(spark, workdir):
    source = os.path.join(workdir, "src")
    drop_batch(source, "b0", PROPERTY_LINES[:3])
    tf_table, tf_ckpt = os.path.join(workdir, "tf"), os.path.join(workdir, "tf-ckpt")
    q_table, q_ckpt = os.path.join(workdir, "q"), os.path.join(workdir, "q-ckpt")
    ingest.running_predicate_tf(spark, source, tf_table, tf_ckpt).awaitTermination()
    ingest.quarantine(spark, source, q_table, q_ckpt).awaitTermination()
    drop_batch(source, "b1", PROPERTY_LINES[3:] + [(7, "en", f"<{R}a> <{P}> <{R}b> .")])
    ingest.running_predicate_tf(spark, source, tf_table, tf_ckpt).awaitTermination()
    ingest.quarantine(spark, source, q_table, q_ckpt).awaitTermination()
    tf = {(r.dataset, r.resource, r.outin): r.tf
          for r in ingest.read_running(spark, tf_table, ["dataset", "resource", "predicate", "outin"], "tf").collect()}
    assert tf[("en", f"{R}a", 0)] == 2
    assert tf[("en", f"{R}b", 1)] == 3
    reasons = sorted((r.line_id, r.reason) for r in spark.read.parquet(q_table).collect())
    assert reasons == [(3, "literal"), (6, "truncated")]


def test_type_counts_and_refresh(spark, workdir):
    tsrc, psrc = os.path.join(workdir, "types"), os.path.join(workdir, "props")
    type_lines = [(1, "en", f"<{R}a> <{RDF_TYPE}> <{R}T> ."), (2, "en", f"<{R}c> <{RDF_TYPE}> <{R}T> ."),
                  (3, "en", f"<{R}e> <{RDF_TYPE}> <{R}T> ."), (4, "en", f"<{R}a> <{R}hint> <{R}T> .")]
    drop_batch(tsrc, "b0", type_lines[:2])
    drop_batch(psrc, "b0", [(10, "en", f"<{R}a> <{P}> <{R}b> ."), (11, "en", f"<{R}c> <{P}> <{R}b> .")])
    counts, cc = os.path.join(workdir, "counts"), os.path.join(workdir, "counts-ckpt")
    ingest.running_type_counts(spark, tsrc, counts, cc).awaitTermination()
    state, table, ck = (os.path.join(workdir, n) for n in ("state", "accepted", "ack"))
    ingest.infer_on_arrival(spark, psrc, tsrc, state, table, ck).awaitTermination()
    drop_batch(tsrc, "b1", type_lines[2:])
    drop_batch(psrc, "b1", [(12, "en", f"<{R}e> <{P}> <{R}b> ."), (13, "en", f"<{R}u> <{P}> <{R}b> .")])
    ingest.running_type_counts(spark, tsrc, counts, cc).awaitTermination()
    ingest.infer_on_arrival(spark, psrc, tsrc, state, table, ck).awaitTermination()
    got = {(r.dataset, r.type): r.assertions
           for r in ingest.read_running(spark, counts, ["dataset", "type"], "assertions").collect()}
    assert got == {("en", f"{R}T"): 3}
    accepted = {(r.resource, r.type) for r in ingest.read_accepted(spark, table).collect()}
    assert accepted == {(f"{R}u", f"{R}T")}


def test_arriving_edges_are_scored_by_a_stored_model(spark, workdir):
    source, table, model, ckpt = (os.path.join(workdir, n) for n in ("src", "sums", "model", "ckpt"))
    edges = spark.createDataFrame([("en", f"{R}s{i}", P, f"{R}o") for i in range(4)],
                                  "dataset string, subject string, predicate string, object string")
    types = spark.createDataFrame([("en", f"{R}s{i}", "T") for i in range(3)], "dataset string, resource string, type string")
    ingest.store_vote_model(edges, types, model)
    # Three of four subjects are a T, which is 0.75 for each new subject, whatever its number of edges.
    drop_batch(source, "b0", [(1, "en", f"<{R}new> <{P}> <{R}o> ."), (2, "en", f"<{R}s1> <{P}> <{R}o> .")])
    ingest.score_arrivals(spark, source, model, table, ckpt).awaitTermination()
    drop_batch(source, "b1", [(3, "en", f"<{R}new> <{P}> <{R}x> ."), (4, "de", f"<{R}new> <{P}> <{R}o> ."),
                              (5, "en", f"<{R}late> <{P}> <{R}o> ."), (6, "en", f"<{R}other> <{P}2> <{R}o> .")])
    ingest.score_arrivals(spark, source, model, table, ckpt).awaitTermination()
    found = sorted(map(tuple, ingest.read_arrival_scores(spark, table, model).collect()))
    assert found == [("en", f"{R}late", "T", 0.75), ("en", f"{R}new", "T", 0.75)]
    # Resources that are typed in the model cast no votes that would have to be kept.
    assert {r.resource for r in spark.read.parquet(table).collect()} == {f"{R}late", f"{R}new"}


def test_distinct_edges_over_restarts(spark, workdir):
    source, table, ckpt = (os.path.join(workdir, n) for n in ("src", "edges", "ckpt"))
    seen = []
    for i in range(3):
        # The second and third batches repeat earlier lines, once with the escape decoded.
        drop_batch(source, f"b{i}", PROPERTY_LINES + [(9, "en", f"<{R}Köln> <{P}> <{R}b> ."), (8, "de", f"<{R}c> <{P}> <{R}{i}> .")])
        ingest.ingest_distinct_edges(spark, source, table, ckpt).awaitTermination()
        seen.append(spark.read.parquet(table).count())
    assert seen == [4, 5, 6]
    rows = {tuple(r) for r in spark.read.parquet(table).collect()}
    assert len(rows) == 6 and ("en", f"{R}Köln", P, f"{R}b") in rows
