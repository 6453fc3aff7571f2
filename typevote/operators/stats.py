"""Graph statistics: how often each type occurs, and at which ends of which predicates.

Quantities, per partition of ``by``:

* ``tf(r, p, d)``: edges with predicate ``p`` that have ``r`` at end ``d``
  (``outin`` 0 = subject, 1 = object). A self-loop counts at both ends.
* ``V``: distinct subjects and objects; ``prior(t)`` = rows of T with type t / |V|.
* ``percentage(t, p, d)``: (edge, assertion) pairs whose end ``d`` has type t,
  divided by all edges with predicate ``p``. Edges with untyped ends still count.
* ``weight(p, d)``: sum over the types seen at that end of (percentage - prior)^2.

Edges are aggregated to ``tf`` before any join, so a hub resource becomes one
row per predicate and direction instead of millions of edge rows. ``tf`` is then
flagged typed or untyped by one join on (by, resource), clustered on that key,
and staged as a written table together with the type multiplicities and the
small vote model, so every later use reads them instead of recomputing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.operators.graph import By, cols
from typevote.sources.store import stage_table

#: ``tf`` rows that one task joins and sorts, which bounds its memory.
JOINED_ROWS = 200_000


def deal_resources(tf: DataFrame, by: By, rows: int) -> DataFrame:
    """Bring the rows of each resource to one task, of about ``rows`` rows, however large the graph.

    ``tf`` is a stored table, as it is counted first.
    """
    return tf.repartition(max(1, math.ceil(tf.count() / rows)), *cols(by, "resource"))


def predicate_frequencies(edges: DataFrame, direction: str = "both", by: By = ()) -> DataFrame:
    """Per (resource, predicate, outin): ``tf``, the number of edges at that end.

    ``direction`` is ``'out'`` (subjects, outin 0), ``'in'`` (objects, outin 1)
    or ``'both'``, which reads each edge once and emits both ends.
    """
    if direction == "out":
        ends = edges.select(*by, F.col("subject").alias("resource"), "predicate", F.lit(0).alias("outin"))
    elif direction == "in":
        ends = edges.select(*by, F.col("object").alias("resource"), "predicate", F.lit(1).alias("outin"))
    elif direction == "both":
        ends = edges.select(*by, "predicate", F.inline(F.array(
            F.struct(F.col("subject").alias("resource"), F.lit(0).alias("outin")),
            F.struct(F.col("object").alias("resource"), F.lit(1).alias("outin")),
        )))
    else:
        raise ValueError(f"direction must be 'out', 'in' or 'both', not {direction!r}")
    return (ends.groupBy(*cols(by, "resource", "predicate", "outin"))
            .agg(F.count(F.lit(1)).alias("tf"))
            .select(*cols(by, "resource", "predicate", "tf", "outin")))


def type_multiplicities(types: DataFrame, by: By = ()) -> DataFrame:
    """Per distinct (resource, type): ``m``, how many rows of T assert it.

    Map-side combining collapses repeated assertions before they are shuffled.
    """
    return types.groupBy(*cols(by, "resource", "type")).agg(F.count(F.lit(1)).alias("m"))


def type_counts(types: DataFrame, by: By = ()) -> DataFrame:
    """Per type: ``type_count``, the rows of T with that type (repeats included)."""
    return types.groupBy(*cols(by, "type")).agg(F.count(F.lit(1)).alias("type_count"))


def resource_set(tf: DataFrame, by: By = ()) -> DataFrame:
    """V: distinct subjects and objects, read off the ``tf`` rows."""
    return tf.select(*cols(by, "resource")).distinct()


def type_priors(counts: DataFrame, resources: DataFrame, by: By = ()) -> DataFrame:
    """Per type: ``probability`` = type_count / |V|; null when V is empty.

    |V| is one row per partition of ``by``, so it is always broadcast.
    """
    sizes = resources.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    if by:
        joined = counts.join(F.broadcast(sizes), list(by), "left")
    else:
        joined = counts.crossJoin(F.broadcast(sizes))
    return joined.select(*cols(by, "type"),
                         F.try_divide(F.col("type_count"), F.col("_n")).cast("double").alias("probability"))


def predicate_totals(tf: DataFrame, by: By = ()) -> DataFrame:
    """Per (predicate, outin): the number of edges with that predicate."""
    return tf.groupBy(*cols(by, "predicate", "outin")).agg(F.sum("tf").alias("edges"))


def type_pairs(tf: DataFrame, multiplicities: DataFrame, by: By = ()) -> DataFrame:
    """Per (type, predicate, outin) seen together: ``pairs``, the (edge, assertion) pairs.

    They are counted as sum(tf x m), which equals joining every edge with every
    assertion. The sum is additive in both tables, so parts may be counted apart.
    """
    return (tf.join(multiplicities, cols(by, "resource"))
            .groupBy(*cols(by, "type", "predicate", "outin"))
            .agg(F.sum(F.col("tf") * F.col("m")).alias("pairs")))


def type_distribution(pairs: DataFrame, totals: DataFrame, by: By = ()) -> DataFrame:
    """Per (type, predicate, outin) seen together: ``percentage`` of the predicate's edges.

    ``pairs`` comes from :func:`type_pairs`; ``totals`` from :func:`predicate_totals`,
    over all resources, typed or not.
    """
    return (pairs.join(totals, cols(by, "predicate", "outin"))
            .select(*cols(by, "type", "predicate", "outin"),
                    (F.col("pairs") / F.col("edges")).alias("percentage")))


def predicate_weights(distribution: DataFrame, priors: DataFrame, by: By = ()) -> DataFrame:
    """Per (predicate, outin) with a distribution row: sum of (percentage - prior)^2."""
    diff = F.col("percentage") - F.col("probability")
    return (distribution.join(priors, cols(by, "type"), "left")
            .groupBy(*cols(by, "predicate", "outin"))
            .agg(F.sum(diff * diff).alias("weight")))


def with_md5(df: DataFrame, column: str) -> DataFrame:
    """Append ``<column>_md5``: lower-case hex MD5 of the value's UTF-8 bytes."""
    return df.withColumn(f"{column}_md5", F.md5(F.col(column)))


@dataclass(frozen=True)
class Statistics:
    """Everything scoring needs, per partition of ``by``.

    ``model`` joins each distribution row with its predicate weight; its rows are
    bounded by 2 x predicates x types per partition. ``edges`` and ``types`` are
    the inputs when the statistics were computed here, None when loaded.
    """

    by: tuple[str, ...]
    tf: DataFrame
    resources: DataFrame
    type_counts: DataFrame
    priors: DataFrame
    model: DataFrame
    untyped: DataFrame
    edges: DataFrame | None = None
    types: DataFrame | None = None

    #: Columns of the stored tables besides the ``by`` columns.
    SCHEMAS = {
        "type_counts": "type string, type_count bigint",
        "priors": "type string, probability double",
        "tf": "resource string, predicate string, tf bigint, outin int, typed boolean",
        "distribution": "type string, predicate string, outin int, percentage double",
        "weights": "predicate string, outin int, weight double",
        "resources": "resource string, resource_md5 string",
        "untyped": "resource string, resource_md5 string",
    }
    TABLES = tuple(SCHEMAS)

    @property
    def distribution(self) -> DataFrame:
        return self.model.select(*cols(self.by, "type", "predicate", "outin", "percentage"))

    @property
    def weights(self) -> DataFrame:
        return self.model.select(*cols(self.by, "predicate", "outin", "weight")).distinct()

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], by: By = ()) -> "Statistics":
        """Rebuild from stored tables (see :data:`TABLES`), e.g. to rescore alone."""
        by = tuple(by)
        model = tables["distribution"].join(tables["weights"], cols(by, "predicate", "outin"))
        return cls(by=by, tf=tables["tf"], resources=tables["resources"], type_counts=tables["type_counts"],
                   priors=tables["priors"], model=model, untyped=tables["untyped"])


def flag_typed(tf: DataFrame, multiplicities: DataFrame, by: By = ()) -> DataFrame:
    """Add ``typed``: whether the ``tf`` row's resource has any assertion.

    Rows keep the partitioning of ``tf``; cluster ``tf`` by (by, resource)
    first so that one resource's rows stay in one task.
    """
    typed = multiplicities.select(*cols(by, "resource")).distinct().withColumn("typed", F.lit(True))
    return (tf.join(typed, cols(by, "resource"), "left")
            .withColumn("typed", F.coalesce(F.col("typed"), F.lit(False))))


def with_assertions(tf: DataFrame, multiplicities: DataFrame, by: By = ()) -> DataFrame:
    """Add ``typed``, as :func:`flag_typed` does, and ``assertions``: the resource's types, each with its ``m``.

    So pairs of edges and assertions are counted from the rows of ``tf`` alone.
    Assertions are never broadcast: their files are small for what they hold.
    """
    held = (multiplicities.groupBy(*cols(by, "resource"))
            .agg(F.collect_list(F.struct("type", "m")).alias("assertions")))
    return (tf.join(held.hint("merge"), cols(by, "resource"), "left")
            .withColumn("typed", F.col("assertions").isNotNull()))


def asserted_pairs(tf: DataFrame, by: By = ()) -> DataFrame:
    """:func:`type_pairs` of rows that carry their assertions; nothing is joined."""
    return (tf.select(*cols(by, "predicate", "outin", "tf"), F.inline("assertions"))
            .groupBy(*cols(by, "type", "predicate", "outin"))
            .agg(F.sum(F.col("tf") * F.col("m")).alias("pairs")))


def build_statistics(edges: DataFrame, types: DataFrame, by: By = (), stage: bool = True, stage_model: bool = True,
                     frequencies: DataFrame | None = None) -> Statistics:
    """Compute all statistics from E and T; see :func:`statistics_from_counts`.

    ``frequencies`` are those of the same edges, when known from before.
    """
    by = tuple(by)
    if frequencies is None:
        frequencies = predicate_frequencies(edges, "both", by)
    stats = statistics_from_counts(frequencies, type_multiplicities(types, by), by, stage=stage, stage_model=stage_model)
    return replace(stats, edges=edges, types=types)


def statistics_from_counts(frequencies: DataFrame, multiplicities: DataFrame, by: By = (),
                           pairs: DataFrame | None = None, stage: bool = True, stage_model: bool = True) -> Statistics:
    """All statistics from the edge counts of resources and the row counts of assertions.

    ``tf`` carries a ``typed`` flag from one join with the typed resources, so
    the untyped set U and the votes of untyped resources are filters, not anti
    or semi joins. With ``stage`` (the default) the type multiplicities, the
    flagged ``tf`` and the model are written under the checkpoint folder once
    and every later use reads them; without it everything stays one lazy plan.
    Callers that need no votes turn ``stage_model`` off, so that no model is computed.
    ``pairs`` are the :func:`type_pairs` of both tables, when known from before.
    """
    by = tuple(by)
    resource_key = cols(by, "resource")
    if stage:
        multiplicities = stage_table(multiplicities, "type-multiplicities")
        frequencies = deal_resources(stage_table(frequencies, "frequencies"), by, JOINED_ROWS)
    else:
        frequencies = frequencies.repartition(*resource_key)
    # Clustered explicitly: when the typed side is small Spark broadcasts it and
    # the join alone would leave tf partitioned by all four grouping keys. Sorting
    # keeps a resource's rows contiguous, so a split of a large staged file cuts
    # at most one resource.
    flag = with_assertions if pairs is None else flag_typed
    tf = flag(frequencies, multiplicities, by).sortWithinPartitions(*resource_key)
    if stage:
        tf = stage_table(tf, "tf")
    if pairs is None:
        pairs, tf = asserted_pairs(tf, by), tf.drop("assertions")
    counts = (multiplicities.groupBy(*cols(by, "type"))
              .agg(F.sum("m").alias("type_count")))
    resources = resource_set(tf, by)
    priors = type_priors(counts, resources, by)
    distribution = type_distribution(pairs, predicate_totals(tf, by), by)
    weights = predicate_weights(distribution, priors, by)
    model = distribution.join(weights, cols(by, "predicate", "outin"))
    if stage and stage_model:
        model = stage_table(model, "model")
    untyped = tf.where(~F.col("typed")).select(*cols(by, "resource")).distinct()
    return Statistics(by=by, tf=tf, resources=resources, type_counts=counts, priors=priors,
                      model=model, untyped=untyped)
