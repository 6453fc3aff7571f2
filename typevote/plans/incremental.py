"""Statistics that take in deliveries of edges and assertions without rereading earlier ones.

Only counts are stored, in one folder for each delivery: ``tf`` per (resource,
predicate, outin), assertions per (resource, type), and (edge, assertion) pairs per (type, predicate, outin). All of them add
up over deliveries, so percentages, priors and weights derived from the sums
equal those of one pass over all rows, however the rows were split. A new
assertion for an old resource adds pairs with its stored ``tf``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.operators.graph import By, cols, graph_edges, graph_types
from typevote.operators.stats import (Statistics, predicate_frequencies, statistics_from_counts, type_multiplicities,
                                      type_pairs)

#: Key columns, with their types, and the count of each stored table.
COUNT_TABLES = {
    "tf": ("resource string, predicate string, outin int", "tf"),
    "multiplicities": ("resource string, type string", "m"),
    "pairs": ("type string, predicate string, outin int", "pairs"),
}


def _stored(spark: SparkSession, path: str, table: str, by: By) -> DataFrame:
    """The rows of all deliveries, which ``delivery`` tells apart."""
    keys, value = COUNT_TABLES[table]
    first = "".join(f"{c} string, " for c in by)
    return spark.read.schema(f"{first}{keys}, {value} bigint, delivery bigint").parquet(f"{path.rstrip('/')}/{table}")


def add_delivery(edges: DataFrame, types: DataFrame, path: str, delivery: int, by: By = ("dataset",)) -> None:
    """Store the counts of a delivery; either table may be empty.

    Deliveries are numbered upwards. Storing the last one again replaces it, so a
    failed attempt can be repeated.
    """
    spark, by = edges.sparkSession, tuple(by)

    def write(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{table}/delivery={delivery}")

    write(predicate_frequencies(graph_edges(edges, by), "both", by), "tf")
    write(type_multiplicities(graph_types(types, by), by), "multiplicities")
    tf, multiplicities = _stored(spark, path, "tf", by), _stored(spark, path, "multiplicities", by)
    this, earlier = F.col("delivery") == delivery, F.col("delivery") < delivery
    pairs = type_pairs(tf.where(this).drop("delivery"), multiplicities.where(this | earlier).drop("delivery"), by)
    late = type_pairs(tf.where(earlier).drop("delivery"), multiplicities.where(this).drop("delivery"), by)
    write(pairs.unionByName(late), "pairs")


def touched_datasets(spark: SparkSession, path: str, delivery: int) -> list[str]:
    """The datasets that a stored delivery has edges or assertions of; one short string for each."""
    found = [_stored(spark, path, table, ("dataset",)).where(F.col("delivery") == delivery).select("dataset")
             for table in ("tf", "multiplicities")]
    return sorted(r[0] for r in found[0].union(found[1]).distinct().collect())


def stored_statistics(spark: SparkSession, path: str, by: By = ("dataset",), datasets: list[str] | None = None,
                      stage: bool = True) -> Statistics:
    """Statistics over all deliveries stored at ``path``, or over those rows that belong to ``datasets``."""
    sums = {}
    for table, (_, value) in COUNT_TABLES.items():
        rows = _stored(spark, path, table, by).drop("delivery")
        if datasets is not None:
            rows = rows.where(F.col("dataset").isin(datasets))
        sums[table] = rows.groupBy(*[c for c in rows.columns if c != value]).agg(F.sum(value).alias(value))
    frequencies = sums["tf"].select(*cols(by, "resource", "predicate", "tf", "outin"))
    return statistics_from_counts(frequencies, sums["multiplicities"], by, pairs=sums["pairs"], stage=stage)
