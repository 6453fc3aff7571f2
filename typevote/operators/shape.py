"""Graph shape and data-quality reports, per dataset.

Degrees come from a map-side combined count per (dataset, resource), so a hub
holding a tenth of all edges costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typevote.functions.terms import decode_escapes, has_escape, iri_host
from typevote.operators.joins import join_dimension
from typevote.operators.stats import Statistics

DS = "dataset"


def degrees(edges: DataFrame) -> DataFrame:
    """(dataset, resource, out_degree, in_degree, degree); a self-loop counts at both ends."""
    ends = edges.select(DS, F.inline(F.array(
        F.struct(F.col("subject").alias("resource"), F.lit(1).alias("_out"), F.lit(0).alias("_in")),
        F.struct(F.col("object").alias("resource"), F.lit(0).alias("_out"), F.lit(1).alias("_in")))))
    return (ends.groupBy(DS, "resource")
            .agg(F.sum("_out").cast("bigint").alias("out_degree"), F.sum("_in").cast("bigint").alias("in_degree"))
            .withColumn("degree", F.col("out_degree") + F.col("in_degree")))


def hub_resources(edges: DataFrame, k: int = 20) -> DataFrame:
    w = Window.partitionBy(DS).orderBy(F.col("degree").desc(), F.col("resource"))
    return (degrees(edges).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(DS, "rank", "resource", "degree", "out_degree", "in_degree"))


def floor_log2(value: Column) -> Column:
    """floor(log2(n)) for n >= 1, exactly: the bit length minus one."""
    return (F.length(F.bin(value)) - 1).cast("int")


def degree_histogram(edges: DataFrame) -> DataFrame:
    return (degrees(edges).withColumn("bucket", floor_log2(F.col("degree")))
            .groupBy(DS, "bucket").agg(F.count(F.lit(1)).alias("resources"),
                                       F.sum("degree").cast("bigint").alias("degree_sum")))


def duplicate_edge_report(edge_rows: DataFrame) -> DataFrame:
    totals = edge_rows.groupBy(DS).agg(F.count(F.lit(1)).alias("rows"),
                                       F.count(F.when(F.col("object").isNull(), 1)).alias("null_objects"))
    distinct = (edge_rows.where(F.col("object").isNotNull())
                .select(DS, "subject", "predicate", "object").distinct()
                .groupBy(DS).agg(F.count(F.lit(1)).alias("distinct_edges")))
    joined = totals.join(distinct, DS, "left").withColumn("distinct_edges", F.coalesce("distinct_edges", F.lit(0)))
    return joined.select(DS, "rows", "null_objects", "distinct_edges",
                         (F.col("rows") - F.col("null_objects") - F.col("distinct_edges")).alias("repeated_rows"))


def simple_lower(value: Column) -> Column:
    """Lower-case each character alone (Unicode simple case mapping).

    ``lower`` applies full, context-dependent mappings to two characters: dotted
    capital I becomes i plus a combining dot, and a final capital sigma becomes
    final small sigma. Mapping those two first keeps every character one-to-one.
    """
    return F.lower(F.translate(value, "İΣ", "iσ"))


def case_variant_resources(edges: DataFrame, types: DataFrame) -> DataFrame:
    spellings = edges.select(DS, F.explode(F.array("subject", "object")).alias("resource")).distinct()
    typed = types.select(DS, "resource").distinct().withColumn("_typed", F.lit(1))
    flagged = spellings.join(typed, [DS, "resource"], "left").withColumn("folded", simple_lower(F.col("resource")))
    return (flagged.groupBy(DS, "folded")
            .agg(F.array_sort(F.collect_list("resource")).alias("variants"), F.count("_typed").alias("typed"))
            .where(F.size("variants") >= 2))


def escaped_spelling_pairs(edges: DataFrame, types: DataFrame) -> DataFrame:
    """Escaped spellings whose decoded form is also a spelling of the same dataset."""
    ends = edges.select(DS, F.explode(F.array_distinct(F.array("subject", "object"))).alias("escaped"))
    escaped_edges = ends.where(has_escape(F.col("escaped"))).groupBy(DS, "escaped").agg(
        F.count(F.lit(1)).alias("edge_rows"))
    escaped_types = (types.select(DS, F.col("resource").alias("escaped")).where(has_escape(F.col("escaped")))
                     .groupBy(DS, "escaped").agg(F.count(F.lit(1)).alias("type_rows")))
    candidates = (escaped_edges.join(escaped_types, [DS, "escaped"], "full")
                  .withColumn("decoded", decode_escapes(F.col("escaped"))))
    # Deduplicated first: map-side combining collapses hubs, so no key of the
    # semi join's build side is hot.
    spellings = (edges.select(DS, F.explode(F.array("subject", "object")).alias("decoded"))
                 .unionByName(types.select(DS, F.col("resource").alias("decoded"))).distinct())
    found = candidates.join(spellings, [DS, "decoded"], "left_semi")
    return found.select(DS, "escaped", "decoded", F.coalesce("edge_rows", F.lit(0)).alias("edge_rows"),
                        F.coalesce("type_rows", F.lit(0)).alias("type_rows"))


def external_object_report(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    namespaces = datasets.select(DS, F.col("resource_namespace").alias("_ns"))
    joined = join_dimension(edges, namespaces, [DS], "left")
    foreign = joined.where(~F.coalesce(F.col("object").startswith(F.col("_ns")), F.lit(False)))
    return (foreign.withColumn("host", iri_host(F.col("object")))
            .groupBy(DS, "host").agg(F.count(F.lit(1)).alias("edges"), F.countDistinct("object").alias("objects")))


def dataset_summary(edge_rows: DataFrame, type_rows: DataFrame, stats: Statistics) -> DataFrame:
    """Edges, |V|, |U|, assertions, typed resources outside V, types and predicates per dataset."""
    edges = stats.edges
    types = stats.types
    present = edge_rows.select(DS).union(type_rows.select(DS)).distinct()
    e = edges.groupBy(DS).agg(F.count(F.lit(1)).alias("edges"))
    p = edges.select(DS, "predicate").distinct().groupBy(DS).agg(F.count(F.lit(1)).alias("predicates"))
    v = stats.resources.groupBy(DS).agg(F.count(F.lit(1)).alias("resources"))
    u = stats.untyped.groupBy(DS).agg(F.count(F.lit(1)).alias("untyped"))
    t = types.groupBy(DS).agg(F.count(F.lit(1)).alias("assertions"))
    ty = types.select(DS, "type").distinct().groupBy(DS).agg(F.count(F.lit(1)).alias("types"))
    outside = (types.select(DS, "resource").distinct()
               .join(stats.resources, [DS, "resource"], "left_anti")
               .groupBy(DS).agg(F.count(F.lit(1)).alias("typed_outside")))
    out = present
    for part in (e, v, u, t, outside, ty, p):
        out = out.join(part, DS, "left")
    names = ["edges", "resources", "untyped", "assertions", "typed_outside", "types", "predicates"]
    return out.select(DS, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def predicate_profile(stats: Statistics) -> DataFrame:
    """Per (dataset, predicate): volume, distinct ends, typed shares of each end, weights.

    Everything comes from the staged ``tf`` rows and their ``typed`` flag, so
    hubs are already collapsed and no further join is needed.
    """
    tf = stats.tf
    typed_tf = F.when(F.col("typed"), F.col("tf")).otherwise(F.lit(0))
    out_end = F.col("outin") == 0
    agg = tf.groupBy(DS, "predicate").agg(
        F.sum(F.when(out_end, F.col("tf"))).alias("edges"),
        F.count(F.when(out_end, 1)).alias("subjects"),
        F.count(F.when(~out_end, 1)).alias("objects"),
        F.sum(F.when(out_end, typed_tf)).alias("_typed_s"),
        F.sum(F.when(~out_end, typed_tf)).alias("_typed_o"))
    weights = stats.weights
    w_out = weights.where(F.col("outin") == 0).select(DS, "predicate", F.col("weight").alias("weight_out"))
    w_in = weights.where(F.col("outin") == 1).select(DS, "predicate", F.col("weight").alias("weight_in"))
    return (agg.join(w_out, [DS, "predicate"], "left").join(w_in, [DS, "predicate"], "left")
            .select(DS, "predicate", "edges", "subjects", "objects",
                    (F.col("_typed_s") / F.col("edges")).alias("typed_subject_share"),
                    (F.col("_typed_o") / F.col("edges")).alias("typed_object_share"),
                    "weight_out", "weight_in"))
