"""Jobs that publish inferred types with care: at a measured precision, and from repaired rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typevote.functions.terms import decode_escapes, type_triple_line
from typevote.operators.reports import STEPS, score_level
from typevote.plans.infer import infer_missing_types
from typevote.sources import sinks
from typevote.sources.store import save_tables, stage_table, staging_scope

DS = ("dataset",)
WHITE_SPACE = r"^[\t-\r ]+|[\t-\r ]+$"


def type_thresholds(known: DataFrame, percent: int = 95) -> DataFrame:
    """``type, level``: the lowest of the score levels from which on at least ``percent`` of a type's pairs are right.

    ``known`` has ``type, level, right`` for pairs whose truth is known. A type without
    such a level has no row.
    """
    counts = known.groupBy("type", "level").agg(F.count(F.lit(1)).alias("pairs"), F.count_if("right").alias("right_pairs"))
    up = Window.partitionBy("type").orderBy("level")
    above = up.rowsBetween(0, Window.unboundedFollowing)
    # Levels without pairs belong to the next one that has some.
    rows = counts.select("type", (F.coalesce(F.lag("level").over(up), F.lit(0)) + 1).alias("level"),
                         F.sum("pairs").over(above).alias("pairs"), F.sum("right_pairs").over(above).alias("right_pairs"))
    return rows.where(100 * F.col("right_pairs") >= percent * F.col("pairs")).groupBy("type").agg(F.min("level").alias("level"))


def publish_at_precision(scores: DataFrame, labels: DataFrame, out: str, percent: int = 95) -> DataFrame:
    """Publish each type from the lowest threshold at which ``percent`` of its pairs are right.

    Half of the resources in ``labels`` (by the MD5 of the IRI) choose the thresholds. The
    others test them: ``<out>/precision`` tells for each published type how many of their
    pairs are published and right. The published pairs go to ``<out>/types``, and as
    triples to ``<out>/triples``. Returns ``resource, type, score, threshold, line``.
    """
    spark = scores.sparkSession
    with staging_scope(spark):
        level = F.least(score_level(), F.lit(STEPS)).alias("level")
        scores = stage_table(scores.select("resource", "type", "score", level).where("level > 0"), "scores")
        right = labels.select("resource", "type").distinct().withColumn("_right", F.lit(True))
        known = scores.join(labels.select("resource").distinct(), "resource", "left_semi").join(
            right, ["resource", "type"], "left").select(
            "type", "level", F.coalesce("_right", F.lit(False)).alias("right"),
            F.substring(F.md5("resource"), 1, 1).isin(*"02468ace").alias("chooses"))
        known = stage_table(known, "known-pairs")
        chosen = stage_table(type_thresholds(known.where("chooses"), percent).withColumnRenamed("level", "least"), "thresholds")
        threshold = (F.col("least") / F.lit(float(STEPS))).alias("threshold")
        published = scores.join(chosen, "type").where("level >= least").select(
            "resource", "type", "score", threshold, type_triple_line(F.col("resource"), F.col("type")).alias("line"))
        tested = known.where("not chooses").join(chosen, "type").where("level >= least").groupBy("type").agg(
            F.count(F.lit(1)).alias("pairs"), F.count_if("right").alias("right_pairs"))
        precision = chosen.select("type", threshold).join(tested, "type", "left").select(
            "type", "threshold", F.coalesce("pairs", F.lit(0)).alias("pairs"), F.coalesce("right_pairs", F.lit(0)).alias("right_pairs"),
            (F.col("right_pairs") / F.col("pairs")).alias("precision"))
        save_tables({"types": published, "precision": precision}, out)
        stored = spark.read.schema(published.schema).parquet(f"{out}/types")
        sinks.write_lines(stored, f"{out}/triples")
    return stored


def repaired(value: str) -> Column:
    """A term with its escapes decoded and without white space at either end; null if nothing is left."""
    return F.nullif(F.regexp_replace(decode_escapes(F.col(value)), WHITE_SPACE, ""), F.lit(""))


def split_usable(rows: DataFrame, terms: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Repaired rows, each once, and the unusable ones as they came with the ``reason``."""
    missing = F.array_compact(F.array(*[F.when(repaired(t).isNull(), F.lit(t)) for t in terms]))
    bad = rows.select(*DS, *terms, F.concat(F.lit("no "), F.array_join(missing, ", ")).alias("reason")).where(F.size(missing) > 0)
    good = rows.select(*DS, *[repaired(t).alias(t) for t in terms]).dropna(subset=list(terms)).distinct()
    return good, bad


def repair_and_infer(edge_rows: DataFrame, type_rows: DataFrame, out: str) -> DataFrame:
    """Repair loaded rows, store the clean graph, and infer types from it, per dataset.

    Repaired rows go to ``<out>/edges`` and ``<out>/types``, unusable ones to
    ``<out>/unusable_edges`` and ``<out>/unusable_types``. Returns the accepted ``dataset,
    resource, type, score``, also stored in ``<out>/accepted``.
    """
    spark = edge_rows.sparkSession
    edges, bad_edges = split_usable(edge_rows, ("subject", "predicate", "object"))
    types, bad_types = split_usable(type_rows, ("resource", "type"))
    save_tables({"edges": edges, "types": types, "unusable_edges": bad_edges, "unusable_types": bad_types}, out)
    with staging_scope(spark):
        clean = [spark.read.schema(t.schema).parquet(f"{out}/{name}") for name, t in (("edges", edges), ("types", types))]
        accepted = infer_missing_types(*clean, by=DS)
        save_tables({"accepted": accepted}, out)
    return spark.read.schema(accepted.schema).parquet(f"{out}/accepted")
