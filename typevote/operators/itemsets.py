"""Smallest sets of predicates that imply a type or identify a resource, found level by level.

A set is looked at only after all sets with one element less: those tell whether it is
frequent enough to matter and whether a smaller set says the same already. What goes
through the driver are counts for each such set, whose number depends on how
predicates combine and not on how many resources there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typevote.operators.graph import By
from typevote.sources.store import stage_table

Items = tuple[str, ...]

#: Share of all resources that a set must apply to, in percent.
LEAST_SHARE = 1


def candidates(alive: set[Items]) -> list[Items]:
    """Sets with one element more of which every subset is in ``alive``; elements ascend."""
    longer = {(*a, b[-1]) for a in alive for b in alive if a[:-1] == b[:-1] and a[-1] < b[-1]}
    return sorted(c for c in longer if all(part in alive for part in combinations(c, len(c) - 1)))


def holding(rows: DataFrame, sets: Iterable[Items], keep: By) -> DataFrame:
    """Each row once for every one of the ``sets`` among its ``items``, as ``set``.

    ``rows`` has ``items`` (ascending) and, beyond the first level, the ``set`` that it
    was found to hold last; every longer set is reached from its own beginning.
    """
    held = F.col("set") if "set" in rows.columns else F.array().cast("array<string>")
    last = F.coalesce(F.element_at(held, -1), F.lit("")) if "set" in rows.columns else F.lit("")
    grown = rows.select("items", *keep, held.alias("held"), F.explode(F.filter("items", lambda i: i > last)).alias("next"))
    grown = grown.select("items", *keep, F.concat("held", F.array("next")).alias("set"))
    wanted = rows.sparkSession.createDataFrame([(list(s),) for s in sets], "set array<string>")
    return stage_table(grown.join(F.broadcast(wanted), "set", "left_semi"), "itemsets")


def type_rules(edges: DataFrame, types: DataFrame, confidence: int = 90) -> DataFrame:
    """Predicates that imply a type: ``features, type, resources, matching, confidence``.

    A feature is a predicate with ``0`` (the resource is its subject) or ``1`` (its
    object) before it. Only resources with links and types count. A set of features is
    listed with a type if at least 1% of them have all its features, ``confidence``
    percent of those have the type, and no smaller set, nor the empty one, implies it.
    """
    spark = edges.sparkSession
    features = edges.select(F.inline(F.array(
        F.struct(F.col("subject").alias("resource"), F.concat(F.lit("0 "), "predicate").alias("feature")),
        F.struct(F.col("object").alias("resource"), F.concat(F.lit("1 "), "predicate").alias("feature")))))
    features = features.groupBy("resource").agg(F.array_sort(F.collect_set("feature")).alias("items"))
    own = types.groupBy("resource").agg(F.array_sort(F.collect_set("type")).alias("types"))
    # Resources with the same features and types count as one row with a number.
    rows = stage_table(features.join(own, "resource").groupBy("items", "types").agg(F.count(F.lit(1)).alias("n")), "baskets")
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def counts(of: DataFrame, *by: str) -> tuple[dict, dict]:
        """Resources for each set (of ``by``), then for each set and type."""
        single = of.groupBy(*by).agg(F.sum("n").alias("n")).collect()
        typed = of.select(*by, "n", F.explode("types").alias("type"))
        pairs = typed.groupBy(*by, "type").agg(F.sum("n").alias("n")).collect()
        return ({tuple(r[by[0]]) if by else (): r["n"] for r in single},
                {(tuple(r[by[0]]) if by else (), r["type"]): r["n"] for r in pairs})

    found: list[tuple] = []
    implied: dict[str, list[set[str]]] = {}
    single, pairs = counts(rows) if total else ({}, {})
    level, sets = rows, None
    while pairs:
        alive = set()
        for (items, kind), matching in pairs.items():
            n = single[items]
            if 100 * n < LEAST_SHARE * total or any(less <= set(items) for less in implied.get(kind, ())):
                continue
            if 100 * matching >= confidence * n:
                found.append((list(items), kind, n, matching, matching / n))
            elif 10_000 * matching >= confidence * LEAST_SHARE * total:
                alive.add(items)
        for items, kind, *_ in found:
            if set(items) not in implied.setdefault(kind, []):
                implied[kind].append(set(items))
        if sets is None:
            sets = sorted((r[0],) for r in rows.select(F.explode("items")).distinct().collect()) if alive else []
        else:
            sets = candidates(alive)
        if not sets:
            break
        level = holding(level, sets, ("types", "n"))
        single, pairs = counts(level, "set")
    return spark.createDataFrame([f for f in found if f[0]], "features array<string>, type string, resources bigint, "
                                 "matching bigint, confidence double")


def identifying_sets(edges: DataFrame, unique: int = 99) -> DataFrame:
    """Predicates whose values tell subjects apart: ``predicates, subjects, unique_subjects``.

    A set covers the subjects that have all its predicates. It is listed if it covers at
    least 1% of all subjects, ``unique`` percent of those share their values with no
    other, and no smaller set does so. A predicate's value is the set of its objects,
    compared by a digest.
    """
    spark = edges.sparkSession
    digests = [F.bit_xor(F.xxhash64("object", F.lit(i))) for i in range(2)]
    values = edges.select("subject", "predicate", "object").distinct().groupBy("subject", "predicate").agg(
        F.xxhash64(F.count(F.lit(1)), *digests).alias("value"))
    rows = values.groupBy("subject").agg(F.map_from_entries(F.collect_list(F.struct("predicate", "value"))).alias("values"))
    rows = stage_table(rows.select(F.array_sort(F.map_keys("values")).alias("items"), "values"), "subject-values")
    total = rows.count()

    found: list[tuple] = []
    level, sets = rows, sorted((r[0],) for r in rows.select(F.explode("items")).distinct().collect())
    while sets:
        level = holding(level, sets, ("values",))
        key = F.xxhash64(F.transform("set", lambda p: F.col("values")[p])).alias("key")
        alike = level.select("set", key).groupBy("set", "key").agg(F.count(F.lit(1)).alias("n"))
        alive = set()
        for items, n, single in alike.groupBy("set").agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect():
            if 100 * n >= LEAST_SHARE * total:
                if 100 * single >= unique * n:
                    found.append((items, n, single))
                else:
                    alive.add(tuple(items))
        sets = candidates(alive)
    return spark.createDataFrame(found, "predicates array<string>, subjects bigint, unique_subjects bigint")
