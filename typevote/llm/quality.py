"""Quality rules: repeated and short texts, and robust outliers among the others."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typevote.llm.tokens import selected_hashes, word_hashes
from typevote.llm.words import WORD_PATTERN
from typevote.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, rows_at_most
from typevote.sources.store import stage_table

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  #: percent of words in repeated windows

#: Spread that a statistic may have in any group, added to what is measured. So a
#: statistic that nearly all texts share does not make the few others outliers.
FLOORS = {"word_length": 0.1, "symbols": 0.15, "lines": 0.25, "repeats": 0.4}

#: Share of a group that the estimates rest on, and rounds of choosing it.
CORE, ROUNDS = 0.75, 4

#: Rings of distance for each doubling of the squared distance.
RINGS = 8

#: Median, and the quantile beyond which a text is an outlier (1 in 100,000), of the
#: chi-squared distribution with four degrees of freedom.
CHI_MEDIAN, CHI_LIMIT = 3.357, 28.47

#: A group's estimates are drawn to those of its wider group as if so many texts had them.
WIDER_TEXTS = 50


def text_statistics(documents: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the column ``text``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_PATTERN))
    table = documents.select(
        *keys, word_hashes("text").alias("words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"))
    counts = ("word_chars", "n_symbols")
    table = table.select(
        *keys, *counts, F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        selected_hashes("words", range(REPEAT_WORDS)).alias("windows"))
    counts += ("n_words", "n_dup_lines")

    # Only texts with a repeated window sort theirs: equal windows become neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    table = table.select(*keys, *counts, F.when(repeats, F.array_sort(F.transform(
        "windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))).alias("sorted"))
    none = F.array().cast("array<int>")
    table = table.select(*keys, *counts, F.when(F.col("sorted").isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.zip_with(
        F.slice("sorted", 1, F.size("sorted") - 1), F.slice("sorted", 2, F.size("sorted") - 1),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(none)))))).alias("at"))
    covered = F.aggregate(F.zip_with(
        F.slice("at", 1, F.size("at") - 1), F.slice("at", 2, F.size("at") - 1),
        lambda a, b: F.least(F.lit(REPEAT_WORDS), b - a)), F.lit(REPEAT_WORDS), lambda total, n: total + n)
    return table.select(*keys, *counts, F.when(F.col("at").isNotNull(), covered).otherwise(0).cast("long").alias("n_repeat_words"))


def _inverse_factor(size: int) -> dict[tuple[int, int], Column]:
    """Expressions for the inverse of the Cholesky factor of the covariances ``c_i_j``, row by row.

    Entries are columns ``f_i_j`` of earlier selects, so each is computed once.
    """
    factor = {}
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}")
            for k in range(j):
                rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
            factor[i, j] = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"f_{j}_{j}")
    return factor


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the centre ``m_i`` under the Cholesky factor ``f_i_j``."""
    steps: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, step in enumerate(steps):
            rest = rest - F.col(f"f_{i}_{j}") * step
        steps.append(rest / F.col(f"f_{i}_{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def _factored(model: DataFrame, size: int) -> DataFrame:
    """Replace the covariances of each group by the Cholesky factor that :func:`_distance` reads."""
    for (i, j), entry in _inverse_factor(size).items():
        model = model.withColumn(f"f_{i}_{j}", entry)
    return model.drop(*[c for c in model.columns if c.startswith("c_")], "texts")


def _drawn(estimates: DataFrame, levels: int) -> DataFrame:
    """Estimates of groups drawn to those of their wider groups, the more the fewer ``texts`` they rest on.

    ``estimates`` is a stored table; it is read once for each pair of levels.
    """
    values = [c for c in estimates.columns if c not in ("group", "texts")]
    drawn = [estimates.where(F.size("group") == 0)]
    own = F.col("texts") / (F.col("texts") + F.lit(WIDER_TEXTS))
    for level in range(1, levels):
        wider = drawn[-1].select(F.col("group").alias("wider"), *[F.col(c).alias(f"wide_{c}") for c in values])
        groups = estimates.where(F.size("group") == level).withColumn("wider", F.slice("group", 1, level - 1))
        drawn.append(groups.join(wider, "wider").select(
            "group", "texts", *[(own * F.col(c) + (1 - own) * F.col(f"wide_{c}")).alias(c) for c in values]))
    return reduce(DataFrame.unionByName, drawn)


def _first_estimates(rows: DataFrame, floors: dict[str, float]) -> DataFrame:
    """Medians as centre ``m_i``, and variances ``c_i_i`` from the distance between quartiles."""
    quartiles = rows.groupBy("group").agg(F.count("*").alias("texts"), *[
        F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in floors])
    names = list(floors)
    return quartiles.select(
        "group", "texts", *[F.get(n, F.lit(1)).alias(f"m_{i}") for i, n in enumerate(names)],
        *[(((F.get(a, F.lit(2)) - F.get(a, F.lit(0))) * 0.7413) ** 2 + floors[a] ** 2 if a == b else F.lit(0.0)).alias(f"c_{i}_{j}")
          for (i, a), (j, b) in combinations_with_replacement(enumerate(names), 2)])


def _core_estimates(near: DataFrame, floors: dict[str, float]) -> DataFrame:
    """Centre and covariances of the nearest rows that make up the ``CORE`` share of every group.

    Rows are summed up by rings of nearly equal distance, whose sums then give those of
    the nearest rings. So one pass finds both the core and its estimates.
    """
    names = list(floors)
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    ring = F.floor(RINGS * F.log2(F.greatest("distance", F.lit(1e-6))))
    rings = near.groupBy("group", ring.alias("ring")).agg(
        F.count("*").alias("texts"), *[F.sum(n).alias(f"t_{i}") for i, n in enumerate(names)],
        *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"t_{i}_{j}") for i, j in pairs])
    group = Window.partitionBy("group")
    nearer = group.orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    rings = rings.withColumns({"nearer": F.coalesce(F.sum("texts").over(nearer), F.lit(0)), "all": F.sum("texts").over(group)})

    def mean(column: str) -> Column:
        return F.sum(column) / F.sum("texts")

    return rings.where(F.col("nearer") < CORE * F.col("all")).groupBy("group").agg(
        F.sum("texts").alias("texts"), *[mean(f"t_{i}").alias(f"m_{i}") for i in range(len(names))],
        *[(mean(f"t_{i}_{j}") - mean(f"t_{i}") * mean(f"t_{j}") + F.lit(floors[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
          for i, j in pairs])


def robust_distances(table: DataFrame, by: list[str], floors: dict[str, float]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row from the bulk of its group.

    ``floors`` names the statistics and their least spread. Centre and covariances are
    those of the ``CORE`` share of rows that gives the smallest covariance determinant:
    from medians on, each round takes the rows nearest to the last estimates. Distances
    are scaled to the median that normal data would have, never up.

    All rows are one group, those of equal first column ``by`` another, and so on; all
    are estimated at once. Each group's estimates are a mean of its own, weighted by its
    texts, and the wider group's, weighted as ``WIDER_TEXTS``. So a group of few texts is
    judged much like the wider one, and no single text more changes that at once. Null is
    a group like any other. Groups are only ever summed up, so their size does not matter.
    ``table`` is read once for each round and should be a stored one.
    """
    names, levels = list(floors), len(by) + 1
    # A group is the list of its values; its wider group's list is one shorter.
    own = F.array(*[F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in by]).cast("array<string>")
    rows = table.select(*names, own.alias("own")).select(
        *names, F.explode(F.array(*[F.slice("own", 1, level) for level in range(levels)])).alias("group"))

    found = stage_table(_first_estimates(rows, floors), "outlier-model")
    few = rows_at_most(found, DEFAULT_MAX_BROADCAST_ROWS) is not None

    def measured(rows: DataFrame) -> DataFrame:
        model = _factored(_drawn(found, levels), len(names))
        return rows.join(F.broadcast(model) if few else model, "group").withColumn("distance", _distance(names))

    for _ in range(ROUNDS):
        found = stage_table(_core_estimates(measured(rows), floors), "outlier-model")
    scales = stage_table(measured(rows).groupBy("group").agg(F.count("*").alias("texts"), F.log(F.greatest(
        F.lit(1.0), F.percentile_approx("distance", 0.5) / CHI_MEDIAN)).alias("log_scale")), "outlier-scales")
    scales = _drawn(scales, levels).drop("texts")
    near = measured(table.withColumn("group", own)).join(F.broadcast(scales) if few else scales, "group")
    return near.select(*table.columns, (F.col("distance") / F.exp("log_scale")).alias("distance"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics of every document, ``base_failed`` and ``kept``.

    Needs ``doc_id, text, lang`` and ``source``. A text fails the base rules with fewer
    than ``LEAST_WORDS`` words, or with more than ``MOST_REPEATED`` percent of them in
    repeated windows of ``REPEAT_WORDS``. Of the others, those go whose word length,
    symbols, repeated lines and repeated words, on logarithmic scales, lie far outside
    what is usual for their language and source; the fewer texts these have, the more
    counts what is usual for the language and for all texts (see :func:`robust_distances`). A null
    language or source is a group like any other; a null text has no words. One row is
    returned for each input row, without any further columns of the input.
    """
    table = stage_table(text_statistics(documents, "doc_id", "lang", "source"), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    table = table.withColumn("base_failed", failed)
    share = {"symbols": "n_symbols", "repeats": "n_repeat_words"}
    vectors = table.where(~failed).withColumns({
        "word_length": F.log(F.col("word_chars") / F.col("n_words")), "lines": F.log1p("n_dup_lines"),
        **{name: F.log1p(10 * F.col(c) / F.col("n_words")) for name, c in share.items()}})
    judged = robust_distances(vectors, ["lang", "source"], FLOORS)
    judged = judged.withColumn("kept", F.col("distance") <= CHI_LIMIT).drop(*FLOORS)
    return judged.unionByName(table.where(failed).withColumns({"kept": F.lit(False), "distance": F.lit(None).cast("double")}))
