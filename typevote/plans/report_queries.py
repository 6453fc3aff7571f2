"""Reports, quality checks, evaluation and approximate counts over a table folder.

Functions take ``(spark, folder)``. Score reports use the merged graph (all
datasets as one) unless they are per dataset by nature. The ``*_SQL`` constants
restate exact results in SQL over the same tables; approximate reports have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typevote.operators import approx, reports, shape
from typevote.operators.graph import graph_types
from typevote.operators.inference import score_resources
from typevote.plans import catalog, evaluation
from typevote.plans.graph_sql import graph_cte
from typevote.plans.infer import infer_from_statistics, score_all
from typevote.plans.inference_queries import graph_statistics
from typevote.sources.store import stage_table
from typevote.plans.ingest_queries import decode_sql

PER_DATASET = ("dataset",)


def _per_dataset(spark: SparkSession, folder: str):
    return graph_statistics(spark, folder, PER_DATASET)


def missing_types_of_typed(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.missing_types_of_typed(s, score_all(s, flagged=True), s.types)


def untyped_without_votes(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.untyped_without_votes(s, score_resources(s, targets=s.untyped))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.threshold_sweep(score_resources(s, targets=s.untyped))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.score_histogram(score_all(s, flagged=True))


def top_types_per_predicate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_types_per_predicate(graph_statistics(spark, folder).distribution)


def predicate_weight_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.predicate_weight_ranking(graph_statistics(spark, folder).weights)


def top_type_per_resource(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_type_per_resource(infer_from_statistics(graph_statistics(spark, folder)))


def inferred_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.inferred_type_counts(s.types, infer_from_statistics(s))


def score_explanation(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    return reports.score_explanation(infer_from_statistics(s), s)


def inference_coverage_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: untyped resources and how many got votes, scores and accepted types."""
    s = _per_dataset(spark, folder)
    # The scores feed two counts; staging them computes the votes once.
    return reports.inference_coverage(s, stage_table(score_resources(s, targets=s.untyped), "untyped-scores"))


def predicate_inference_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per predicate end: how many edges touch untyped resources and how many of those gained a type."""
    s = graph_statistics(spark, folder)
    return reports.predicate_inference_coverage(s, infer_from_statistics(s))


def duplicate_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    return shape.duplicate_edge_report(catalog.table(spark, folder, "edge_rows"))


def case_variant_resources(spark: SparkSession, folder: str) -> DataFrame:
    return shape.case_variant_resources(catalog.edges(spark, folder, PER_DATASET),
                                        catalog.types(spark, folder, PER_DATASET))


def escaped_spelling_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return shape.escaped_spelling_pairs(catalog.edges(spark, folder, PER_DATASET),
                                        catalog.types(spark, folder, PER_DATASET))


def external_object_report(spark: SparkSession, folder: str) -> DataFrame:
    return shape.external_object_report(catalog.edges(spark, folder, PER_DATASET),
                                        catalog.table(spark, folder, "datasets"))


def hub_resources(spark: SparkSession, folder: str) -> DataFrame:
    return shape.hub_resources(catalog.edges(spark, folder, PER_DATASET))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return shape.degree_histogram(catalog.edges(spark, folder, PER_DATASET))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return shape.dataset_summary(catalog.table(spark, folder, "edge_rows"), catalog.table(spark, folder, "type_rows"),
                                 graph_statistics(spark, folder, PER_DATASET, stage_model=False))


def predicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return shape.predicate_profile(_per_dataset(spark, folder))


def approx_resource_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_resource_counts(catalog.edges(spark, folder, PER_DATASET),
                                         catalog.types(spark, folder, PER_DATASET))


def approx_heavy_objects(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_objects(catalog.edges(spark, folder, PER_DATASET))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_score_quantiles(score_all(graph_statistics(spark, folder)))


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    s = graph_statistics(spark, folder)
    labels = graph_types(catalog.table(spark, folder, "held_out_types"))
    return evaluation.holdout_evaluation(infer_from_statistics(s), labels, s.untyped)


def threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    s = _per_dataset(spark, folder)
    scored = score_resources(s, targets=s.untyped)
    labels = (graph_types(catalog.table(spark, folder, "held_out_types"), PER_DATASET)
              .join(s.untyped, ["dataset", "resource"], "left_semi"))
    return evaluation.threshold_tuning(scored, labels)


def fold_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.fold_evaluation(catalog.edges(spark, folder), catalog.types(spark, folder))


_G = graph_cte()
_GD = graph_cte(per_dataset=True)
_ACC = ", ACC AS (SELECT resource, type, score FROM SCORES_U WHERE round(score, 9) >= 0.7)\n"

MISSING_TYPES_OF_TYPED_SQL = _G + """
SELECT resource, type, score FROM SCORES_ALL S
WHERE round(score, 9) >= 0.7
  AND NOT EXISTS (SELECT 1 FROM U WHERE U.resource = S.resource)
  AND NOT EXISTS (SELECT 1 FROM T WHERE T.resource = S.resource AND T.type = S.type)"""

UNTYPED_WITHOUT_VOTES_SQL = _G + """
SELECT resource,
       CASE WHEN EXISTS (SELECT 1 FROM EVU WHERE EVU.resource = U.resource) THEN 'no_score' ELSE 'no_votes' END
       AS reason
FROM U WHERE NOT EXISTS (SELECT 1 FROM SCORES_U S WHERE S.resource = U.resource)"""

THRESHOLD_SWEEP_SQL = _G + """, K AS (SELECT range AS k FROM range(1, 21))
SELECT k / 20 AS threshold,
       (SELECT count(*) FROM SCORES_U WHERE round(score, 9) >= k / 20) AS pairs,
       (SELECT count(DISTINCT resource) FROM SCORES_U WHERE round(score, 9) >= k / 20) AS resources
FROM K"""

SCORE_HISTOGRAM_SQL = _G + """
SELECT CAST(CASE WHEN floor(round(score, 9) * 20) = 20 THEN 19 ELSE floor(round(score, 9) * 20) END AS INTEGER)
       AS bin, count(*) AS pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM U WHERE U.resource = S.resource)) AS untyped_pairs,
       count(DISTINCT resource) AS resources
FROM SCORES_ALL S GROUP BY 1"""

TOP_TYPES_PER_PREDICATE_SQL = _G + """
SELECT predicate, outin, rank, type, percentage FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY predicate, outin ORDER BY percentage DESC, type) AS INTEGER)
         AS rank FROM DIST)
WHERE rank <= 3"""

PREDICATE_WEIGHT_RANKING_SQL = _G + """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, predicate, outin) AS INTEGER) AS rank,
       predicate, outin, weight, weight / nullif(sum(weight) OVER (), 0) AS share
FROM W"""

TOP_TYPE_PER_RESOURCE_SQL = _G + _ACC + """
SELECT resource, type, score, accepted FROM (
  SELECT *, row_number() OVER (PARTITION BY resource ORDER BY round(score, 9) DESC, type) AS rn,
         count(*) OVER (PARTITION BY resource) AS accepted
  FROM ACC)
WHERE rn = 1"""

INFERRED_TYPE_COUNTS_SQL = _G + _ACC + """
, A AS (SELECT type, count(DISTINCT resource) AS asserted FROM T GROUP BY type)
, I AS (SELECT type, count(*) AS inferred FROM ACC GROUP BY type)
SELECT type, coalesce(asserted, 0) AS asserted, coalesce(inferred, 0) AS inferred,
       CAST(coalesce(inferred, 0) AS DOUBLE) / nullif(coalesce(asserted, 0), 0) AS growth
FROM A FULL JOIN I USING (type)"""

SCORE_EXPLANATION_SQL = _G + _ACC + """
SELECT E.resource, E.predicate, E.outin, E.type, E.tf, E.percentage, E.weight,
       E.tf * E.weight / sum(E.tf * E.weight) OVER (PARTITION BY E.resource, E.type) AS share
FROM EVU E JOIN ACC USING (resource, type)"""

DUPLICATE_EDGE_REPORT_SQL = """
WITH D AS (SELECT dataset, count(*) AS distinct_edges FROM (
             SELECT DISTINCT dataset, subject, predicate, object FROM edge_rows WHERE object IS NOT NULL)
           GROUP BY dataset),
     R AS (SELECT dataset, count(*) AS rows, count(*) FILTER (WHERE object IS NULL) AS null_objects
           FROM edge_rows GROUP BY dataset)
SELECT dataset, rows, null_objects, coalesce(distinct_edges, 0) AS distinct_edges,
       rows - null_objects - coalesce(distinct_edges, 0) AS repeated_rows
FROM R LEFT JOIN D USING (dataset)"""

CASE_VARIANT_RESOURCES_SQL = _GD + """
, S AS (SELECT DISTINCT dataset, resource FROM V)
, TY AS (SELECT DISTINCT dataset, resource FROM T)
SELECT S.dataset, lower(S.resource) AS folded, list_sort(list(S.resource)) AS variants,
       count(TY.resource) AS typed
FROM S LEFT JOIN TY ON TY.dataset = S.dataset AND TY.resource = S.resource
GROUP BY S.dataset, lower(S.resource) HAVING count(*) >= 2"""

_ESC = "regexp_matches(s, '\\\\u[0-9A-Fa-f]{4}')"


ESCAPED_SPELLING_PAIRS_SQL = _GD + f"""
, SP AS (SELECT DISTINCT dataset, s FROM (SELECT dataset, subject AS s FROM E UNION ALL
                                          SELECT dataset, object FROM E UNION ALL SELECT dataset, resource FROM T))
, C AS (SELECT dataset, s AS escaped, {decode_sql('s')} AS decoded FROM SP WHERE {_ESC})
SELECT C.dataset, C.escaped, C.decoded,
       (SELECT count(*) FROM E WHERE E.dataset = C.dataset AND (E.subject = C.escaped OR E.object = C.escaped))
       AS edge_rows,
       (SELECT count(*) FROM T WHERE T.dataset = C.dataset AND T.resource = C.escaped) AS type_rows
FROM C WHERE EXISTS (SELECT 1 FROM SP WHERE SP.dataset = C.dataset AND SP.s = C.decoded)"""

EXTERNAL_OBJECT_REPORT_SQL = _GD + """
SELECT E.dataset, regexp_extract(object, '^.*?://([^/]*)', 1) AS host, count(*) AS edges,
       count(DISTINCT object) AS objects
FROM E LEFT JOIN datasets D ON D.dataset = E.dataset
WHERE NOT coalesce(starts_with(E.object, D.resource_namespace), false)
GROUP BY 1, 2"""

_DEG = """, DEG AS (
  SELECT dataset, resource, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree,
         CAST(sum(o) + sum(i) AS BIGINT) AS degree
  FROM (SELECT dataset, subject AS resource, 1 AS o, 0 AS i FROM E
        UNION ALL SELECT dataset, object, 0, 1 FROM E)
  GROUP BY dataset, resource)
"""

HUB_RESOURCES_SQL = _GD + _DEG + """
SELECT dataset, rank, resource, degree, out_degree, in_degree FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY degree DESC, resource) AS INTEGER) AS rank
  FROM DEG)
WHERE rank <= 20"""

DEGREE_HISTOGRAM_SQL = _GD + _DEG + """
SELECT dataset, CAST(floor(log2(degree)) AS INTEGER) AS bucket, count(*) AS resources,
       CAST(sum(degree) AS BIGINT) AS degree_sum
FROM DEG GROUP BY 1, 2"""

DATASET_SUMMARY_SQL = _GD + """
, DS AS (SELECT dataset FROM edge_rows UNION SELECT dataset FROM type_rows)
SELECT d.dataset,
  (SELECT count(*) FROM E WHERE E.dataset = d.dataset) AS edges,
  (SELECT count(*) FROM V WHERE V.dataset = d.dataset) AS resources,
  (SELECT count(*) FROM U WHERE U.dataset = d.dataset) AS untyped,
  (SELECT count(*) FROM T WHERE T.dataset = d.dataset) AS assertions,
  (SELECT count(DISTINCT resource) FROM T WHERE T.dataset = d.dataset
     AND NOT EXISTS (SELECT 1 FROM V WHERE V.dataset = T.dataset AND V.resource = T.resource)) AS typed_outside,
  (SELECT count(DISTINCT type) FROM T WHERE T.dataset = d.dataset) AS types,
  (SELECT count(DISTINCT predicate) FROM E WHERE E.dataset = d.dataset) AS predicates
FROM DS d"""

PREDICATE_PROFILE_SQL = _GD + """
, TYR AS (SELECT DISTINCT dataset, resource FROM T)
, P AS (
  SELECT E.dataset, E.predicate, count(*) AS edges, count(DISTINCT E.subject) AS subjects,
         count(DISTINCT E.object) AS objects,
         count(ts.resource) / count(*) AS typed_subject_share,
         count(tob.resource) / count(*) AS typed_object_share
  FROM E LEFT JOIN TYR ts ON ts.dataset = E.dataset AND ts.resource = E.subject
         LEFT JOIN TYR tob ON tob.dataset = E.dataset AND tob.resource = E.object
  GROUP BY E.dataset, E.predicate)
SELECT P.*, wo.weight AS weight_out, wi.weight AS weight_in
FROM P LEFT JOIN W wo ON wo.dataset = P.dataset AND wo.predicate = P.predicate AND wo.outin = 0
       LEFT JOIN W wi ON wi.dataset = P.dataset AND wi.predicate = P.predicate AND wi.outin = 1"""

HOLDOUT_EVALUATION_SQL = _G + _ACC + """
, LAB AS (SELECT resource, type FROM held_out_types H
          WHERE resource IS NOT NULL AND type IS NOT NULL
            AND EXISTS (SELECT 1 FROM U WHERE U.resource = H.resource))
, P AS (SELECT type, count(*) AS predicted,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM LAB WHERE LAB.resource = ACC.resource
                                              AND LAB.type = ACC.type)) AS correct
        FROM ACC GROUP BY type)
, L AS (SELECT type, count(*) AS labelled FROM LAB GROUP BY type)
SELECT type, coalesce(predicted, 0) AS predicted, coalesce(correct, 0) AS correct,
       coalesce(labelled, 0) AS labelled,
       CAST(coalesce(correct, 0) AS DOUBLE) / nullif(coalesce(predicted, 0), 0) AS precision,
       CAST(coalesce(correct, 0) AS DOUBLE) / nullif(coalesce(labelled, 0), 0) AS recall
FROM P FULL JOIN L USING (type)"""

THRESHOLD_TUNING_SQL = _GD + """
, LAB AS (SELECT DISTINCT dataset, resource, type FROM held_out_types H
          WHERE EXISTS (SELECT 1 FROM U WHERE U.dataset = H.dataset AND U.resource = H.resource))
, LC AS (SELECT dataset, count(*) AS n FROM LAB GROUP BY dataset)
, K AS (SELECT range AS k FROM range(1, 20))
, G AS (
  SELECT LC.dataset, K.k, LC.n,
    (SELECT count(*) FROM SCORES_U S WHERE S.dataset = LC.dataset AND round(S.score, 9) >= K.k / 20) AS pred,
    (SELECT count(*) FROM SCORES_U S WHERE S.dataset = LC.dataset AND round(S.score, 9) >= K.k / 20
       AND EXISTS (SELECT 1 FROM LAB WHERE LAB.dataset = S.dataset AND LAB.resource = S.resource
                   AND LAB.type = S.type)) AS corr
  FROM LC CROSS JOIN K)
, M AS (SELECT dataset, k / 20 AS threshold, coalesce(corr / nullif(pred, 0), 0) AS p,
               coalesce(corr / nullif(n, 0), 0) AS r FROM G)
SELECT dataset, threshold, p AS precision, r AS recall, f1 FROM (
  SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM M)
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY f1 DESC, threshold DESC) = 1"""


INFERENCE_COVERAGE_BY_DATASET_SQL = _GD + """
SELECT d.dataset,
  (SELECT count(*) FROM U WHERE U.dataset = d.dataset) AS untyped,
  (SELECT count(DISTINCT resource) FROM EVU WHERE EVU.dataset = d.dataset) AS voted,
  (SELECT count(DISTINCT resource) FROM SCORES_U S WHERE S.dataset = d.dataset) AS scored,
  (SELECT count(DISTINCT resource) FROM SCORES_U S WHERE S.dataset = d.dataset AND round(score, 9) >= 0.7)
    AS accepted_resources,
  (SELECT count(*) FROM SCORES_U S WHERE S.dataset = d.dataset AND round(score, 9) >= 0.7) AS accepted_pairs
FROM (SELECT DISTINCT dataset FROM V) d"""

PREDICATE_INFERENCE_COVERAGE_SQL = _G + _ACC + """
, GAINED AS (SELECT DISTINCT resource FROM ACC)
SELECT TF.predicate, TF.outin, CAST(sum(tf) AS BIGINT) AS edges,
       CAST(sum(CASE WHEN U.resource IS NOT NULL THEN tf ELSE 0 END) AS BIGINT) AS untyped_edges,
       CAST(sum(CASE WHEN G.resource IS NOT NULL THEN tf ELSE 0 END) AS BIGINT) AS gained_edges,
       any_value(W.weight) AS weight
FROM TF LEFT JOIN U ON U.resource = TF.resource LEFT JOIN GAINED G ON G.resource = TF.resource
        LEFT JOIN W ON W.predicate = TF.predicate AND W.outin = TF.outin
GROUP BY TF.predicate, TF.outin"""
