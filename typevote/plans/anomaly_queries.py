"""Signs of wrong types and links over a table folder, with SQL that restates each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typevote.operators import anomalies
from typevote.operators.stats import predicate_frequencies
from typevote.plans import catalog
from typevote.plans.graph_sql import graph_cte
from typevote.plans.infer import infer_from_statistics
from typevote.plans.inference_queries import graph_statistics


def type_hierarchy_consistency(spark: SparkSession, folder: str) -> DataFrame:
    stats = graph_statistics(spark, folder)
    return anomalies.type_hierarchy_consistency(infer_from_statistics(stats), stats.types)


def predicate_type_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.predicate_type_confusion(predicate_frequencies(catalog.edges(spark, folder), "both"),
                                              catalog.types(spark, folder))


def doubtful_assertions(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.doubtful_assertions(graph_statistics(spark, folder))


def implausible_edges(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.implausible_edges(graph_statistics(spark, folder))


TYPE_HIERARCHY_CONSISTENCY_SQL = graph_cte() + """,
D AS (SELECT DISTINCT resource, type FROM T WHERE resource IN (
  SELECT resource FROM T GROUP BY resource HAVING count(DISTINCT type) > 1)),
ONE AS (SELECT type, count(*) AS n FROM D GROUP BY type),
SUPERS AS (SELECT a.type, b.type AS super FROM D a JOIN D b ON a.resource = b.resource AND a.type != b.type
  GROUP BY a.type, b.type
  HAVING count(*) / (SELECT n FROM ONE WHERE ONE.type = a.type) >= 0.9
     AND count(*) / (SELECT n FROM ONE WHERE ONE.type = b.type) < 0.9),
A AS (SELECT * FROM SCORES_U WHERE round(score, 9) >= 0.7)
SELECT A.resource, A.type, any_value(A.score) AS score, list(super ORDER BY super) AS missing_superclasses
FROM A JOIN SUPERS ON A.type = SUPERS.type
WHERE NOT EXISTS (SELECT 1 FROM A other WHERE other.resource = A.resource AND other.type = super)
GROUP BY A.resource, A.type"""

PREDICATE_TYPE_CONFUSION_SQL = graph_cte() + """,
D AS (SELECT DISTINCT resource, type FROM T),
P AS (SELECT TF.predicate, TF.outin, a.type AS type_a, b.type AS type_b, TF.resource, TF.tf
  FROM TF JOIN D a ON a.resource = TF.resource JOIN D b ON b.resource = TF.resource AND a.type < b.type),
G AS (SELECT predicate, outin, type_a, type_b, CAST(sum(tf) AS BIGINT) AS edges, count(*) AS resources,
  first(resource ORDER BY tf DESC, resource) AS hub, max(tf) AS hub_edges FROM P GROUP BY ALL)
SELECT predicate, outin, CAST(row_number() OVER (PARTITION BY predicate, outin ORDER BY edges DESC, type_a, type_b) AS INT) AS rank,
  type_a, type_b, edges, resources, hub, hub_edges FROM G"""

DOUBTFUL_ASSERTIONS_SQL = graph_cte() + """,
D AS (SELECT resource, type, count(*) AS assertions FROM T GROUP BY ALL)
SELECT R.resource, R.type, R.score, probability, assertions
FROM RAW_ALL R JOIN D USING (resource, type) JOIN PRIORS USING (type)
WHERE round(R.score, 9) < 0.05 AND round(R.score, 9) < round(probability, 9)"""

IMPLAUSIBLE_EDGES_SQL = graph_cte() + """,
ODD AS (SELECT predicate, outin, type FROM DIST JOIN PRIORS USING (type)
  WHERE round(percentage, 9) < 0.05 AND round(percentage, 9) < round(probability, 9)),
G AS (SELECT subject, predicate, object, count(*) AS edges FROM E GROUP BY ALL),
B AS (SELECT *, 0 AS outin, subject AS resource FROM G UNION ALL SELECT *, 1, object FROM G)
SELECT subject, B.predicate, object, B.outin, edges, list(DISTINCT T.type ORDER BY T.type) AS odd_types
FROM B JOIN T ON T.resource = B.resource JOIN ODD ON ODD.predicate = B.predicate AND ODD.outin = B.outin AND ODD.type = T.type
GROUP BY subject, B.predicate, object, B.outin, edges"""
