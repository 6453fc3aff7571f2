"""Multi-step jobs over a table folder: stored statistics, rescoring, export, propagation.

Functions take ``(spark, folder)`` and write under a fresh folder in the shared
checkpoint folder; each returns what the job stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typevote.operators.stats import Statistics
from typevote.operators.url_lists import url_rule_hits as rule_hits
from typevote.plans import catalog, jobs, publishing
from typevote.plans.graph_sql import graph_cte
from typevote.plans.inference_queries import graph_statistics, type_scores
from typevote.plans.ingest_queries import decode_sql, triple_line_sql
from typevote.session import scratch_path
from typevote.sources.store import load_tables, save_statistics


def statistics_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save the statistics twice to one place and count each table read back."""
    path = scratch_path(spark, "statistics")
    stats = graph_statistics(spark, folder)
    save_statistics(stats, path)
    save_statistics(stats, path)
    stored = load_tables(spark, path, Statistics.SCHEMAS, stats.by)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def rescore_from_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 stores per-dataset statistics; run 2 rescores every resource from them alone."""
    stats_path = scratch_path(spark, "statistics")
    jobs.store_statistics(catalog.table(spark, folder, "edge_rows"), catalog.table(spark, folder, "type_rows"),
                          stats_path)
    return jobs.rescore_from_statistics(spark, stats_path, scratch_path(spark, "rescored"))


def infer_all_datasets_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.infer_all_datasets(catalog.table(spark, folder, "edge_rows"), catalog.table(spark, folder, "type_rows"),
                                   scratch_path(spark, "triples"))


def complete_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset's asserted and inferred types, as a table and as triples."""
    return jobs.publish_complete_types(catalog.table(spark, folder, "edge_rows"),
                                       catalog.table(spark, folder, "type_rows"), scratch_path(spark, "complete-types"))


def iterative_type_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.iterative_type_propagation(catalog.table(spark, folder, "edge_rows"),
                                           catalog.table(spark, folder, "type_rows"))


def publish_at_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Types of untyped resources from the lowest threshold per type that keeps 95% of them right."""
    return publishing.publish_at_precision(type_scores(spark, folder), catalog.table(spark, folder, "held_out_types"),
                                           scratch_path(spark, "published"))


def repair_and_infer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Types inferred from repaired rows, which are stored beside the unusable ones."""
    return publishing.repair_and_infer(catalog.table(spark, folder, "edge_rows"), catalog.table(spark, folder, "type_rows"),
                                       scratch_path(spark, "repaired"))


def url_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and hosts that each rule of the URL list decides."""
    return rule_hits(catalog.table(spark, folder, "pages"), catalog.table(spark, folder, "url_rules"))


STATISTICS_STORE_SQL = graph_cte() + """
SELECT 'type_counts' AS "table", count(*) AS rows FROM TC
UNION ALL SELECT 'priors', count(*) FROM PRIORS
UNION ALL SELECT 'tf', count(*) FROM TF
UNION ALL SELECT 'distribution', count(*) FROM DIST
UNION ALL SELECT 'weights', count(*) FROM W
UNION ALL SELECT 'resources', count(*) FROM V
UNION ALL SELECT 'untyped', count(*) FROM U"""

RESCORE_FROM_STATISTICS_JOB_SQL = graph_cte(per_dataset=True) + """
SELECT S.dataset, S.resource, S.type, S.score,
       EXISTS (SELECT 1 FROM U WHERE U.dataset = S.dataset AND U.resource = S.resource) AS untyped
FROM SCORES_ALL S"""

INFER_ALL_DATASETS_JOB_SQL = graph_cte(per_dataset=True) + f"""
SELECT dataset, {triple_line_sql('resource', 'type')} AS line FROM SCORES_U WHERE round(score, 9) >= 0.7"""

COMPLETE_TYPES_JOB_SQL = graph_cte(per_dataset=True) + f"""
SELECT dataset, resource, type, origin, score, {triple_line_sql('resource', 'type')} AS line FROM (
  SELECT DISTINCT dataset, resource, type, 'asserted' AS origin, CAST(NULL AS DOUBLE) AS score FROM T
  UNION ALL SELECT dataset, resource, type, 'inferred', score FROM SCORES_U WHERE round(score, 9) >= 0.7)"""


PUBLISH_AT_PRECISION_JOB_SQL = graph_cte() + f""",
S AS (SELECT resource, type, score, round(score, 9) AS level FROM SCORES_U),
H AS (SELECT DISTINCT resource, type FROM held_out_types),
K AS (SELECT S.type, S.level, H.type IS NOT NULL AS good FROM S LEFT JOIN H USING (resource, type)
  WHERE resource IN (SELECT resource FROM H) AND md5(resource)[1] IN ('0', '2', '4', '6', '8', 'a', 'c', 'e')),
C AS (SELECT type, k / 20.0::DOUBLE AS threshold FROM K JOIN range(1, 21) r(k) ON level >= k / 20.0::DOUBLE
  GROUP BY type, k HAVING 100 * count(*) FILTER (good) >= 95 * count(*))
SELECT resource, type, score, threshold, {triple_line_sql('resource', 'type')} AS line
FROM S JOIN (SELECT type, min(threshold) AS threshold FROM C GROUP BY type) USING (type) WHERE level >= threshold"""


def _repaired_sql(term: str) -> str:
    return f"nullif(regexp_replace({decode_sql(term)}, '^[\\t-\\r ]+|[\\t-\\r ]+$', '', 'g'), '') AS {term}"


REPAIR_AND_INFER_JOB_SQL = graph_cte(per_dataset=True, sources=f"""
edge_rows AS (SELECT DISTINCT dataset, {_repaired_sql('subject')}, {_repaired_sql('predicate')}, {_repaired_sql('object')} FROM main.edge_rows),
type_rows AS (SELECT DISTINCT dataset, {_repaired_sql('resource')}, {_repaired_sql('type')} FROM main.type_rows),""") + """
SELECT dataset, resource, type, score FROM SCORES_U WHERE round(score, 9) >= 0.7"""

URL_RULE_HITS_SQL = """
WITH P AS (SELECT url, address, regexp_extract(address, '^[^/?#:]*') AS host FROM (
  SELECT lower(url) AS url, CASE WHEN contains(url, '://') THEN lower(url)[strpos(url, '://') + 3:] ELSE lower(url) END AS address
  FROM pages WHERE url IS NOT NULL)),
R AS (SELECT rule_id, kind, lower(trim(pattern)) AS pattern FROM url_rules WHERE trim(pattern) <> ''),
D AS (SELECT url, host, (SELECT min(rule_id) FROM R WHERE CASE kind WHEN 'domain' THEN host = pattern OR ends_with(host, '.' || pattern)
  WHEN 'prefix' THEN starts_with(address, pattern) WHEN 'word' THEN contains(url, pattern) ELSE false END) AS rule_id FROM P)
SELECT r.rule_id, count(D.rule_id) AS pages, count(DISTINCT D.host) AS hosts FROM url_rules r LEFT JOIN D USING (rule_id) GROUP BY r.rule_id"""
