"""The statistics and scores written as plain SQL, straight from their definitions.

These common table expressions restate the computation of
:mod:`typevote.operators.stats` and :mod:`typevote.operators.inference` in
portable SQL (run by DuckDB in the tests) over the tables ``edge_rows`` and
``type_rows``. They join raw edges with raw assertions, as the definitions read,
instead of the pre-aggregated plan the Spark code uses, so the two derivations
check each other.
"""

from __future__ import annotations


def graph_cte(per_dataset: bool = False, min_score: float = 0.05, sources: str = "") -> str:
    """``WITH`` clauses E, T, V, TC, PRIORS, TF, N, DIST, W, U, EV, EVU, SCORES_ALL, SCORES_U.

    ``sources`` may define ``edge_rows`` and ``type_rows`` as clauses of their
    own (ending in a comma) to run the same statistics over derived tables.
    """
    d = "dataset, " if per_dataset else ""

    def same(a: str, b: str) -> str:
        return f" AND {a}.dataset = {b}.dataset" if per_dataset else ""

    g = "dataset, " if per_dataset else ""
    if per_dataset:
        priors = """PRIORS AS (
  SELECT TC.dataset, TC.type, CAST(TC.type_count AS DOUBLE) / nullif(VN.n, 0) AS probability
  FROM TC LEFT JOIN (SELECT dataset, count(*) AS n FROM V GROUP BY dataset) VN USING (dataset)),"""
    else:
        priors = """PRIORS AS (
  SELECT type, CAST(type_count AS DOUBLE) / nullif((SELECT count(*) FROM V), 0) AS probability FROM TC),"""
    return f"""WITH {sources}
E AS (SELECT {d}subject, predicate, object FROM edge_rows
      WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
T AS (SELECT {d}resource, type FROM type_rows WHERE resource IS NOT NULL AND type IS NOT NULL),
V AS (SELECT {d}subject AS resource FROM E UNION SELECT {d}object FROM E),
TC AS (SELECT {d}type, CAST(count(*) AS BIGINT) AS type_count FROM T GROUP BY {g}type),
{priors}
TF AS (SELECT {d}subject AS resource, predicate, CAST(count(*) AS BIGINT) AS tf, 0 AS outin
       FROM E GROUP BY {g}subject, predicate
       UNION ALL
       SELECT {d}object AS resource, predicate, CAST(count(*) AS BIGINT) AS tf, 1 AS outin
       FROM E GROUP BY {g}object, predicate),
N AS (SELECT {d}predicate, count(*) AS n FROM E GROUP BY {g}predicate),
DIST AS (
  SELECT {'E.dataset, ' if per_dataset else ''}T.type, E.predicate, 0 AS outin, count(*) / any_value(N.n) AS percentage
  FROM E JOIN T ON E.subject = T.resource{same('E', 'T')}
         JOIN N ON N.predicate = E.predicate{same('E', 'N')}
  GROUP BY {'E.dataset, ' if per_dataset else ''}T.type, E.predicate
  UNION ALL
  SELECT {'E.dataset, ' if per_dataset else ''}T.type, E.predicate, 1 AS outin, count(*) / any_value(N.n) AS percentage
  FROM E JOIN T ON E.object = T.resource{same('E', 'T')}
         JOIN N ON N.predicate = E.predicate{same('E', 'N')}
  GROUP BY {'E.dataset, ' if per_dataset else ''}T.type, E.predicate),
W AS (SELECT {'DIST.dataset, ' if per_dataset else ''}predicate, outin,
             sum((percentage - probability) * (percentage - probability)) AS weight
      FROM DIST LEFT JOIN PRIORS USING ({g}type) GROUP BY {'DIST.dataset, ' if per_dataset else ''}predicate, outin),
U AS (SELECT {d}resource FROM V
      WHERE NOT EXISTS (SELECT 1 FROM T WHERE T.resource = V.resource{same('T', 'V')})),
EV AS (SELECT {'TF.dataset, ' if per_dataset else ''}TF.resource, TF.predicate, TF.outin, DIST.type, TF.tf,
              DIST.percentage, W.weight
       FROM TF JOIN DIST USING ({g}predicate, outin) JOIN W USING ({g}predicate, outin)),
EVU AS (SELECT * FROM EV WHERE EXISTS (SELECT 1 FROM U WHERE U.resource = EV.resource{same('U', 'EV')})),
RAW_ALL AS (SELECT {d}resource, type,
                   sum(tf * percentage * weight) / nullif(sum(tf * weight), 0) AS score
            FROM EV GROUP BY {g}resource, type),
SCORES_ALL AS (SELECT * FROM RAW_ALL WHERE score IS NOT NULL AND round(score, 9) >= {min_score}),
SCORES_U AS (SELECT * FROM SCORES_ALL S
              WHERE EXISTS (SELECT 1 FROM U WHERE U.resource = S.resource{same('U', 'S')}))
"""
