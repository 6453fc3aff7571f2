"""The graph as inference sees it: two bags of rows, edges and type assertions.

``by`` names partition columns (for example ``("dataset",)``). Every keyed
operator carries them through its group and join keys, so one job computes
independent statistics for each partition and no statistic crosses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


By = Sequence[str]


def cols(by: By, *names: str) -> list[str]:
    """Partition columns followed by the given column names."""
    return [*by, *names]


def not_null(*names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def graph_edges(edge_rows: DataFrame, by: By = ()) -> DataFrame:
    """E: edge rows with all three terms present. Repeated rows are kept."""
    keep = cols(by, "subject", "predicate", "object")
    return edge_rows.select(*keep).where(not_null(*keep))


def graph_types(type_rows: DataFrame, by: By = ()) -> DataFrame:
    """T: type assertions with both terms present. Repeated rows are kept."""
    keep = cols(by, "resource", "type")
    return type_rows.select(*keep).where(not_null(*keep))
