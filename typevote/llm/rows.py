"""Identity and order of document rows, for operators that join back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typevote.operators.joins import join_dimension

#: Rank of a row without an id: after all others.
LAST = (1 << 63) - 1


def packed_rows(documents: DataFrame, *extra: Column) -> DataFrame:
    """Columns ``row`` (all input columns), ``rank`` (order by id, null last), ``digest`` of the text, then ``extra``.

    Packing keeps input columns apart from an operator's own. Rows of equal id and
    text have the same key, so what is decided for one holds for all of them.
    """
    return documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
        F.xxhash64("text").alias("digest"), *extra)


def with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """Join :func:`packed_rows` to a stored table with lists for some of them, keeping one row of each ``rank`` and ``digest``.

    Only the keys are broadcast, if few. The lists may be of any length, so Spark picks
    their join by their size in bytes, when all other texts are gone.
    """
    keys = ["rank", "digest"]
    return join_dimension(texts, lists.select(*keys), keys, "left_semi").join(lists, keys).dropDuplicates(keys)
