"""Written tables: staging intermediate results and storing statistics.

Staging writes a DataFrame as Parquet under the shared checkpoint folder and
reads it back. That cuts the lineage (a lost executor costs one re-read, not a
recomputation from raw edges), lets every later use share one computation, and
gives the planner the real size of small tables.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import DataFrame, SparkSession

from typevote.session import scratch_path
from typevote.sources import fs

_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("typevote_staging", default=None)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    scope = _SCOPE.get()
    if scope is not None:
        scope.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def staging_scope(spark: SparkSession):
    """Remove, when the block ends, the folders that :func:`stage_table` made inside it.

    For jobs that write their results and return only what they read back from
    those results, so nothing returned depends on a staged table.
    """
    made: list[str] = []
    token = _SCOPE.set(made)
    try:
        yield made
    finally:
        _SCOPE.reset(token)
        for path in made:
            fs.delete(spark, path)


def save_tables(tables: dict[str, DataFrame], path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write each table to ``<path>/<name>``; a second save replaces the first."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/{name}")


def load_tables(spark: SparkSession, path: str, schemas: dict[str, str],
                by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Stored tables by name; ``schemas`` has the columns of each besides the (string) ``by`` columns.

    The columns are named because a partitioned table without rows has no file to tell them.
    """
    first = "".join(f"{c} string, " for c in by)
    return {name: spark.read.schema(first + columns).parquet(f"{path.rstrip('/')}/{name}")
            for name, columns in schemas.items()}


def save_statistics(stats, path: str) -> None:
    """Store the seven statistics tables under ``path``; partitioned by the ``by`` columns."""
    from typevote.operators.stats import with_md5

    tables = stats.tables()
    tables["resources"] = with_md5(tables["resources"], "resource")
    tables["untyped"] = with_md5(tables["untyped"], "resource")
    save_tables(tables, path, partition_by=tuple(stats.by))


def load_statistics(spark: SparkSession, path: str, by: tuple[str, ...] = ()):
    """Statistics read back from :func:`save_statistics`, ready for scoring alone."""
    from typevote.operators.stats import Statistics

    return Statistics.from_tables(load_tables(spark, path, Statistics.SCHEMAS, tuple(by)), by)


# Run-versioned tables: each run writes its rows to its own folder, then records
# the datasets it covers in a manifest. Readers take, per dataset, the rows of the
# latest run that covered it, so a rerun replaces a dataset's rows (even with no
# rows at all) without deleting anything, and a run that fails before its
# manifest entry leaves the table as it was.

def write_run(df: DataFrame, root: str, run: int, covered: list[str], column: str = "dataset") -> None:
    spark = df.sparkSession
    root = root.rstrip("/")
    df.write.mode("overwrite").partitionBy(column).parquet(f"{root}/rows/run={run}")
    manifest = spark.createDataFrame([(str(d), int(run)) for d in covered], f"{column} string, run bigint")
    manifest.write.mode("append").parquet(f"{root}/runs")


def read_run(spark: SparkSession, root: str, run: int, schema: str) -> DataFrame:
    """The rows that one run wrote; ``schema`` names the data columns, then the dataset column."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/rows/run={run}")


def read_latest(spark: SparkSession, root: str, column: str = "dataset", schema: str | None = None) -> DataFrame:
    """Per dataset, the rows of the latest run that covered it.

    ``schema`` (data columns, then ``run bigint`` and the dataset column) lets a
    table whose runs wrote no rows at all be read.
    """
    from pyspark.sql import functions as F

    root = root.rstrip("/")
    latest = spark.read.parquet(f"{root}/runs").groupBy(column).agg(F.max("run").alias("run"))
    reader = spark.read.option("basePath", f"{root}/rows")
    if schema:
        reader = reader.schema(schema)
    rows = reader.parquet(f"{root}/rows")
    # One manifest row per dataset: broadcasting it is bounded by the dataset count.
    return rows.join(F.broadcast(latest), [column, "run"], "left_semi").drop("run")
