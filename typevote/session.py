"""Spark session helpers: a tuned local session and the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; without it they raise an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "typevote",
                  shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and sensible defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(_DEFAULTS)
    if master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, or else the one that ``spark.checkpoint.dir`` names.

    Without either this is an error: a folder of one machine's own would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
