"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every gridflux job relies on: UTC wall clock for date arithmetic,
# adaptive execution for join strategy, partition coalescing and skew splits
# (in joins and in the rebalanced partitions of table writes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridflux",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the gridflux defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and checkpoints.

    Written tables (stage outputs, vintages, stream checkpoints) live below it
    so every executor sees them and a lost executor loses nothing.  It is the
    session's checkpoint folder (``spark.checkpoint.dir``); when none is set,
    a folder below the SQL warehouse, which is shared storage on a cluster,
    becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_gridflux_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/gridflux/{name}/{uuid.uuid4().hex}"
