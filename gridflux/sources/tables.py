"""Reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``.

    Column pruning and filter pushdown reach the scan because callers only
    ``select``/``filter`` on the returned frame.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
