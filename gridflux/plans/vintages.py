"""Published forecast vintages: publishing, retention, audit and consolidation.

A vintage row is keyed by (valid_day, published, forecast_model, region,
sector).  The table is partitioned by ``published`` so a publication run
touches one partition and retention drops whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.session import work_path
from gridflux.sources import sinks
from gridflux.sources.feeds import pick_per_key
from gridflux.sources.tables import read_table

VINTAGE_KEYS = ["valid_day", "published", "forecast_model", "region", "sector"]
VINTAGE_COLUMNS = [*VINTAGE_KEYS, "value_bcf", "written_at"]
# Rows of a complete publication: 30 days x 14 regions (13 and the Lower 48) x 4 sectors.
EXPECTED_PUBLICATION_ROWS = 30 * 14 * 4
# Sectors of the consolidated outlook.
OUTLOOK_SECTORS = ["residential", "commercial", "industrial"]
LOWER_48 = "l48"


def vintage_batch(rows: DataFrame) -> DataFrame:
    """One row per vintage key, the latest write winning (ties to the higher
    row id); a null value is published as 0."""
    win = pick_per_key(rows, VINTAGE_KEYS, ["written_at", "row_id"],
                       ["value_bcf", "written_at"])
    return win.select(*VINTAGE_KEYS, F.coalesce(F.col("value_bcf"), F.lit(0.0))
                      .alias("value_bcf"), "written_at")


def publish_outlook(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Publish a batch into the vintage table at ``path``; matching keys are
    replaced, so publishing the same batch again changes nothing."""
    return sinks.replace_keys(spark, path, vintage_batch(rows), VINTAGE_KEYS,
                              ["published"]).select(*VINTAGE_COLUMNS)


def vintage_table(spark: SparkSession, base: str) -> DataFrame:
    """The vintage table as publishing all landed outlook rows defines it."""
    return vintage_batch(read_table(spark, base, "outlook_vintages"))


def publish_outlook_vintage(spark: SparkSession, base: str) -> DataFrame:
    """Publish the landed outlook rows as vintages and read the table back."""
    path = work_path(spark, "outlook_vintages")
    return publish_outlook(spark, path, read_table(spark, base, "outlook_vintages"))


def retain_latest_vintages(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Keep the ``n`` newest publications of the stored vintage table."""
    path = work_path(spark, "outlook_vintages")
    publish_outlook(spark, path, read_table(spark, base, "outlook_vintages"))
    kept = sinks.keep_latest_partitions(spark, path, "published", n)
    return kept.select(*VINTAGE_KEYS, "value_bcf")


def audit_vintages(table: DataFrame, expected_rows: int = EXPECTED_PUBLICATION_ROWS
                   ) -> DataFrame:
    """Rows, day span and completeness per model of the newest publication."""
    newest = table.agg(F.max("published").alias("published"))
    latest = table.join(newest, "published")
    out = latest.groupBy("published", "forecast_model").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("valid_day").alias("first_day"),
        F.max("valid_day").alias("last_day"))
    return out.select("published", "forecast_model", "row_count", "first_day", "last_day",
                      F.lit(expected_rows).cast("long").alias("expected_rows"),
                      (F.col("row_count") == expected_rows).alias("complete"))


def audit_latest_vintage(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the newest publication against the expected row count."""
    return audit_vintages(vintage_table(spark, base))


def latest_per_day(table: DataFrame) -> DataFrame:
    """Per forecast day and series, the row of the newest publication."""
    keys = ["valid_day", "forecast_model", "region", "sector"]
    return pick_per_key(table, keys, ["published"], ["published", "value_bcf"]) \
        .select(*keys, "published", "value_bcf")


def latest_vintage_per_day(spark: SparkSession, base: str) -> DataFrame:
    """The newest published value for each forecast day and series."""
    return latest_per_day(vintage_table(spark, base))


def consolidate(table: DataFrame, model: str = "hybrid") -> DataFrame:
    """Regional sector values of the model's newest publication with per-sector
    and all-sector Lower-48 daily totals (region, and sector, null)."""
    made = table.filter(F.col("forecast_model") == model)
    newest = made.agg(F.max("published").alias("published"))
    rows = made.filter(F.col("sector").isin(*OUTLOOK_SECTORS) & (F.col("region") != LOWER_48))
    rows = rows.join(newest, "published").select("valid_day", "sector", "region",
                                                 "value_bcf")
    sectors = rows.groupBy("valid_day", "sector").agg(F.sum("value_bcf").alias("value_bcf"))
    total = sectors.groupBy("valid_day").agg(F.sum("value_bcf").alias("value_bcf"))
    none = F.lit(None).cast("string")
    return (rows.unionByName(sectors.select("valid_day", "sector", none.alias("region"),
                                            "value_bcf"))
            .unionByName(total.select("valid_day", none.alias("sector"), none.alias("region"),
                                      "value_bcf")))


def consolidate_sector_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Newest hybrid publication rolled up to sector and all-sector L48 totals."""
    return consolidate(vintage_table(spark, base))
