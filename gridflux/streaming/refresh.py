"""Incremental refresh of the hourly tables from a landing folder, as a stream.

New and revised records are read with Structured Streaming from a folder of
landed Parquet files and applied batch by batch with ``foreachBatch``.  Each
batch is split at the settlement cutoff: settled hours are merged into the
hourly table (newest or first arrival wins, by landed time and record id),
unsettled hours are appended to a pending table and merged by a later run
whose cutoff covers them.  No watermark is used, because revisions of old
hours must still land.

The merge is order-independent and idempotent, so a stream restarted from its
checkpoint may replay its last batch without applying anything twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.sources import feeds, sinks


def settled_cutoff(as_of: date | str, zone: str, lag_days: int = 2, hour: int = 23
                   ) -> datetime:
    """The last settled UTC hour: ``hour``:00 wall time in ``zone`` on
    ``as_of - lag_days``, as a zone-free UTC timestamp.  ``zone`` may be an
    IANA name or a fixed offset like ``-07:00``."""
    day = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    day = day - timedelta(days=lag_days)
    if zone[:1] in "+-":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = zone[1:].split(":")
        tz = timezone(sign * timedelta(hours=int(hh), minutes=int(mm)))
    else:
        tz = ZoneInfo(zone)
    local = datetime(day.year, day.month, day.day, hour, tzinfo=tz)
    return local.astimezone(timezone.utc).replace(tzinfo=None)


def refresh_hourly(spark: SparkSession, landing: str, schema: str, table: str,
                   pending: str, checkpoint: str, cutoff: datetime,
                   parse: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                   newest: bool, files_per_batch: int = 100) -> DataFrame:
    """Apply every landed file not yet seen by ``checkpoint`` to ``table``.

    ``parse`` turns raw records into typed rows with ``ts``, ``landed_at`` and
    ``record_id``.  Pending rows of earlier runs that the new cutoff settles are
    merged first.  Returns the table as read back.
    """
    order = ["landed_at", "record_id"]
    limit = F.lit(cutoff).cast("timestamp_ntz")

    def apply(rows: DataFrame) -> None:
        rows = rows.withColumn("ts_month", F.trunc("ts", "month"))
        sinks.merge_latest(spark, table, rows, [*keys], order, ["ts_month"], newest)

    held = sinks.read_or_none(spark, pending)
    if held is not None:
        settled = held.filter(F.col("ts") <= limit)
        if not settled.isEmpty():
            apply(settled)

    def batch(df: DataFrame, epoch: int) -> None:
        rows = parse(df).persist()
        settled = rows.filter(F.col("ts") <= limit)
        if not settled.isEmpty():
            apply(settled)
        later = rows.filter(F.col("ts") > limit)
        if not later.isEmpty():
            later.write.mode("append").parquet(pending)
        rows.unpersist()

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = sinks.stored_table(spark, table)
    if stored is None:
        return parse(spark.createDataFrame([], schema))
    return stored.drop("ts_month")


FUEL_RECORD_SCHEMA = ("record_id bigint, period string, respondent string, region string, "
                      "fuel_type string, value string, value_units string, "
                      "landed_at timestamp_ntz")
DEMAND_RECORD_SCHEMA = ("record_id bigint, period string, respondent string, "
                        "respondent_name string, type string, type_name string, "
                        "value string, value_units string, landed_at timestamp_ntz")


def refresh_fuel_mix(spark: SparkSession, landing: str, table: str, pending: str,
                     checkpoint: str, as_of: str) -> DataFrame:
    """Fuel-mix refresh: newest revision wins; hours settle at 23:00 Denver time
    two days before ``as_of``."""
    cutoff = settled_cutoff(as_of, "America/Denver")
    return refresh_hourly(spark, landing, FUEL_RECORD_SCHEMA, table, pending, checkpoint,
                          cutoff, feeds.load_fuel_mix_rows, ["respondent", "fuel_type", "ts"],
                          newest=True)


def refresh_grid_demand(spark: SparkSession, landing: str, table: str, pending: str,
                        checkpoint: str, as_of: str) -> DataFrame:
    """Demand refresh: first arrival wins; hours settle at 23:00 UTC-7 two days
    before ``as_of``."""
    cutoff = settled_cutoff(as_of, "-07:00")
    return refresh_hourly(spark, landing, DEMAND_RECORD_SCHEMA, table, pending, checkpoint,
                          cutoff, feeds.load_grid_demand_rows, ["respondent", "type", "ts"],
                          newest=False)
