"""Gas burnt for power: what each day's publication knew, and how it was revised."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.operators.common import dealt
from gridflux.plans import gas, grid
from gridflux.session import work_path
from gridflux.sources import feeds, sinks
from gridflux.sources.tables import read_table

#: MMcf of gas that a typical plant burns for one MWh.
MMCF_PER_MWH = 0.0072
#: A day is published once it is so many days old.
SETTLED_DAYS = 2


def hourly_burn(fuel_mix: DataFrame, *kept: str) -> DataFrame:
    """(``kept``, respondent, region, ts, mmcf) estimated from the output of gas plants."""
    return fuel_mix.where("fuel_type = 'NG'").select(
        *kept, "respondent", "region", "ts", (F.coalesce("mw", F.lit(0.0)) * MMCF_PER_MWH).alias("mmcf"))


def burn_as_known(fuel_records: DataFrame, days: Sequence[date]) -> DataFrame:
    """(published, region, ts, mmcf): the burn of each settled day, as known at the end of each of ``days``.

    The newest revision of an hour is found for all publications at once, so the records are
    read and shuffled a single time.
    """
    keys, order = ["respondent", "fuel_type", "ts"], F.struct("landed_at", "record_id")

    def newest(day: date) -> F.Column:
        end = F.lit(day + timedelta(days=1)).cast("timestamp_ntz")
        return F.struct(F.lit(day).alias("published"), F.max_by(
            F.struct("region", "mw"), F.when(F.col("landed_at") < end, order)).alias("row"))

    rows = feeds.load_fuel_mix_rows(fuel_records.where("fuel_type = 'NG'"))
    known = dealt(rows, keys).groupBy(*keys).agg(F.array(*map(newest, days)).alias("_known")) \
        .select(*keys, F.inline("_known")).where("row IS NOT NULL").select("published", *keys, "row.*")
    settled = known.where(F.to_date("ts") <= F.date_sub("published", SETTLED_DAYS))
    return hourly_burn(settled, "published").groupBy("published", "region", F.to_date("ts").alias("ts")).agg(
        F.sum("mmcf").alias("mmcf"))


def publish_as_known(spark: SparkSession, fuel_records: DataFrame, path: str, *days: date) -> None:
    """Publish the Lower-48 burn on each of ``days``, from what had landed by the end of that day.

    A vintage replaces an earlier run of the same date in the table at ``path`` and leaves all
    others alone.
    """
    known = burn_as_known(fuel_records, days).checkpoint()  # a row for each publication, region and day
    for day in days:
        grid.publish_power_burn(spark, known.where(F.col("published") == F.lit(day)), path, day.isoformat())


def revisions(vintages: DataFrame) -> DataFrame:
    """(day, published, mmcf, change_mmcf): the change against the publication of the day before."""
    before = vintages.select("day", F.date_add("published", 1).alias("published"), F.col("mmcf").alias("_before"))
    return vintages.join(before, ["day", "published"], "left").select(
        "day", "published", "mmcf", (F.col("mmcf") - F.col("_before")).alias("change_mmcf"))


def revision_history(spark: SparkSession, fuel_records: DataFrame, path: str, days: Sequence[date]) -> DataFrame:
    """Run the publication of each of ``days`` into the table at ``path`` and show the revisions."""
    publish_as_known(spark, fuel_records, path, *days)
    return revisions(sinks.stored_table(spark, path).where(F.col("published").isin(*days)))


def power_burn_revision_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """How each day's burn was revised over the publications of the last week of June 2025."""
    return revision_history(spark, read_table(spark, base, "fuel_records"),
                            path or work_path(spark, "power_burn_revisions"),
                            [date(2025, 6, day) for day in range(24, 31)])


def reconcile(fuel_mix: DataFrame, volumes: DataFrame, areas: DataFrame) -> DataFrame:
    """Burn estimated from gas plants' output next to the gas reported for power, by region and month.

    ``mmcf_per_mwh`` is the factor that would make both agree.  Days are reduced first, so each
    (region, month) gathers at most 31 rows.
    """
    reported = volumes.where("process = 'VEU'").join(
        areas.where("region IS NOT NULL").select("duoarea", "region"), "duoarea").groupBy("region", "month").agg(
        F.sum("mmcf").alias("reported_mmcf"))
    daily = fuel_mix.where("fuel_type = 'NG' AND mw IS NOT NULL").groupBy("region", F.to_date("ts").alias("day")) \
        .agg(F.sum("mw").alias("_mwh"))
    output = daily.groupBy("region", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_days"), F.sum("_mwh").alias("ng_mwh"))
    return reported.join(output, ["region", "month"], "full").select(
        "region", "month", F.coalesce("_days", F.lit(0)).alias("days"), "reported_mmcf", "ng_mwh",
        (F.col("ng_mwh") * MMCF_PER_MWH).alias("estimated_mmcf"),
        F.when(F.col("ng_mwh") > 0, F.col("reported_mmcf") / F.col("ng_mwh")).alias("mmcf_per_mwh"))


def power_burn_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Compare the estimated gas burn of power plants with the volumes reported for them."""
    return reconcile(grid.fuel_mix(spark, base), gas.gas_volumes(spark, base), read_table(spark, base, "area_states"))
