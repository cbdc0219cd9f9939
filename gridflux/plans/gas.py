"""Natural-gas jobs: monthly volumes, regional sums, hourly disaggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.numeric import cooling_degrees, heating_degrees, mmcf_to_bcf
from gridflux.operators import gaps, reshape, rollup
from gridflux.operators import weather as wx
from gridflux.operators.common import whole
from gridflux.plans.weather import station_weather, stations
from gridflux.session import work_path
from gridflux.sources import feeds, sinks
from gridflux.sources.tables import read_table

# Process codes of the monthly volume feed and their wide column names.
PROCESS_COLUMNS = {"VRS": "vrs", "VCS": "vcs", "VIN": "vin", "VEU": "veu", "VGP": "vgp",
                   "VGL": "vgl"}
# Consumption processes per sector.
SECTOR_PROCESSES = {"VRS": "residential", "VCS": "commercial", "VIN": "industrial"}
SECTORS = ["residential", "commercial", "industrial"]
# Temperature shape of the hourly split: heating below, cooling above (°F).
SHAPE_HEAT_BASE = 65.0
SHAPE_COOL_BASE = 75.0


def gas_volumes(spark: SparkSession, base: str) -> DataFrame:
    return feeds.load_gas_volumes(read_table(spark, base, "gas_volumes"))


def load_gas_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned monthly volume table and read it back."""
    path = work_path(spark, "gas_volumes")
    sinks.write_table(gas_volumes(spark, base), path, ["process"])
    return spark.read.parquet(path).select("duoarea", "process", "month", "mmcf", "landed_at")


def pivot_gas_processes(spark: SparkSession, base: str) -> DataFrame:
    """Monthly area volumes, one column per process, repeated reports averaged."""
    parsed = feeds.parse_gas_volumes(read_table(spark, base, "gas_volumes"))
    return reshape.pivot_metrics(parsed, ["duoarea", "month"], "process", "mmcf",
                                 PROCESS_COLUMNS, agg="avg")


def regional_consumption(volumes: DataFrame, areas: DataFrame) -> DataFrame:
    """Residential, commercial and industrial use summed from areas to regions."""
    mapped = (volumes.filter(F.col("process").isin(*SECTOR_PROCESSES))
              .join(areas.filter(F.col("region").isNotNull()).select("duoarea", "region"),
                    "duoarea"))
    sums = [F.sum(F.when(F.col("process") == code, F.col("mmcf"))).alias(f"{name}_mmcf")
            for code, name in SECTOR_PROCESSES.items()]
    out = mapped.groupBy("region", "month").agg(*sums)
    parts = [F.col(f"{s}_mmcf") for s in SECTORS]
    any_value = parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    total = F.when(any_value, sum(F.coalesce(p, F.lit(0.0)) for p in parts))
    return out.withColumn("total_mmcf", total)


def regional_monthly_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sector gas use per region."""
    return regional_consumption(gas_volumes(spark, base), read_table(spark, base, "area_states"))


def monthly_consumption_share(spark: SparkSession, base: str) -> DataFrame:
    """Each region's share of the Lower-48 monthly three-sector total."""
    reg = regional_monthly_consumption(spark, base)
    l48 = reg.groupBy("month").agg(F.sum("total_mmcf").alias("l48_mmcf"))
    out = reg.join(l48, "month")
    share = F.when(F.col("total_mmcf").isNotNull() & (F.col("l48_mmcf") != 0),
                   F.col("total_mmcf") / F.col("l48_mmcf"))
    return out.select("region", "month", "total_mmcf", "l48_mmcf", share.alias("share"))


def sector_long(regional: DataFrame) -> DataFrame:
    return regional.unpivot(["region", "month"], [f"{s}_mmcf" for s in SECTORS],
                            "_col", "mmcf").select(
        "region", F.regexp_extract("_col", "^(.*)_mmcf$", 1).alias("sector"), "month", "mmcf")


def monthly_sector_totals(spark: SparkSession, base: str) -> DataFrame:
    return gaps.seasonal_month_fill(sector_long(regional_monthly_consumption(spark, base)),
                                    "region", "sector", SECTORS, "mmcf")


def seasonal_month_fill(spark: SparkSession, base: str) -> DataFrame:
    """Complete regional monthly sector series, gaps from the same month of another year."""
    return monthly_sector_totals(spark, base)


def region_temperature(spark: SparkSession, base: str,
                       station_table: DataFrame | None = None) -> DataFrame:
    """Hourly mean, spread and count of station temperatures per region.

    ``station_table`` (station_code, region) replaces the landed station table
    when gas regions are served by another assignment of stations.
    """
    st = stations(spark, base) if station_table is None else station_table
    return wx.station_spread(station_weather(spark, base), st)


def disaggregate(totals: DataFrame, temps: DataFrame) -> DataFrame:
    """Spread monthly sector totals over the region's hours by a temperature shape.

    ``totals`` holds (region, sector, month, mmcf) and ``temps`` (region, ts,
    mean_t).  Shape is HDD(65) + CDD(75) for residential and commercial and 1
    for industrial.  Each hour gets total x shape / (sum of the month's
    shapes); a non-positive sum or total is split evenly over the hours with a
    shape.  A partial month still receives its whole total.
    """
    t = F.col("mean_t")
    hours = temps.select("region", "ts", t, F.trunc("ts", "month").alias("month"))
    hours = hours.select("*", F.explode(F.array(*[F.lit(s) for s in SECTORS])).alias("sector"))
    joined = hours.join(totals.select("region", "sector", "month",
                                      F.col("mmcf").alias("_total")),
                        ["region", "sector", "month"])
    shape = F.when(F.col("sector") == "industrial", F.lit(1.0)).otherwise(
        heating_degrees(t, SHAPE_HEAT_BASE) + cooling_degrees(t, SHAPE_COOL_BASE))
    joined = joined.withColumn("_shape", shape)
    w = whole(["region", "sector", "month"])
    joined = (joined.withColumn("_sum", F.sum("_shape").over(w))
              .withColumn("_cnt", F.count("_shape").over(w)))
    even = (F.col("_sum") <= 0) | (F.col("_total") <= 0)
    mmcf = F.when(F.col("_total").isNull() | F.col("_shape").isNull(), F.lit(None)) \
        .when(even, F.col("_total") / F.col("_cnt")) \
        .otherwise(F.col("_total") * F.col("_shape") / F.col("_sum"))
    return joined.select("region", "sector", "ts", mmcf.cast("double").alias("mmcf"))


def hourly_sector_gas(spark: SparkSession, base: str,
                      station_table: DataFrame | None = None) -> DataFrame:
    return disaggregate(monthly_sector_totals(spark, base),
                        region_temperature(spark, base, station_table))


def disaggregate_monthly_gas(spark: SparkSession, base: str,
                             station_table: DataFrame | None = None) -> DataFrame:
    """Hourly regional sector gas use from monthly totals and temperatures."""
    return hourly_sector_gas(spark, base, station_table)


def split_train_predict(spark: SparkSession, base: str,
                        station_table: DataFrame | None = None) -> DataFrame:
    """Hourly sector series split at their first missing value."""
    return gaps.split_at_first_null(hourly_sector_gas(spark, base, station_table),
                                    ["region", "sector"], "mmcf").select(
        "region", "sector", "ts", "mmcf", "split")


def daily_sector_totals(spark: SparkSession, base: str,
                        station_table: DataFrame | None = None) -> DataFrame:
    """Daily sector gas use per region in MMcf and Bcf."""
    d = rollup.daily_totals(hourly_sector_gas(spark, base, station_table),
                            ["region", "sector"], "mmcf", out="mmcf")
    return d.select("region", "sector", "day", "mmcf", mmcf_to_bcf("mmcf").alias("bcf"))


def weather_response_monthly(spark: SparkSession, base: str,
                             forecast_start: str = "2025-04-01",
                             station_table: DataFrame | None = None) -> DataFrame:
    """Monthly residential Bcf against summed hourly HDD per region."""
    start = F.lit(forecast_start).cast("date")
    temps = region_temperature(spark, base, station_table)
    hdd = temps.groupBy("region", F.trunc("ts", "month").alias("month")).agg(
        F.sum(heating_degrees("mean_t", SHAPE_HEAT_BASE)).alias("hdd"))
    res = regional_monthly_consumption(spark, base).select("region", "month",
                                                          "residential_mmcf")
    out = res.join(hdd, ["region", "month"]).filter(F.col("month") >= F.add_months(start, -6))
    bcf = mmcf_to_bcf("residential_mmcf")
    ratio = F.when(F.col("hdd").isNull() | (F.col("hdd") == 0), F.lit(0.0)) \
        .otherwise(bcf / F.col("hdd"))
    label = F.when(F.last_day("month") < start, "Historical").otherwise("Forecast")
    return out.select("region", "month", bcf.alias("bcf"), "hdd", ratio.alias("bcf_per_hdd"),
                      label.alias("label"))
