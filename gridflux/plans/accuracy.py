"""How far forecasts can be trusted: errors against what followed, next to naive forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.functions.numeric import mmcf_to_bcf
from gridflux.operators import gaps, rollup
from gridflux.operators import weather as wx
from gridflux.plans import burn, demand, gas, grid, outlooks, vintages
from gridflux.plans.weather import station_weather
from gridflux.sources.tables import read_table


def skill(error: str, naive: str) -> Column:
    """1 for a perfect forecast, 0 for one as good as the naive; null without a naive error."""
    return F.when(F.col(naive) != 0, 1 - F.col(error) / F.col(naive)).alias("skill")


def day_ahead_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly errors of each respondent's day-ahead demand forecast."""
    rows = demand.demand_wide(spark, base)
    seconds = F.unix_seconds(F.col("ts").cast("timestamp"))
    day_before = Window.partitionBy("respondent").orderBy(seconds).rangeBetween(-86_400, -86_400)
    rows = rows.withColumn("naive", F.max("d_mw").over(day_before)).dropna(subset=["d_mw", "df_mw", "naive"])
    error, off = F.col("df_mw") - F.col("d_mw"), F.col("naive") - F.col("d_mw")
    return rows.groupBy("respondent", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg(error).alias("bias_mw"), F.avg(F.abs(error)).alias("mae_mw"),
        (100 * F.avg(F.when(F.col("d_mw") != 0, F.abs(error) / F.abs("d_mw")))).alias("mape"),
        F.avg(F.abs(off)).alias("naive_mae_mw")).select("*", skill("mae_mw", "naive_mae_mw"))


def power_burn_outlook_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Errors of every published power-burn forecast by model, region and days ahead."""
    actual = grid.burn_rollup(burn.hourly_burn(grid.fuel_mix(spark, base))).select(
        F.coalesce(F.lower("region"), F.lit(vintages.LOWER_48)).alias("region"), F.col("day").alias("valid_day"),
        mmcf_to_bcf("mmcf").alias("actual"))
    made = vintages.publish_outlook_vintage(spark, base).where("sector = 'power_burn'")
    error = F.coalesce("value_bcf", F.lit(0.0)) - F.col("actual")
    return made.join(actual, ["region", "valid_day"]).groupBy(
        "forecast_model", "region", F.date_diff("valid_day", "published").alias("lead_days")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(error).alias("bias_bcf"), F.avg(F.abs(error)).alias("mae_bcf"),
        (100 * F.avg(F.when(F.col("actual") > 0, F.abs(error) / F.col("actual")))).alias("mape"))


def backtest_sectors(monthly: DataFrame, temps: DataFrame, month: str, trees: int = 150) -> DataFrame:
    """Daily errors of the sector outlook in a withheld ``month`` (its first day).

    ``monthly`` holds (region, sector, month, mmcf) as reported and ``temps`` (region, ts,
    mean_t).  The models see the volumes of earlier months alone, gaps filled from among these,
    and the temperatures of the withheld month.  The naive forecast is the same day one year
    earlier.  One row per (region, sector) with a reported volume in the month.
    """
    keys, start = ["region", "sector"], F.lit(month).cast("date")
    held = F.col("month") == start
    earlier = gaps.seasonal_month_fill(monthly.where(F.col("month") < start), "region", "sector",
                                       gas.SECTORS, "mmcf")
    hourly = gas.disaggregate(earlier, temps).checkpoint()
    in_month = F.trunc("ts", "month") == start
    hours = outlooks.residential_rows(hourly, temps).checkpoint()
    residential = outlooks.residential_forecast(hours, outlooks.future_rows(hours, temps.where(in_month)), trees)
    others = hourly.where("sector != 'residential' AND mmcf IS NOT NULL")
    end = F.add_months(start, 1).cast("timestamp_ntz")
    steps = others.groupBy(*keys).agg(F.max("ts").alias("ts")).agg(
        F.max(F.timestamp_diff("HOUR", F.col("ts"), end))).first()[0]
    made = residential.select("region", F.lit("residential").alias("sector"), "ts", "forecast").unionByName(
        outlooks.decomposed_forecast(others, max(1, steps or 1)).select(*keys, "ts", "forecast").where(in_month))

    def daily(rows: DataFrame, value: str, name: str) -> DataFrame:
        return rollup.daily_totals(rows, keys, value, out="_mmcf").select(
            *keys, "day", mmcf_to_bcf("_mmcf").alias(name))

    actual = daily(gas.disaggregate(monthly.where(held & F.col("mmcf").isNotNull()), temps), "mmcf", "actual")
    naive = daily(hourly, "mmcf", "naive").withColumn("day", F.add_months("day", 12)).where(
        F.trunc("day", "month") == start)
    rows = actual.join(daily(made, "forecast", "forecast"), [*keys, "day"], "left").join(
        naive, [*keys, "day"], "left")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.sum("actual").alias("actual_bcf"), F.sum("forecast").alias("forecast_bcf"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_bcf"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae_bcf")).select(
        "*", skill("mae_bcf", "naive_mae_bcf"))


def sector_outlook_backtest(spark: SparkSession, base: str, month: str = "2025-04-01") -> DataFrame:
    """Errors of the sector gas outlook in April 2025, forecast without that month's volumes."""
    temps = wx.station_spread(station_weather(spark, base, "climate_blocks"),
                              read_table(spark, base, "climate_stations")).checkpoint()
    return backtest_sectors(gas.sector_long(gas.regional_monthly_consumption(spark, base)).checkpoint(), temps, month)
