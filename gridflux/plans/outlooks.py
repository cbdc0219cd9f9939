"""Forecast jobs and the end-to-end outlooks built from them.

Every job forecasts all of its series in one Spark job: per-series
statistics are grouped aggregates, learners are pooled MLlib fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.numeric import heating_degrees, mmcf_to_bcf
from gridflux.operators import decompose, forecast, gaps, models, rollup
from gridflux.operators.common import ordered, whole
from gridflux.plans import demand, gas, vintages
from gridflux.session import work_path
from gridflux.sources.tables import read_table

HDD_BASE = 65.0
# Sector-specific scaling of the seasonal amplitude in the decomposed forecast.
AMPLITUDE_FACTOR = {"commercial": 1.2, "industrial": 0.8}


def trend_of(series: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Classical parts where the series is long enough, else the multi-scale ones.

    ``period`` is the number of rows after which the seasonal part repeats.
    """
    classical = decompose.decompose_classical(series, keys, value) \
        .select(*keys, "ts", F.col("trend").alias("_ct"), F.col("seasonal").alias("_cs"),
                F.col("residual").alias("_cr"))
    n = F.count(F.lit(1)).over(whole(keys))
    multi = decompose.decompose_multiscale(series, keys, value)
    both = multi.join(classical, [*keys, "ts"], "left")
    has = F.max(F.col("_ct").isNotNull().cast("int")).over(whole(keys)) == 1
    return both.select(*keys, "ts",
                       F.when(has, F.col("_ct")).otherwise(F.col("trend")).alias("trend"),
                       F.when(has, F.col("_cs")).otherwise(F.col("seasonal")).alias("seasonal"),
                       F.when(has, F.col("_cr")).otherwise(F.col("residual")).alias("residual"),
                       F.when(has, decompose.classical_period(n))
                       .otherwise(F.when(n >= 672, 168).otherwise(24)).alias("period"))


def damped_trend_forecast(spark: SparkSession, base: str, steps: int = 48) -> DataFrame:
    """48-hour damped robust-trend forecast of each respondent's load."""
    trend = trend_of(demand.demand_type(spark, base, "D"), ["respondent"], "mw")
    return models.damped_trend(trend, ["respondent"], steps)


def residential_rows(hourly: DataFrame, temps: DataFrame) -> DataFrame:
    """Hourly residential gas (region, ts, mmcf) with the region's mean
    temperature and HDD from ``temps`` (region, ts, mean_t)."""
    return (hourly.filter(F.col("sector") == "residential").select("region", "ts", "mmcf")
            .join(temps.select("region", "ts", "mean_t"), ["region", "ts"])
            .withColumn("hdd", heating_degrees("mean_t", HDD_BASE)))


def future_rows(hours: DataFrame, temps: DataFrame) -> DataFrame:
    """Hours of the regions in ``hours`` that have a temperature but no
    residential value to learn from, with their HDD."""
    known = hours.filter(F.col("mmcf").isNotNull()).select("region", "ts")
    regions = hours.select("region").distinct()
    return (temps.select("region", "ts", "mean_t").join(regions, "region")
            .join(known, ["region", "ts"], "left_anti")
            .withColumn("hdd", heating_degrees("mean_t", HDD_BASE)).select("region", "ts", "hdd"))


def residential_hours(spark: SparkSession, base: str,
                      station_table: DataFrame | None = None) -> DataFrame:
    """Hourly residential gas with the region's mean temperature and HDD."""
    return residential_rows(gas.hourly_sector_gas(spark, base, station_table),
                            gas.region_temperature(spark, base, station_table))


def degree_day_model(hours: DataFrame) -> DataFrame:
    """OLS of the 24-row centred mean of gas use on HDD and HDD squared, per region."""
    smooth = gaps.centered_mean(hours, ["region"], "mmcf", 24, 12, out="y")
    return models.quadratic_fit(smooth, ["region"], "hdd", "y")


def degree_day_regression(spark: SparkSession, base: str,
                          station_table: DataFrame | None = None) -> DataFrame:
    """Per-region fit of smoothed residential gas use on HDD and HDD squared."""
    return degree_day_model(residential_hours(spark, base, station_table))


def baseline(rows: DataFrame, coef: DataFrame) -> DataFrame:
    h = F.col("hdd")
    return rows.join(coef, "region").withColumn(
        "baseline", F.col("intercept") + F.col("b_hdd") * h + F.col("b_hdd_sq") * h * h)


def residential_forecast(hours: DataFrame, future: DataFrame, trees: int = 150,
                         depth: int = 16) -> DataFrame:
    """Degree-day baseline plus a pooled forest correction, floored at zero.

    ``hours`` holds (region, ts, mmcf, hdd) history; ``future`` (region, ts,
    hdd) hours to forecast.  The forest learns each region's residual divided
    by that region's residual spread, so regions of any size share one model.
    """
    coef = degree_day_model(hours)
    train = baseline(hours.filter(F.col("mmcf").isNotNull() & F.col("hdd").isNotNull()), coef)
    train = train.withColumn("_r", F.col("mmcf") - F.col("baseline"))
    scale = train.groupBy("region").agg(F.stddev_pop("_r").alias("_s"))
    scale = scale.withColumn("_s", F.when(F.col("_s") > 0, F.col("_s")).otherwise(F.lit(1.0)))
    train = train.join(scale, "region").withColumn("label", F.col("_r") / F.col("_s")) \
        .select("label", *models.calendar_vector_columns()).checkpoint()
    fut = baseline(future, coef).join(scale, "region").select(
        "region", "ts", "baseline", "_s", *models.calendar_vector_columns())
    if train.isEmpty():
        scored = fut.withColumn("_correction", F.lit(0.0))
    else:
        scored = models.fit_residual_forest(train, "label", trees, depth).transform(fut)
    correction = F.col("_correction") * F.col("_s")
    return scored.select("region", "ts", "baseline", correction.alias("correction"),
                         F.greatest(F.col("baseline") + correction, F.lit(0.0)).alias("forecast"))


def residential_future(spark: SparkSession, base: str,
                       station_table: DataFrame | None = None) -> DataFrame:
    """Hours with a region temperature but no residential value to learn from."""
    return future_rows(residential_hours(spark, base, station_table),
                       gas.region_temperature(spark, base, station_table))


def residential_forest_forecast(spark: SparkSession, base: str,
                                station_table: DataFrame | None = None) -> DataFrame:
    """Hourly residential gas forecast: degree-day model plus forest correction."""
    temps = gas.region_temperature(spark, base, station_table).checkpoint()
    hours = residential_rows(gas.disaggregate(gas.monthly_sector_totals(spark, base), temps),
                             temps).checkpoint()
    return residential_forecast(hours, future_rows(hours, temps))


def decomposed_forecast(series: DataFrame, steps: int) -> DataFrame:
    """max(0, damped trend + amplitude x seasonal-naive seasonal + residual term).

    ``series`` holds (region, sector, ts, mmcf).  The amplitude is the recent
    over the overall spread of the seasonal part times a sector factor.  The
    commercial residual term is its mean fading as exp(-3h/H); an industrial
    forecast has none and is held within two standard deviations of its own mean.
    """
    keys = ["region", "sector"]
    # The parts feed the trend, all seasonal periods and the statistics, so
    # they are written once instead of being recomputed for each.
    parts = trend_of(series, keys, "mmcf").checkpoint()
    trend_fc = models.damped_trend(parts.select(*keys, "ts", "trend"), keys, steps)
    seasonal_fc = None
    for period, _ in decompose.CLASSICAL_PERIODS:
        part = parts.filter(F.col("period") == period).select(*keys, "ts", "seasonal")
        fc = forecast.seasonal_naive(part, keys, "seasonal", period, steps)
        seasonal_fc = fc if seasonal_fc is None else seasonal_fc.unionByName(fc)
    recent = F.row_number().over(ordered(keys, "ts", descending=True)) <= F.col("period")
    stats = parts.withColumn("_recent", recent).groupBy(*keys).agg(
        F.stddev_pop(F.when(F.col("_recent"), F.col("seasonal"))).alias("_sr"),
        F.stddev_pop("seasonal").alias("_sa"), F.avg("residual").alias("_rm"))
    factor = F.when(F.col("sector") == "commercial", AMPLITUDE_FACTOR["commercial"]) \
        .otherwise(AMPLITUDE_FACTOR["industrial"])
    amp = F.when(F.col("_sa") > 0, F.col("_sr") / F.col("_sa") * factor).otherwise(F.lit(1.0))
    h = F.col("h").cast("double")
    resid = F.when(F.col("sector") == "commercial", F.col("_rm") * F.exp(-3.0 * h / steps))
    out = (trend_fc.join(seasonal_fc.select(*keys, "h", F.col("forecast").alias("_sf")),
                         [*keys, "h"], "left").join(stats, keys))
    value = F.col("forecast") + F.coalesce(F.col("_sf"), F.lit(0.0)) * amp + \
        F.coalesce(resid, F.lit(0.0))
    out = out.select(*keys, "h", "ts", value.alias("_v"))
    mean, spread = F.avg("_v").over(whole(keys)), 2 * F.stddev_pop("_v").over(whole(keys))
    held = F.when(F.col("sector") == "industrial",
                  F.least(F.greatest("_v", mean - spread), mean + spread)).otherwise(F.col("_v"))
    return out.select(*keys, "h", "ts", F.greatest(held, F.lit(0.0)).alias("forecast"))


def forecast_decomposed(spark: SparkSession, base: str, steps: int = 720,
                        station_table: DataFrame | None = None) -> DataFrame:
    """30-day hourly commercial and industrial gas forecasts per region."""
    hourly = gas.hourly_sector_gas(spark, base, station_table).filter(
        F.col("sector").isin("commercial", "industrial") & F.col("mmcf").isNotNull())
    return decomposed_forecast(hourly.checkpoint(), steps)


def sector_outlook(hourly: DataFrame, residential: DataFrame, others: DataFrame
                   ) -> DataFrame:
    """Actual hourly sector use where known, else the forecast, as daily Bcf per
    region with Lower-48 totals (region ``l48``)."""
    fc = (residential.select("region", F.lit("residential").alias("sector"), "ts",
                             F.col("forecast").alias("_f"))
          .unionByName(others.select("region", "sector", "ts", F.col("forecast").alias("_f"))))
    stitched = (hourly.join(fc, ["region", "sector", "ts"], "full")
                .select("region", "sector", "ts", F.coalesce("mmcf", "_f").alias("mmcf")))
    daily = rollup.daily_totals(stitched, ["region", "sector"], "mmcf", out="mmcf")
    regional = daily.select(F.lower("region").alias("region"), "sector", "day",
                            mmcf_to_bcf("mmcf").alias("value_bcf"))
    l48 = regional.groupBy("sector", "day").agg(F.sum("value_bcf").alias("value_bcf")) \
        .select(F.lit(vintages.LOWER_48).alias("region"), "sector", "day", "value_bcf")
    return regional.unionByName(l48)


def extend_temperature(temps: DataFrame, until: Column) -> DataFrame:
    """Continue (region, ts, mean_t) hourly to ``until``, beyond the weather forecast.

    An added hour takes the region's mean over the same calendar day and hour of
    earlier years, or where none is known, over the same hour of the last 14 days.
    """
    temps = temps.select("region", "ts", "mean_t")
    ends = temps.groupBy("region").agg(F.max("ts").alias("_last"))
    hour = F.expr("INTERVAL 1 HOUR")
    added = ends.filter(F.col("_last") < until).select("region", F.explode(
        F.sequence(F.col("_last") + hour, until, hour)).alias("ts"))
    day = [F.date_format("ts", "MM-dd").alias("_day"), F.hour("ts").alias("_hour")]
    normal = temps.groupBy("region", *day).agg(F.avg("mean_t").alias("_normal"))
    recent = (temps.join(ends, "region").filter(F.col("ts") > F.col("_last") - F.expr("INTERVAL 14 DAY"))
              .groupBy("region", F.hour("ts").alias("_hour")).agg(F.avg("mean_t").alias("_recent")))
    added = (added.select("region", "ts", *day).join(normal, ["region", "_day", "_hour"], "left")
             .join(recent, ["region", "_hour"], "left"))
    return temps.unionByName(added.select("region", "ts", F.coalesce("_normal", "_recent").alias("mean_t")))


def sector_demand_outlook(spark: SparkSession, base: str, as_of: str = "2025-06-30",
                          horizon_days: int = 30,
                          station_table: DataFrame | None = None) -> DataFrame:
    """Daily regional and Lower-48 sector gas outlook, published as a vintage.

    Every sector is forecast from its last actual hour through ``horizon_days`` after
    ``as_of``; temperatures beyond the weather forecast are normals.  The batch is
    published into the landed vintages, and its rows are returned.  The region
    temperatures and the hourly sector table feed three models, so both are written
    once (checkpointed) and read back by each of them.
    """
    published = F.lit(as_of).cast("date")
    until = F.date_add(published, horizon_days).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOUR")
    temps = extend_temperature(gas.region_temperature(spark, base, station_table), until).checkpoint()
    hourly = gas.disaggregate(gas.monthly_sector_totals(spark, base), temps).checkpoint()
    hours = residential_rows(hourly, temps).checkpoint()
    res = residential_forecast(hours, future_rows(hours, temps))
    series = hourly.filter(F.col("sector").isin("commercial", "industrial") & F.col("mmcf").isNotNull())
    ends = series.groupBy("region", "sector").agg(F.max("ts").alias("ts"))
    steps = ends.agg(F.max(F.timestamp_diff("HOUR", F.col("ts"), until))).first()[0]
    outlook = sector_outlook(hourly, res, decomposed_forecast(series, max(1, steps or 1)))
    batch = outlook.filter((F.col("day") > published)
                           & (F.col("day") <= F.date_add(published, horizon_days))).select(
        F.col("day").alias("valid_day"), published.alias("published"),
        F.lit("hybrid").alias("forecast_model"), "region", "sector", "value_bcf",
        F.current_timestamp().cast("timestamp_ntz").alias("written_at"),
        F.lit(0).cast("long").alias("row_id"))
    path = work_path(spark, "sector_outlook_vintages")
    vintages.publish_outlook(spark, path, read_table(spark, base, "outlook_vintages"))
    return (vintages.publish_outlook(spark, path, batch).drop("written_at")
            .filter((F.col("published") == published) & (F.col("forecast_model") == "hybrid")
                    & F.col("sector").isin(*gas.SECTORS)))
