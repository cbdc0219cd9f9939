"""Outlooks of gas demand over years, and gas use corrected for the weather.

They run on the climate stations, whose history is long enough to know a normal year, and
continue their weather by replaying the months that ``analog_months`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.functions.numeric import cooling_degrees, heating_degrees, mmcf_to_bcf
from gridflux.operators import weather as wx
from gridflux.plans import burn, gas, grid, outlooks, vintages
from gridflux.plans.weather import station_weather
from gridflux.session import work_path
from gridflux.sources import sinks
from gridflux.sources.tables import read_table

LAST_DAY = "2027-12-31"
#: Hours of gas output that a respondent needs before it is forecast.
LEAST_HOURS = 144
#: Added to the variance of degree days, in °F², so that short histories hardly react to weather.
RIDGE = 10.0
#: Days over which the distance of the last week from the weather model fades.
FADING_DAYS = 30.0
#: Depth of the residual trees: enough for season, hour and weekday, but not for single past weeks,
#: which say nothing about years ahead.
TREE_DEPTH = 9


def midnight(day: str | Column, days: int = 0) -> Column:
    """The first moment of the day that lies ``days`` after ``day``."""
    return F.date_add(F.lit(day).cast("date"), days).cast("timestamp_ntz")


def climate_temperature(spark: SparkSession, base: str) -> DataFrame:
    """(region, ts, mean_t) of the climate stations, weather forecast included."""
    return wx.station_spread(station_weather(spark, base, "climate_blocks"),
                             read_table(spark, base, "climate_stations")).select("region", "ts", "mean_t")


def continued_temperature(spark: SparkSession, base: str, first_day: str, last_day: str = LAST_DAY) -> DataFrame:
    """(region, ts, mean_t) for every hour from ``first_day`` to ``last_day``.

    Hours after a station's own come from the mapped months.  An hour that these lack, such as the
    31st replayed from a shorter month, takes the region's mean for its calendar month and hour.
    """
    own = station_weather(spark, base, "climate_blocks").select("station_code", "ts", "temperature_2m")
    replayed = wx.analog_extend(own, read_table(spark, base, "analog_months")).select(*own.columns)
    temps = wx.station_spread(own.unionByName(replayed), read_table(spark, base, "climate_stations")) \
        .select("region", "ts", "mean_t").checkpoint()
    end = midnight(last_day, 1) - F.expr("INTERVAL 1 HOUR")
    hours = temps.select("region").distinct().select("region", F.explode(
        F.sequence(midnight(first_day), end, F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    slot = [F.month("ts").alias("_month"), F.hour("ts").alias("_hour")]
    normal = temps.groupBy("region", *slot).agg(F.avg("mean_t").alias("_normal"))
    return hours.join(temps, ["region", "ts"], "left").select("*", *slot).join(
        normal, ["region", "_month", "_hour"], "left").select(
        "region", "ts", F.coalesce("mean_t", "_normal").alias("mean_t"))


def normalized_use(temps: DataFrame, coef: DataFrame, actual: DataFrame, before: str) -> DataFrame:
    """Monthly gas use as it would have been in normal weather, per region.

    ``temps`` holds (region, ts, mean_t), ``coef`` the degree-day models and ``actual`` (region,
    month, actual_mmcf).  A month's modelled use is the mean of its hours with a temperature times
    all its hours; normal is the mean of the same calendar month over all years.
    """
    hours = temps.where(F.col("mean_t").isNotNull() & (F.col("ts") < midnight(before))).withColumn(
        "hdd", heating_degrees("mean_t", outlooks.HDD_BASE))
    monthly = outlooks.baseline(hours, coef).groupBy("region", F.trunc("ts", "month").alias("month")).agg(
        F.avg(F.greatest("baseline", F.lit(0.0))).alias("_mean"))
    modelled = monthly.select("region", "month", (
        F.col("_mean") * 24 * F.dayofmonth(F.last_day("month"))).alias("modelled_mmcf"))
    years = Window.partitionBy("region", F.month("month"))
    return modelled.withColumn("normal_mmcf", F.avg("modelled_mmcf").over(years)).join(
        actual, ["region", "month"], "left").select(
        "region", "month", "actual_mmcf", "modelled_mmcf", "normal_mmcf",
        (F.col("actual_mmcf") + F.col("normal_mmcf") - F.col("modelled_mmcf")).alias("normalized_mmcf"))


def weather_normalized_gas_use(spark: SparkSession, base: str, before: str = "2025-07-01") -> DataFrame:
    """Residential gas use of each region and month, corrected to normal weather."""
    temps = climate_temperature(spark, base).checkpoint()
    hourly = gas.disaggregate(gas.monthly_sector_totals(spark, base), temps)
    coef = outlooks.degree_day_model(outlooks.residential_rows(hourly, temps))
    actual = gas.regional_monthly_consumption(spark, base).select(
        "region", "month", F.col("residential_mmcf").alias("actual_mmcf"))
    return normalized_use(temps, coef, actual, before)


def degree_days(temps: DataFrame) -> DataFrame:
    """(region, day, hdd, cdd) from hourly temperatures; the null region is the mean of all."""
    t = F.avg("mean_t")
    daily = temps.groupBy("region", F.to_date("ts").alias("day")).agg(t.alias("_t"))
    every = daily.groupBy("day").agg(F.avg("_t").alias("_t")).select(F.lit(None).cast("string").alias("region"), "day", "_t")
    return daily.unionByName(every).select("region", "day", heating_degrees("_t", 65.0).alias("hdd"),
                                           cooling_degrees("_t", 65.0).alias("cdd"))


def with_degree_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Add hdd and cdd of each row's region and day, or of all regions where it has no station."""
    every = days.where("region IS NULL").select("day", F.col("hdd").alias("_h"), F.col("cdd").alias("_c"))
    return rows.join(days.where("region IS NOT NULL"), ["region", "day"], "left").join(every, "day", "left") \
        .withColumn("hdd", F.coalesce("hdd", "_h")).withColumn("cdd", F.coalesce("cdd", "_c")).drop("_h", "_c")


def output_models(known: DataFrame, as_of: str) -> DataFrame:
    """One weather model of gas output per respondent, from sums over its hours.

    ``known`` holds (respondent, region, ts, day, mw, hdd, cdd) up to ``as_of``.  Output follows heating and
    cooling degree days by ridge regression; ``offset`` is how far the last week lies from that.
    Only respondents with ``LEAST_HOURS`` values, one of them on ``as_of``, get a model.
    """
    week = F.col("day") > F.date_sub(F.lit(as_of).cast("date"), 7)
    sums = known.groupBy("respondent").agg(
        F.max_by("region", "ts").alias("region"), F.count("mw").alias("_n"), F.max("day").alias("_last"),
        F.max("mw").alias("most"), F.avg("mw").alias("mean"), F.avg("hdd").alias("hdd_mean"), F.avg("cdd").alias("cdd_mean"),
        *[F.coalesce(F.covar_pop(a, b), F.lit(0.0)).alias(f"_{a}_{b}") for a, b in (
            ("hdd", "hdd"), ("hdd", "cdd"), ("cdd", "cdd"), ("hdd", "mw"), ("cdd", "mw"))],
        *[F.avg(F.when(week, F.col(c))).alias(f"_week_{c}") for c in ("mw", "hdd", "cdd")])
    h, c, both = F.col("_hdd_hdd") + RIDGE, F.col("_cdd_cdd") + RIDGE, F.col("_hdd_cdd")
    det = h * c - both * both
    models = sums.where((F.col("_n") >= LEAST_HOURS) & (F.col("_last") == F.lit(as_of).cast("date"))) \
        .withColumn("b_hdd", (c * F.col("_hdd_mw") - both * F.col("_cdd_mw")) / det) \
        .withColumn("b_cdd", (h * F.col("_cdd_mw") - both * F.col("_hdd_mw")) / det)
    return models.select("respondent", "region", "most", "mean", "hdd_mean", "cdd_mean", "b_hdd", "b_cdd", (
        F.col("_week_mw") - F.col("mean") - weather_part("_week_hdd", "_week_cdd")).alias("offset"))


def weather_part(hdd: str, cdd: str) -> Column:
    """What a day's degree days add to a respondent's mean output; nothing where they are unknown."""
    return F.coalesce(F.col("b_hdd") * (F.col(hdd) - F.col("hdd_mean"))
                      + F.col("b_cdd") * (F.col(cdd) - F.col("cdd_mean")), F.lit(0.0))


def hourly_output(known: DataFrame, models: DataFrame, days: DataFrame, as_of: str, last_day: str) -> DataFrame:
    """(respondent, region, ts, mwh) for each hour after ``as_of``.

    The day's level keeps between 0 and the highest output seen; the hours share it like those of
    the respondent's last four weeks.
    """
    recent = known.where(F.col("day") > F.date_sub(F.lit(as_of).cast("date"), 28)) \
        .groupBy("respondent", F.hour("ts").alias("hour")).agg(F.avg("mw").alias("_at"))
    mean = F.avg("_at").over(Window.partitionBy("respondent"))
    shape = recent.select("respondent", "hour", F.when(mean > 0, F.greatest(F.col("_at") / mean, F.lit(0.0)))
                          .otherwise(1.0).alias("_shape"))
    ahead = models.withColumn("day", F.explode(F.sequence(
        F.date_add(F.lit(as_of).cast("date"), 1), F.lit(last_day).cast("date"))))
    lead = F.date_diff("day", F.lit(as_of).cast("date"))
    level = F.col("mean") + weather_part("hdd", "cdd") + F.col("offset") * F.exp(-lead / FADING_DAYS)
    levels = with_degree_days(ahead, days).select(
        "respondent", "region", "day", F.greatest(F.lit(0.0), F.least(level, F.col("most"))).alias("_level"))
    hours = levels.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.join(shape, ["respondent", "hour"], "left").select(
        "respondent", "region", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz")).alias("ts"),
        (F.col("_level") * F.coalesce("_shape", F.lit(1.0))).alias("mwh"))


def publish_dated(spark: SparkSession, path: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Publish ``batch`` into the table at ``path`` in place of all rows with its ``keys``, and read it back.

    Raises if the table then holds another number of rows for these keys.
    """
    batch = batch.checkpoint()
    stored = sinks.replace_keys(spark, path, batch, keys, ["published"])
    own = stored.join(batch.select(*keys).distinct(), keys, "left_semi").select(*batch.columns)
    if (found := own.count()) != (made := batch.count()):
        raise RuntimeError(f"{path} holds {found} of {made} published rows")
    return own


def burn_forecast(fuel_mix: DataFrame, temps: DataFrame, later: DataFrame, as_of: str, last_day: str = LAST_DAY
                  ) -> DataFrame:
    """(day, region, forecast_mmcf, actual_mmcf) after ``as_of``, with the total as the null region.

    ``fuel_mix`` is read up to ``as_of`` for the forecast and after it only for ``actual_mmcf``.
    ``temps`` and ``later`` hold past and coming temperatures (region, ts, mean_t).
    """
    gas_rows = fuel_mix.where("fuel_type = 'NG'").select("respondent", "region", "ts", F.to_date("ts").alias("day"), "mw")
    past = F.col("day") <= F.lit(as_of).cast("date")
    known = with_degree_days(gas_rows.where(past & F.col("mw").isNotNull()), degree_days(temps)).checkpoint()
    models = output_models(known, as_of).checkpoint()
    made = hourly_output(known, models, degree_days(later), as_of, last_day)
    forecast = made.groupBy(F.to_date("ts").alias("day"), "region").agg(
        (F.sum("mwh") * burn.MMCF_PER_MWH).alias("forecast_mmcf"))
    seen = gas_rows.where(~past).drop("region").join(models.select("respondent", "region"), "respondent").groupBy(
        "day", "region").agg((F.sum(F.coalesce("mw", F.lit(0.0))) * burn.MMCF_PER_MWH).alias("actual_mmcf"))
    regional = forecast.join(seen, ["day", "region"], "left").checkpoint()
    total = regional.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("forecast_mmcf", "actual_mmcf")])
    return regional.unionByName(total.withColumn("region", F.lit(None).cast("string")))


def power_burn_outlook(spark: SparkSession, base: str, as_of: str = "2025-06-27", path: str | None = None
                       ) -> DataFrame:
    """Daily gas burn for power by region to the end of 2027, published as the vintage of ``as_of``."""
    made = burn_forecast(grid.fuel_mix(spark, base), climate_temperature(spark, base),
                         continued_temperature(spark, base, as_of), as_of)
    return publish_dated(spark, path or work_path(spark, "power_burn_outlook"),
                         made.withColumn("published", F.lit(as_of).cast("date")), ["published"]).select(
        "day", "region", "forecast_mmcf", "actual_mmcf")


def sector_forecasts(spark: SparkSession, base: str, as_of: str, last_day: str, trees: int) -> DataFrame:
    """(region, sector, day, mmcf) after ``as_of`` for residential, commercial and industrial use."""
    temps = climate_temperature(spark, base).checkpoint()
    hourly = gas.disaggregate(gas.monthly_sector_totals(spark, base), temps).where("mmcf IS NOT NULL").checkpoint()
    hours = outlooks.residential_rows(hourly, temps).checkpoint()
    ahead = continued_temperature(spark, base, as_of, last_day).where(F.col("ts") >= midnight(as_of, 1)).withColumn(
        "hdd", heating_degrees("mean_t", outlooks.HDD_BASE))
    residential = outlooks.residential_forecast(hours, ahead, trees, TREE_DEPTH)
    others = hourly.where("sector != 'residential'")
    end = midnight(last_day, 1)
    steps = others.groupBy("region", "sector").agg(F.max("ts").alias("ts")).agg(
        F.max(F.timestamp_diff("HOUR", F.col("ts"), end))).first()[0]
    made = residential.select("region", F.lit("residential").alias("sector"), "ts", "forecast").unionByName(
        outlooks.decomposed_forecast(others, max(1, steps or 1)).select("region", "sector", "ts", "forecast"))
    return made.where((F.col("ts") >= midnight(as_of, 1)) & (F.col("ts") < end)).groupBy(
        "region", "sector", F.to_date("ts").alias("day")).agg(F.sum("forecast").alias("mmcf"))


def gas_demand_outlook(spark: SparkSession, base: str, as_of: str = "2025-06-30", burn_as_of: str = "2025-06-27",
                       last_day: str = LAST_DAY, path: str | None = None, trees: int = 50) -> DataFrame:
    """Daily gas demand of four sectors by region and for the Lower 48, published as one vintage.

    Sector ``all`` is the Lower-48 total.  Power burn is forecast from ``burn_as_of``, the last day
    whose feeds are settled.
    """
    power = power_burn_outlook(spark, base, burn_as_of).where(
        F.col("region").isNotNull() & (F.col("day") > F.lit(as_of).cast("date"))).select(
        "region", F.lit("power_burn").alias("sector"), "day", F.col("forecast_mmcf").alias("mmcf"))
    regional = sector_forecasts(spark, base, as_of, last_day, trees).unionByName(power).select(
        F.lower("region").alias("region"), "sector", "day", mmcf_to_bcf("mmcf").alias("value_bcf")).checkpoint()
    lower_48 = F.lit(vintages.LOWER_48).alias("region")
    value = F.sum("value_bcf").alias("value_bcf")
    rows = regional.unionByName(regional.groupBy("sector", "day").agg(value).select(lower_48, "sector", "day", "value_bcf")) \
        .unionByName(regional.groupBy("day").agg(value).select(lower_48, F.lit("all").alias("sector"), "day", "value_bcf"))
    batch = rows.select(F.col("day").alias("valid_day"), F.lit(as_of).cast("date").alias("published"),
                        F.lit("hybrid").alias("forecast_model"), "region", "sector", "value_bcf")
    return publish_dated(spark, path or work_path(spark, "gas_demand_outlook"), batch, ["published", "forecast_model"])
