"""Weather operators: degree days, normals, regional indices and analog months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflux.functions.numeric import (cooling_degrees, fahrenheit_to_celsius,
                                        heating_degrees, round_half_even)
from gridflux.operators.common import bounded_broadcast, dealt, ordered, running


def daily_degree_days(weather: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Daily mean temperature (°C) and heating/cooling degree days per station.

    Degree days are taken from the daily mean of the non-null hourly °F values.
    """
    daily = weather.groupBy("station_code", F.to_date("ts").alias("day")) \
        .agg(F.avg("temperature_2m").alias("_f"))
    t_c = fahrenheit_to_celsius("_f")
    return daily.select("station_code", "day", t_c.alias("t_c"),
                        heating_degrees(t_c, base_c).alias("hdd"),
                        cooling_degrees(t_c, base_c).alias("cdd"))


def climate_normals(daily: DataFrame) -> DataFrame:
    """Mean degree days per station and calendar day over all years.

    Degree days are computed per day first and averaged afterwards; 29
    February forms its own group.
    """
    g = daily.groupBy("station_code", F.month("day").alias("month"),
                      F.dayofmonth("day").alias("day_of_month"))
    out = g.agg(F.avg("hdd").alias("normal_hdd"), F.avg("cdd").alias("normal_cdd"),
                F.count("hdd").alias("years"),
                F.count(F.coalesce("hdd", "cdd")).alias("_any"))
    return out.filter(F.col("_any") > 0).drop("_any")


def extend_with_normals(normals: DataFrame, stations: DataFrame, as_of: str,
                        lead_days: int = 16, years: int = 3) -> DataFrame:
    """Days after ``as_of + lead_days`` up to ``years`` calendar years later,
    each taking the station's normal for its calendar day (null if none)."""
    start = F.date_add(F.lit(as_of).cast("date"), lead_days)
    days = stations.select("station_code").distinct().select(
        "station_code", F.explode(F.sequence(F.date_add(start, 1),
                                             F.add_months(start, 12 * years))).alias("day"))
    days = days.withColumn("month", F.month("day")).withColumn("day_of_month",
                                                               F.dayofmonth("day"))
    return (days.join(normals, ["station_code", "month", "day_of_month"], "left")
            .select("station_code", "day", F.col("normal_hdd").alias("hdd"),
                    F.col("normal_cdd").alias("cdd")))


def weighted_index(station_days: DataFrame, stations: DataFrame, digits: int = 2
                   ) -> DataFrame:
    """Regional daily HDD and CDD indices: sum of weight x station value.

    Only stations with a weight take part, weights are not renormalised.  If a
    weighted station has no value that day the index is 0 and ``complete`` is
    false.  Indices are rounded half to even.
    """
    st = stations.select("station_code", "region", "hdd_weight", "cdd_weight")
    expected = st.groupBy("region").agg(F.count("hdd_weight").alias("_nh"),
                                        F.count("cdd_weight").alias("_nc"))
    joined = station_days.join(st, "station_code")
    has_h = F.col("hdd_weight").isNotNull() & F.col("hdd").isNotNull()
    has_c = F.col("cdd_weight").isNotNull() & F.col("cdd").isNotNull()
    agg = joined.groupBy("region", "day").agg(
        F.sum(F.when(has_h, F.col("hdd_weight") * F.col("hdd"))).alias("_h"),
        F.sum(F.when(has_c, F.col("cdd_weight") * F.col("cdd"))).alias("_c"),
        F.count_if(has_h).alias("_gh"), F.count_if(has_c).alias("_gc"))
    out = agg.join(expected, "region")
    ok_h, ok_c = F.col("_gh") >= F.col("_nh"), F.col("_gc") >= F.col("_nc")
    return out.select(
        "region", "day",
        F.when(ok_h, round_half_even(F.coalesce(F.col("_h"), F.lit(0.0)), digits))
        .otherwise(F.lit(0.0)).alias("hdd_index"),
        F.when(ok_c, round_half_even(F.coalesce(F.col("_c"), F.lit(0.0)), digits))
        .otherwise(F.lit(0.0)).alias("cdd_index"),
        (ok_h & ok_c).alias("complete"))


def station_spread(weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean, max - min and count of non-null station temperatures per region-hour."""
    joined = weather.join(stations.select("station_code", "region"), "station_code")
    t = F.col("temperature_2m")
    return joined.groupBy("region", "ts").agg(
        F.avg(t).alias("mean_t"), (F.max(t) - F.min(t)).alias("spread_t"),
        F.count(t).alias("stations"))


def latest_regional_mean(weather: DataFrame, stations: DataFrame, value: str = "temperature_2m"
                         ) -> DataFrame:
    """Mean over a region's stations of each one's latest non-null value, per (region, ts).

    A station that is silent at an hour still counts with what it last reported.  Each new
    reading changes the region's total by its difference from the station's previous one, so
    the changes of an hour are summed first and a running total replaces a fill of every
    station at every hour.  Decimals keep that total exact.
    """
    own = F.col(value).cast("decimal(20,10)")
    before = F.last(own, ignorenulls=True).over(
        ordered(["station_code"]).rowsBetween(Window.unboundedPreceding, -1))
    steps = (dealt(weather.join(stations.select("station_code", "region"), "station_code"),
                   ["station_code"], least=stations.count())
             .withColumn("_before", before)
             .groupBy("region", "ts").agg(
                 F.sum(own - F.coalesce("_before", F.lit(0))).alias("_change"),
                 F.count_if(own.isNotNull() & F.col("_before").isNull()).alias("_new")))
    total, known = (F.sum(c).over(running(["region"])) for c in ("_change", "_new"))
    return steps.select("region", "ts", F.when(known > 0, total.cast("double") / known).alias(value))


def analog_extend(weather: DataFrame, month_map: DataFrame, value: str = "temperature_2m",
                  digits: int = 2) -> DataFrame:
    """Replay mapped historical months as future months, hour by hour.

    A row keeps its day of month and time; dates that do not exist in the
    target month are dropped.  Only rows after the station's latest existing
    hour are returned; where two source months land on one hour the later
    source month wins.
    """
    mm = bounded_broadcast(month_map.select("target_month", "source_month"))
    latest = weather.groupBy("station_code").agg(F.max("ts").alias("_latest"))
    src = weather.select("station_code", "ts", value,
                         F.date_format("ts", "yyyy-MM").alias("source_month"))
    moved = src.join(mm, "source_month")
    target_year = F.substring("target_month", 1, 4).cast("int")
    target_mon = F.substring("target_month", 6, 2).cast("int")
    new_ts = F.try_make_timestamp_ntz(target_year, target_mon, F.dayofmonth("ts"),
                                      F.hour("ts"), F.minute("ts"), F.second("ts"))
    moved = (moved.withColumn("_ts", new_ts).filter(F.col("_ts").isNotNull())
             .join(latest, "station_code").filter(F.col("_ts") > F.col("_latest")))
    best = moved.groupBy("station_code", F.col("_ts").alias("ts")).agg(
        F.max_by(F.col(value), F.col("source_month")).alias(value))
    return best.select("station_code", "ts", round_half_even(value, digits).alias(value),
                       F.lit(True).alias("is_analog"))
