"""Station weather jobs: hourly loading, fills, degree days, normals and indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.numeric import (cooling_degrees, heating_degrees, round_half_even,
                                        truncate_tenths)
from gridflux.operators import gaps
from gridflux.operators import weather as wx
from gridflux.session import work_path
from gridflux.sources import sinks
from gridflux.sources import weather as wsrc
from gridflux.sources.tables import read_table


def station_weather(spark: SparkSession, base: str, blocks: str = "weather_blocks") -> DataFrame:
    """Hourly station weather (see ``sources.weather.load_station_weather``)."""
    return wsrc.load_station_weather(read_table(spark, base, blocks))


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations")


def load_station_weather(spark: SparkSession, base: str) -> DataFrame:
    """Write hourly station weather partitioned by station and read it back."""
    path = work_path(spark, "station_weather")
    sinks.write_table(station_weather(spark, base), path, ["station_code"])
    return spark.read.parquet(path).select("station_code", "ts", *wsrc.WEATHER_VARIABLES,
                                           "source", "block_id")


def splice_forecast_weather(spark: SparkSession, base: str) -> DataFrame:
    """Station history plus forecast hours after its last historical hour."""
    return wsrc.splice_forecast_weather(read_table(spark, base, "weather_blocks"))


def forward_fill_weather(spark: SparkSession, base: str) -> DataFrame:
    """Each weather variable carried forward over gaps, without limit."""
    w = station_weather(spark, base).select("station_code", "ts", *wsrc.WEATHER_VARIABLES)
    return gaps.forward_fill(w, ["station_code"], wsrc.WEATHER_VARIABLES)


def quantize_values(spark: SparkSession, base: str) -> DataFrame:
    """Temperatures rounded half to even at 0, 2, 3 and 6 dp, and truncated at 1 dp."""
    w = station_weather(spark, base)
    t = F.col("temperature_2m")
    return w.select("station_code", "ts",
                    *[round_half_even(t, d).alias(f"r{d}") for d in (0, 2, 3, 6)],
                    truncate_tenths(t).alias("t1"))


def daily_station_degree_days(spark: SparkSession, base: str) -> DataFrame:
    """Daily heating and cooling degree days per station on an 18 °C base."""
    return wx.daily_degree_days(station_weather(spark, base))


def hourly_degree_days(spark: SparkSession, base: str, heat_base: float = 65.0,
                       cool_base: float = 65.0) -> DataFrame:
    """Hourly °F degree days and squared terms for the demand models."""
    t = F.col("temperature_2m")
    hdd = heating_degrees(t, heat_base)
    return station_weather(spark, base).select(
        "station_code", "ts", hdd.alias("hdd"), cooling_degrees(t, cool_base).alias("cdd"),
        (hdd * hdd).alias("hdd_sq"), (t * t).alias("t_sq"))


def climate_normals(spark: SparkSession, base: str) -> DataFrame:
    """Degree-day normals per station and calendar day."""
    return wx.climate_normals(wx.daily_degree_days(station_weather(spark, base)))


def normals_outlook(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    w = station_weather(spark, base)
    normals = wx.climate_normals(wx.daily_degree_days(w))
    return wx.extend_with_normals(normals, w, as_of)


def extend_with_normals(spark: SparkSession, base: str, as_of: str = "2025-06-30"
                        ) -> DataFrame:
    """Three years of normal degree days after the 16-day forecast horizon."""
    return normals_outlook(spark, base, as_of)


def weighted_degree_day_index(spark: SparkSession, base: str) -> DataFrame:
    """Regional daily degree-day index from weighted station values."""
    daily = wx.daily_degree_days(station_weather(spark, base))
    return wx.weighted_index(daily, stations(spark, base))


def publish_degree_day_index(spark: SparkSession, base: str, as_of: str = "2025-06-30",
                             blocks: str = "weather_blocks", station_table: str = "stations"
                             ) -> DataFrame:
    """Publish observed, forecast and normal-day indices as the only current vintage.

    ``blocks`` and ``station_table`` name the weather tables to use.
    """
    w = station_weather(spark, base, blocks)
    observed = wx.daily_degree_days(w).select("station_code", "day", "hdd", "cdd")
    normals = wx.extend_with_normals(wx.climate_normals(wx.daily_degree_days(w)), w, as_of)
    index = wx.weighted_index(observed.unionByName(normals), read_table(spark, base, station_table))
    batch = index.withColumn("published", F.lit(as_of).cast("date"))
    path = work_path(spark, "degree_day_index")
    sinks.replace_keys(spark, path, batch, ["region", "day", "published"], ["published"])
    out = sinks.keep_latest_partitions(spark, path, "published", 1)
    return out.select("region", "day", "published", "hdd_index", "cdd_index", "complete")


def station_temperature_spread(spark: SparkSession, base: str) -> DataFrame:
    """Mean, spread and count of station temperatures per region and hour."""
    return wx.station_spread(station_weather(spark, base), stations(spark, base))


def analog_extend_weather(spark: SparkSession, base: str) -> DataFrame:
    """Future station hours replayed from mapped historical months."""
    return wx.analog_extend(station_weather(spark, base),
                            read_table(spark, base, "analog_months"))
