"""Station weather payloads to hourly station rows.

A payload block holds one value array per variable for the hours
``start_s + i * interval_s < end_s``.  Blocks overlap (recent over archive,
forecast issues over each other), so every hour keeps exactly one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.functions.parse import epoch_to_ntz
from gridflux.operators.common import parts_for
from gridflux.sources.feeds import pick_per_key

WEATHER_VARIABLES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
# Source precedence where blocks overlap: a higher number wins.
SOURCE_PRIORITY = {"archive": 1, "recent": 2, "forecast": 3}


def expand_weather_blocks(blocks: DataFrame,
                          variables: Sequence[str] = WEATHER_VARIABLES) -> DataFrame:
    """One row per (block, covered hour) with element i of each variable array.

    A missing, null or too-short array gives a null value for that hour.
    """
    steps = F.greatest(
        F.ceil((F.col("end_s") - F.col("start_s")) / F.col("interval_s")), F.lit(0))
    idx = F.explode(F.sequence(F.lit(0), (steps - 1).cast("int"))).alias("i")
    exploded = (blocks
                .filter(F.col("interval_s") > 0)
                .filter(F.col("end_s") > F.col("start_s"))
                .select("block_id", "station_code", "source", "requested_at",
                        "start_s", "interval_s", *variables, idx))
    priority = F.create_map(*[F.lit(x) for kv in SOURCE_PRIORITY.items() for x in kv])
    return exploded.select(
        "block_id", "station_code", "source", "requested_at",
        F.coalesce(F.try_element_at(priority, F.col("source")), F.lit(0)).alias("priority"),
        epoch_to_ntz(F.col("start_s") + F.col("i") * F.col("interval_s")).alias("ts"),
        *[F.get(F.col(v), F.col("i")).alias(v) for v in variables])


def load_station_weather(blocks: DataFrame,
                         variables: Sequence[str] = WEATHER_VARIABLES) -> DataFrame:
    """One row per (station_code, ts): forecast over recent over archive, then
    the latest request, ties to the higher block id.  The winner's nulls stand."""
    hours = expand_weather_blocks(blocks, variables)
    out = pick_per_key(hours, ["station_code", "ts"],
                       ["priority", "requested_at", "block_id"],
                       [*variables, "source", "block_id"], least=parts_for(hours))
    return out.select("station_code", "ts", *variables, "source", "block_id")


def splice_forecast_weather(blocks: DataFrame) -> DataFrame:
    """History (archive/recent) plus forecast hours strictly after each station's
    last history hour; all forecast hours for a station without history."""
    hours = expand_weather_blocks(blocks, ["temperature_2m"])
    is_fc = F.col("source") == "forecast"
    history = pick_per_key(hours.filter(~is_fc), ["station_code", "ts"],
                           ["priority", "requested_at", "block_id"],
                           ["temperature_2m", "source"])
    forecast = pick_per_key(hours.filter(is_fc), ["station_code", "ts"],
                            ["requested_at", "block_id"],
                            ["temperature_2m", "source"])
    last_hist = history.groupBy("station_code").agg(F.max("ts").alias("_last"))
    later = (forecast.join(last_hist, "station_code", "left")
             .filter(F.col("_last").isNull() | (F.col("ts") > F.col("_last")))
             .drop("_last"))
    return history.unionByName(later).select("station_code", "ts", "temperature_2m",
                                             "source")
