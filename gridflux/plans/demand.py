"""Demand-side jobs: load, demand forecast, interchange and net generation.

Each job takes ``(spark, base)`` with ``base`` the folder of landed tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.functions.calendar import calendar_columns, cyclical_columns
from gridflux.operators import align, decompose, forecast, gaps, rollup
from gridflux.operators.common import ordered, whole
from gridflux.plans.grid import fuel_mix
from gridflux.session import work_path
from gridflux.sources import feeds, sinks
from gridflux.sources.tables import read_table

log = logging.getLogger(__name__)

# Demand type codes and their wide column names.
DEMAND_COLUMNS = {"D": "d_mw", "DF": "df_mw", "TI": "ti_mw", "NG": "ng_mw"}
# Start of the model training period, origin of ``years_since_start``.
TRAIN_START = "2019-01-01 00:00:00"


def grid_demand(spark: SparkSession, base: str) -> DataFrame:
    """Hourly demand-side values (see ``feeds.load_grid_demand``)."""
    return feeds.load_grid_demand(read_table(spark, base, "demand_records"))


def demand_type(spark: SparkSession, base: str, code: str) -> DataFrame:
    return grid_demand(spark, base).filter(F.col("type") == code)


def load_grid_demand(spark: SparkSession, base: str) -> DataFrame:
    """Write the hourly load and interchange table and read it back."""
    path = work_path(spark, "grid_demand")
    sinks.write_table(grid_demand(spark, base).withColumn("ts_month", F.trunc("ts", "month")),
                      path, ["ts_month"])
    return spark.read.parquet(path).select("respondent", "respondent_name", "type", "ts",
                                           "mw", "landed_at", "record_id")


def align_load_generation(spark: SparkSession, base: str) -> DataFrame:
    """Load, interchange and gas generation per respondent on their union of hours."""
    gd = grid_demand(spark, base)
    frames = {
        "load_mw": gd.filter(F.col("type") == "D"),
        "interchange_mw": gd.filter(F.col("type") == "TI"),
        "ng_mw": fuel_mix(spark, base).filter(F.col("fuel_type") == "NG"),
    }
    return align.align_many(frames, ["respondent"]).select(
        "respondent", "ts", "load_mw", "interchange_mw", "ng_mw")


def demand_wide(spark: SparkSession, base: str) -> DataFrame:
    gd = grid_demand(spark, base)
    frames = {name: gd.filter(F.col("type") == code) for code, name in DEMAND_COLUMNS.items()}
    return align.align_many(frames, ["respondent"])


def align_demand_types(spark: SparkSession, base: str) -> DataFrame:
    """All demand-side types of a respondent aligned on the union of their hours."""
    return demand_wide(spark, base).select("respondent", "ts", *DEMAND_COLUMNS.values())


def centered_moving_mean(spark: SparkSession, base: str) -> DataFrame:
    """Centred 24-row moving mean of each respondent's load (at least 12 values)."""
    d = demand_type(spark, base, "D")
    return gaps.centered_mean(d, ["respondent"], "mw", 24, 12).select(
        "respondent", "ts", "smooth")


def decompose_classical(spark: SparkSession, base: str) -> DataFrame:
    """Classical trend/seasonal/residual split of each respondent's load."""
    return decompose.decompose_classical(demand_type(spark, base, "D"), ["respondent"], "mw")


def decompose_multiscale(spark: SparkSession, base: str) -> DataFrame:
    """Multi-scale fallback decomposition of each respondent's load."""
    return decompose.decompose_multiscale(demand_type(spark, base, "D"), ["respondent"], "mw")


def seasonal_naive_forecast(spark: SparkSession, base: str, period: int = 24,
                            steps: int = 48) -> DataFrame:
    """48-hour seasonal-naive load forecast per respondent."""
    return forecast.seasonal_naive(demand_type(spark, base, "D"), ["respondent"], "mw",
                                   period, steps)


def profile_forecast(spark: SparkSession, base: str, steps: int = 48) -> DataFrame:
    """48-hour commercial-profile load forecast per respondent."""
    return forecast.profile_forecast(demand_type(spark, base, "D"), ["respondent"], "mw",
                                     steps, "commercial")


def training_windows(spark: SparkSession, base: str) -> DataFrame:
    """144-hour history and 12-hour target windows over each load series."""
    return forecast.training_windows(demand_type(spark, base, "D"), ["respondent"], "mw")


def calendar_table(spark: SparkSession, base: str) -> DataFrame:
    hours = grid_demand(spark, base).select("ts").distinct()
    return hours.select("ts", *calendar_columns("ts", TRAIN_START))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar features of every hour seen in the demand feed."""
    return calendar_table(spark, base)


def cyclical_features(spark: SparkSession, base: str) -> DataFrame:
    """Sine/cosine encodings of the calendar features."""
    return calendar_table(spark, base).select("ts", *cyclical_columns())


def overlay_predictions(aligned: DataFrame, predictions: DataFrame) -> DataFrame:
    """Replace ``d_mw`` with the predictions; hours without one become null."""
    return align.overlay(aligned, predictions, ["respondent"], ["d_mw"]).select(
        "respondent", "ts", "d_mw", "df_mw", "ti_mw")


COVARIATES = ["d_mw", "df_mw", "ti_mw"]


def standardize_covariates(spark: SparkSession, base: str,
                           cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """z-scores of each covariate with statistics of the rows before ``cutoff``."""
    wide = demand_wide(spark, base)
    long = wide.unpivot(["respondent", "ts"], COVARIATES, "covariate", "x")
    fit = F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")
    return forecast.standardize(long, ["respondent", "covariate"], "x", fit).select(
        "respondent", "covariate", "ts", "z")


def interpolate_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Row-position linear interpolation of each respondent's load."""
    d = demand_type(spark, base, "D").select("respondent", "ts", "mw")
    return gaps.interpolate_by_position(d, ["respondent"], "mw")


def fill_series_edges(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free demand-side series: forward, then backward, then zero."""
    gd = grid_demand(spark, base).select("respondent", "type", "ts", "mw")
    return gaps.fill_edges(gd, ["respondent", "type"], ["mw"], default=0.0)


def bridge(history: DataFrame, future: DataFrame, rows: int = 168) -> DataFrame:
    """Last ``rows`` history rows plus future rows, tagged, one row per hour,
    history first; ``gap_hours`` = hours between the sides minus 1."""
    k = ["respondent"]
    h = (history.withColumn("_rn", F.row_number().over(ordered(k, "ts", descending=True)))
         .filter(F.col("_rn") <= rows).select(*k, "ts", "mw", F.lit("historical").alias("tag"),
                                                F.lit(0).alias("_prio")))
    f = future.select(*k, "ts", "mw", F.lit("future").alias("tag"), F.lit(1).alias("_prio"))
    both = h.unionByName(f)
    one = both.groupBy(*k, "ts").agg(F.min_by(F.struct("mw", "tag"), "_prio").alias("_r"))
    last_h = F.max(F.when(F.col("_r.tag") == "historical", F.col("ts"))).over(whole(k))
    first_f = F.min(F.when(F.col("_r.tag") == "future", F.col("ts"))).over(whole(k))
    gap = F.timestamp_diff("HOUR", last_h, first_f) - 1
    return one.select(*k, "ts", F.col("_r.mw").alias("mw"), F.col("_r.tag").alias("tag"),
                      gap.alias("gap_hours"))


def bridge_report(bridged: DataFrame, tolerance: int = 1) -> DataFrame:
    """Respondents whose history/forecast gap or overlap exceeds ``tolerance`` hours."""
    return (bridged.select("respondent", "gap_hours").distinct()
            .filter(F.abs(F.col("gap_hours")) > tolerance))


def bridge_history(spark: SparkSession, base: str,
                   cutoff: str = "2025-06-29 23:00:00") -> DataFrame:
    """Last week of actual load joined to the demand forecast after ``cutoff``."""
    gd = grid_demand(spark, base)
    c = F.lit(cutoff).cast("timestamp_ntz")
    hist = gd.filter((F.col("type") == "D") & F.col("mw").isNotNull() & (F.col("ts") <= c))
    fut = gd.filter((F.col("type") == "DF") & (F.col("ts") > c))
    out = bridge(hist, fut)
    for row in bridge_report(out).collect():
        log.warning("respondent %s: forecast starts %s hours from history",
                    row["respondent"], row["gap_hours"])
    return out


def stitch_actuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual load where known, else the demand forecast, per respondent and hour."""
    wide = demand_wide(spark, base)
    return wide.select(
        "respondent", "ts", F.coalesce("d_mw", "df_mw").alias("mw"),
        F.when(F.col("d_mw").isNotNull(), "actual")
        .when(F.col("df_mw").isNotNull(), "forecast").alias("source"))


def forecast_sanity_check(spark: SparkSession, base: str, forecast_start: str = "2025-06-24",
                          window_days: int = 30, flat_std: float = 0.05) -> DataFrame:
    """Daily forecast statistics against the last 30 history days; flags flat forecasts."""
    gd = grid_demand(spark, base)
    daily = rollup.daily_totals(gd.filter(F.col("type").isin("D", "DF")),
                                ["respondent", "type"], "mw", out="total")
    start = F.lit(forecast_start).cast("date")
    hist = daily.filter((F.col("type") == "D") & (F.col("day") < start))
    hist = hist.withColumn("_rn", F.row_number().over(
        ordered(["respondent"], "day", descending=True)))
    hs = hist.groupBy("respondent").agg(
        F.count(F.lit(1)).alias("_days"),
        F.avg(F.when(F.col("_rn") <= window_days, F.col("total"))).alias("hist_mean"),
        F.stddev_samp(F.when(F.col("_rn") <= window_days, F.col("total"))).alias("hist_std"))
    fc = daily.filter((F.col("type") == "DF") & (F.col("day") >= start)).groupBy(
        "respondent").agg(F.avg("total").alias("fc_mean"),
                          F.stddev_samp("total").alias("fc_std"))
    out = hs.filter(F.col("_days") > window_days).join(fc, "respondent", "left")
    return out.select("respondent", "hist_mean", "hist_std", "fc_mean", "fc_std",
                      (F.col("fc_std") <= flat_std).alias("flat"))


def series_tail(spark: SparkSession, base: str, rows: int = 168, hours: int = 168
                ) -> DataFrame:
    """The last week of each load series, by row count and by elapsed time."""
    d = demand_type(spark, base, "D").select("respondent", "ts", "mw")
    k = ["respondent"]
    rn = F.row_number().over(ordered(k, "ts", descending=True))
    since = F.timestamp_add("HOUR", F.lit(-hours), F.max("ts").over(whole(k)))
    s = d.withColumn("in_rows", rn <= rows).withColumn("in_time", F.col("ts") > since)
    return s.filter(F.col("in_rows") | F.col("in_time"))


def tail_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Mean, spread, last value and recent trend of each load series' final week."""
    return forecast.tail_stats(demand_type(spark, base, "D"), ["respondent"], "mw")
