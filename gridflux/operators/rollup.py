"""Aggregations: daily and monthly totals, regional roll-ups, series profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.functions.numeric import round_half_even
from gridflux.operators.common import ordered


def daily_totals(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts",
                 dense: bool = False, out: str = "total") -> DataFrame:
    """Hourly to daily sums per series; a day whose values are all null is 0.

    ``hours`` counts non-null values.  With ``dense`` every day between a
    series' first and last day appears, empty days as 0; the missing days are
    generated from each day's successor, so no calendar join is needed.
    """
    day = (df.groupBy(*keys, F.to_date(ts).alias("day"))
           .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(out),
                F.count(value).alias("hours")))
    if not dense:
        return day
    nxt = F.lead("day").over(ordered(keys, "day"))
    gaps = (day.select(*keys, "day", nxt.alias("_next"))
            .filter(F.date_diff("_next", "day") > 1)
            .select(*keys, F.explode(F.sequence(F.date_add("day", 1),
                                                F.date_sub("_next", 1))).alias("day"))
            .select(*keys, "day", F.lit(0.0).alias(out), F.lit(0).cast("long").alias("hours")))
    return day.unionByName(gaps)


def monthly_summary(daily: DataFrame, keys: Sequence[str], value: str,
                    day: str = "day") -> DataFrame:
    """Monthly sum, mean of daily values and number of days."""
    return (daily.groupBy(*keys, F.trunc(day, "month").alias("month"))
            .agg(F.sum(value).alias("total"), F.avg(value).alias("mean_daily"),
                 F.count(F.lit(1)).alias("days")))


def series_profile(df: DataFrame, keys: Sequence[str], value: str,
                   ts: str = "ts") -> DataFrame:
    """Count, nulls, all-null flag, time span, mean, sample std, min, exact
    median and max of each series."""
    x = F.col(value)
    n = F.count(x)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x.isNull()).alias("nulls"),
        (n == 0).alias("all_null"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.avg(x).alias("mean"),
        F.when(n >= 2, F.stddev_samp(x)).alias("std"),
        F.min(x).alias("min"), F.median(x).alias("median"), F.max(x).alias("max"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probabilities: Sequence[float] = (0.05, 0.5, 0.95),
                     accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quantiles per series (rank error about 1/accuracy)."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    return (df.filter(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(value).alias("values"), q.alias("_q"))
            .select(*keys, "values", *[F.col("_q")[i].alias(nm)
                                       for i, nm in enumerate(names)]))


def region_day_rollup(df: DataFrame, value: str, region: str = "region",
                      day: str = "day", regional_digits: int = 3,
                      total_digits: int = 0) -> DataFrame:
    """Daily totals per region and a daily all-region total (region null).

    The total is summed from unrounded regional partial sums, so it equals the
    rounded sum of all hourly inputs.  Two small aggregates replace a grouping
    set, which would duplicate every input row.
    """
    regional = df.groupBy(day, region).agg(F.sum(value).alias("_s"))
    total = regional.groupBy(day).agg(F.sum("_s").alias("_s")) \
        .select(day, F.lit(None).cast("string").alias(region), "_s")
    return (regional.select(day, region, round_half_even("_s", regional_digits).alias(value))
            .unionByName(total.select(day, region,
                                      round_half_even("_s", total_digits).alias(value))))
