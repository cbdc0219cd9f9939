"""Closed-form forecasts and forecast post-processing, one Spark job for all series.

Horizons are generated per series by exploding a small step range next to
per-series statistics; history values are reached by equi-joins on row
position, never by collecting a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import dealt, ordered, whole

# Weights of the last three seasonal periods, most recent first.
SEASONAL_WEIGHTS = [0.5, 0.3, 0.2]
# Day-type and hour-type factors of the profile forecast, per sector:
# (workday, weekend, business hours, night).
PROFILE_FACTORS = {
    "commercial": (1.2, 0.6, 1.3, 0.7),
    "industrial": (1.1, 0.8, 1.15, 0.85),
}


def with_position(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Add 0-based ``pos``, series length ``n`` and last time ``last_ts``."""
    k = list(keys)
    return (df.withColumn("pos", F.row_number().over(ordered(k, ts)) - 1)
            .withColumn("n", F.count(F.lit(1)).over(whole(k)))
            .withColumn("last_ts", F.max(ts).over(whole(k))))


def horizon(series: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """One row per series and step ``h`` in ``0 .. steps - 1`` with its time."""
    return (series.select(*keys, "n", "last_ts").distinct()
            .select(*keys, "n", "last_ts",
                    F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("h"))
            .withColumn("ts", F.timestamp_add("HOUR", F.col("h") + 1, F.col("last_ts"))))


def tail_stats(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts",
               rows: int = 168, trend_span: int = 23) -> DataFrame:
    """Final-week statistics of each series' non-null values: mean, sample std
    (null for one row), last value and time, and the trend
    ``(last - value trend_span rows earlier) / trend_span`` (0 when shorter)."""
    k = list(keys)
    s = dealt(df.filter(F.col(value).isNotNull()), k).withColumn(
        "_rn", F.row_number().over(ordered(k, ts, descending=True)))
    s = s.filter(F.col("_rn") <= max(rows, trend_span + 1))
    x, tail = F.col(value), F.col("_rn") <= rows
    agg = s.groupBy(*k).agg(
        F.max(ts).alias("last_ts"),
        F.avg(F.when(tail, x)).alias("mean"),
        F.stddev_samp(F.when(tail, x)).alias("std"),
        F.max_by(x, ts).alias("last"),
        F.max(F.when(F.col("_rn") == trend_span + 1, x)).alias("_early"),
        F.count(F.lit(1)).alias("_rows"))
    trend = F.when(F.col("_rows") >= trend_span + 1,
                   (F.col("last") - F.col("_early")) / trend_span).otherwise(F.lit(0.0))
    return agg.select(*k, "last_ts", "mean", "std", "last", trend.alias("trend"))


def seasonal_naive(df: DataFrame, keys: Sequence[str], value: str, period: int,
                   steps: int, ts: str = "ts") -> DataFrame:
    """Weighted mean of the same phase in the last three periods.

    Candidates ``n - k * period + h`` (k = 1 .. min(n div period, 3)) inside
    the history keep weights 0.5, 0.3, 0.2 in k order, renormalised; with no
    candidate the value at ``h mod n`` is used.
    """
    k = list(keys)
    s = with_position(df.filter(F.col(value).isNotNull()), k, ts)
    hz = horizon(s, k, steps)
    cand = (hz.select(*k, "h", "n",
                      F.explode(F.sequence(F.lit(1), F.lit(len(SEASONAL_WEIGHTS)))).alias("k"))
            .withColumn("pos", F.col("n") - F.col("k") * period + F.col("h"))
            .filter((F.col("k") <= F.floor(F.col("n") / period)) & (F.col("pos") >= 0)
                    & (F.col("pos") < F.col("n"))))
    needed = s.filter(F.col("pos") >= F.col("n") - len(SEASONAL_WEIGHTS) * period)
    vals = cand.join(needed.select(*k, "pos", F.col(value).alias("_x")), [*k, "pos"])
    weights = F.array(*[F.lit(w) for w in SEASONAL_WEIGHTS])
    order = F.row_number().over(ordered([*k, "h"], "k"))
    vals = vals.withColumn("_w", F.element_at(weights, order))
    blended = vals.groupBy(*k, "h").agg(
        (F.sum(F.col("_w") * F.col("_x")) / F.sum("_w")).alias("_f"))
    fallback = (hz.withColumn("pos", F.col("h") % F.col("n"))
                .join(s.filter(F.col("pos") < steps).select(*k, "pos", F.col(value).alias("_y")),
                      [*k, "pos"], "left"))
    out = fallback.join(blended, [*k, "h"], "left")
    return out.select(*k, F.col("h").cast("int").alias("h"), "ts",
                      F.coalesce(F.col("_f"), F.col("_y")).alias("forecast"))


def profile_forecast(df: DataFrame, keys: Sequence[str], value: str, steps: int,
                     sector: str = "commercial", ts: str = "ts",
                     weekly_min_rows: int = 672) -> DataFrame:
    """Repeat a mean weekly (168-row, when n >= ``weekly_min_rows``) or daily
    profile, scaled by day-type and business-hour factors.  Phases are row
    positions; rows with null values count toward n but not the means."""
    workday, weekend, business, night = PROFILE_FACTORS[sector]
    k = list(keys)
    s = with_position(df, k, ts).withColumn(
        "P", F.when(F.col("n") >= weekly_min_rows, F.lit(168)).otherwise(F.lit(24)))
    s = s.withColumn("j", F.col("pos") % F.col("P"))
    prof = s.groupBy(*k, "P", "j").agg(F.avg(value).alias("_mean"))
    hour = F.col("j") % 24
    hour_factor = F.when(hour.between(8, 18), F.lit(business)).otherwise(F.lit(night))
    day_factor = F.when(F.col("P") == 24, F.lit(1.0)) \
        .when(F.floor(F.col("j") / 24) < 5, F.lit(workday)).otherwise(F.lit(weekend))
    prof = prof.withColumn("_p", F.col("_mean") * day_factor * hour_factor)
    hz = horizon(s, k, steps).join(s.select(*k, "P").distinct(), k) \
        .withColumn("j", F.col("h") % F.col("P"))
    out = hz.join(prof.select(*k, "j", "_p"), [*k, "j"], "left")
    return out.select(*k, F.col("h").cast("int").alias("h"), "ts",
                      F.col("_p").alias("forecast"))


def smooth_boundary(pred: DataFrame, stats: DataFrame, keys: Sequence[str],
                    value: str = "p", hours: int = 6, z: float = 2.0,
                    clip_hours: int = 24) -> DataFrame:
    """Remove an implausible jump between the last actual and the forecast.

    ``pred`` holds (keys, h, value); ``stats`` holds (keys, last, std, trend)
    as from ``tail_stats``.  Only when std > 0 and |jump| / std > z, with
    jump = p0 - last: subtract jump * exp(-3h/hours) for h < hours, then for
    h < clip_hours clip to last +- std * (z + h/12), widened on the trend's
    side by trend * (h + 1), and keep within [0, 1].
    """
    k = list(keys)
    p0 = F.max(F.when(F.col("h") == 0, F.col(value))).over(whole(k))
    s = pred.join(stats.select(*k, "last", "std", "trend"), k, "left") \
        .withColumn("_jump", p0 - F.col("last"))
    active = (F.col("std") > 0) & (F.abs(F.col("_jump")) / F.col("std") > z)
    h = F.col("h").cast("double")
    x = F.col(value)
    shifted = F.when(F.col("h") < hours, x - F.col("_jump") * F.exp(-3.0 * h / hours)) \
        .otherwise(x)
    width = F.col("std") * (F.lit(z) + h / 12.0)
    lift = F.col("trend") * (h + 1)
    upper = F.col("last") + width + F.when(F.col("trend") > 0, lift).otherwise(F.lit(0.0))
    lower = F.col("last") - width + F.when(F.col("trend") < 0, lift).otherwise(F.lit(0.0))
    bounded = F.when(F.col("h") < clip_hours,
                     F.least(F.greatest(shifted, lower), upper)).otherwise(shifted)
    unit = F.least(F.greatest(bounded, F.lit(0.0)), F.lit(1.0))
    adjusted = F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(active, unit).otherwise(x)
    return s.withColumn(value, adjusted).drop("last", "std", "trend", "_jump")


def training_windows(df: DataFrame, keys: Sequence[str], value: str, inputs: int = 144,
                     outputs: int = 12, ts: str = "ts") -> DataFrame:
    """Sliding (history, target) windows over runs of consecutive hours.

    A window starts at every row whose next ``inputs + outputs - 1`` rows
    exist and are each one hour apart (rows are unique per hour, so the last
    row lying exactly ``span - 1`` hours later proves there is no gap).
    """
    k = list(keys)
    span = inputs + outputs
    w = ordered(k, ts)
    s = df.filter(F.col(value).isNotNull()).select(
        *k, F.col(ts).alias("start_ts"),
        F.lead(ts, span - 1).over(w).alias("_end"),
        F.collect_list(value).over(w.rowsBetween(0, span - 1)).alias("_v"))
    s = s.filter(F.col("_end") == F.timestamp_add("HOUR", F.lit(span - 1), F.col("start_ts")))
    return s.select(*k, "start_ts", F.slice("_v", 1, inputs).alias("history"),
                    F.slice("_v", inputs + 1, outputs).alias("target"))


def standardize(df: DataFrame, keys: Sequence[str], value: str, fit_filter: Column
                ) -> DataFrame:
    """(x - mean) / std with population statistics fitted on ``fit_filter`` rows;
    a zero or undefined std scales by 1, a missing mean leaves nulls."""
    k = list(keys)
    fit = F.when(fit_filter, F.col(value))
    mean = F.avg(fit).over(whole(k))
    std = F.stddev_pop(fit).over(whole(k))
    scale = F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)
    return df.withColumn("z", (F.col(value) - mean) / scale)
