"""Additive decomposition of hourly series into trend, seasonal and residual.

Centred moving sums come from prefix sums read at fixed row offsets
(``lag``/``lead``) rather than sliding frames, whose cost grows with the frame
width (8,760 rows for a yearly period).  Prefix sums run over the value minus
the series mean so they stay small.  All statistics are windows partitioned
by the series key (phase windows add the phase to it), so the whole
decomposition costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import (backward_filled, forward_filled, ordered,
                                       running, whole)

# Classical periods, largest first, with the series length that selects each.
CLASSICAL_PERIODS = [(8760, 8760), (168, 672), (24, 0)]
# Trend windows of the multi-scale fallback, largest first.
MULTISCALE_WINDOWS = [720, 168, 24]


def positioned(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts"
               ) -> DataFrame:
    """Non-null values ``x`` with 0-based ``pos``, series length ``n``, mean
    ``_m``, centred prefix sum ``_cs`` (inclusive) and its final value."""
    k = list(keys)
    s = (df.filter(F.col(value).isNotNull()).select(*k, ts, F.col(value).alias("x"))
         .withColumn("n", F.count(F.lit(1)).over(whole(k)))
         .withColumn("_m", F.avg("x").over(whole(k)))
         .withColumn("pos", F.row_number().over(ordered(k, ts)) - 1))
    s = s.withColumn("_cs", F.sum(F.col("x") - F.col("_m")).over(running(k, ts)))
    return s.withColumn("_cs_end", F.max_by("_cs", "pos").over(whole(k)))


def window_sum(keys: Sequence[str], back: int, ahead: int, ts: str = "ts"
               ) -> tuple[Column, Column]:
    """Sum of ``x`` over rows ``pos - back .. pos + ahead``, cut at the series
    ends, and the number of rows summed.  Needs the columns of ``positioned``."""
    w = ordered(list(keys), ts)
    upper = F.coalesce(F.lead("_cs", ahead).over(w), F.col("_cs_end")) if ahead > 0 \
        else F.col("_cs")
    lower = F.coalesce(F.lag("_cs", back + 1).over(w), F.lit(0.0))
    count = (F.least(F.col("pos") + ahead, F.col("n") - 1)
             - F.greatest(F.col("pos") - back, F.lit(0)) + 1)
    return upper - lower + count * F.col("_m"), count


def _choose(selector: Column, options: Sequence[tuple[int, Column]]) -> Column:
    out = None
    for key, expr in options:
        out = F.when(selector == key, expr) if out is None else out.when(selector == key, expr)
    return out


def classical_period(n: Column) -> Column:
    out = None
    for period, min_n in CLASSICAL_PERIODS:
        out = F.when(n >= min_n, F.lit(period)) if out is None else \
            out.when(n >= min_n, F.lit(period))
    return out


def decompose_classical(df: DataFrame, keys: Sequence[str], value: str,
                        ts: str = "ts") -> DataFrame:
    """Classical additive decomposition with a centred 2xP moving average.

    P is 8760, 168 or 24 by series length; series shorter than 2P give no
    rows.  Trend ends are continued along the least-squares line through the
    nearest P defined trend values; the seasonal part is the zero-centred mean
    of the detrended series per phase.
    """
    k = list(keys)
    w = ordered(k, ts)
    s = positioned(df, k, value, ts).withColumn("P", classical_period(F.col("n")))
    s = s.filter(F.col("n") >= 2 * F.col("P"))
    options = []
    for period, _ in CLASSICAL_PERIODS:
        h = period // 2
        total, _count = window_sum(k, h, h, ts)
        edges = 0.5 * F.lag("x", h).over(w) + 0.5 * F.lead("x", h).over(w)
        options.append((period, (total - edges) / period))
    half = F.col("P") / 2
    inside = (F.col("pos") >= half) & (F.col("pos") < F.col("n") - half)
    s = s.withColumn("_t", F.when(inside, _choose(F.col("P"), options)))
    left = (F.col("pos") >= half) & (F.col("pos") < half + F.col("P"))
    right = (F.col("pos") >= F.col("n") - half - F.col("P")) & \
        (F.col("pos") < F.col("n") - half)
    ws = whole(k)
    pos_d = F.col("pos").cast("double")
    for side, cond in (("l", left), ("r", right)):
        s = (s.withColumn(f"_b{side}", F.regr_slope(F.when(cond, F.col("_t")),
                                                    F.when(cond, pos_d)).over(ws))
             .withColumn(f"_a{side}", F.regr_intercept(F.when(cond, F.col("_t")),
                                                       F.when(cond, pos_d)).over(ws)))
    trend = F.coalesce(F.col("_t"),
                       F.when(F.col("pos") < half, F.col("_al") + F.col("_bl") * pos_d),
                       F.col("_ar") + F.col("_br") * pos_d)
    s = s.withColumn("trend", trend).withColumn("_d", F.col("x") - F.col("trend"))
    return _seasonal_parts(s, k, [("P", 1.0, True)], ts)


def _seasonal_parts(s: DataFrame, keys: list[str],
                    periods: list[tuple[str | int, float, bool]], ts: str) -> DataFrame:
    """seasonal = sum of weight x phase mean of ``_d`` (zero-centred over the
    phases when ``center``); residual = x - trend - seasonal.  A period given
    as a column name varies by series."""
    seasonal = F.lit(0.0)
    for i, (period, weight, center) in enumerate(periods):
        p = F.col(period) if isinstance(period, str) else F.lit(period)
        s = s.withColumn(f"_ph{i}", F.col("pos") % p)
        s = s.withColumn(f"_pm{i}", F.avg("_d").over(whole([*keys, f"_ph{i}"])))
        if center:
            share = F.col(f"_pm{i}") / F.count(F.lit(1)).over(whole([*keys, f"_ph{i}"]))
            s = s.withColumn(f"_pc{i}", F.sum(share).over(whole(keys)) / p)
            part = F.col(f"_pm{i}") - F.col(f"_pc{i}")
        else:
            part = F.col(f"_pm{i}")
        seasonal = seasonal + F.lit(weight) * part
    s = s.withColumn("seasonal", seasonal)
    return s.select(*keys, ts, "trend", "seasonal",
                    (F.col("x") - F.col("trend") - F.col("seasonal")).alias("residual"))


def multiscale_window(n: Column) -> Column:
    out = None
    for width in MULTISCALE_WINDOWS:
        out = F.when(n >= width, F.lit(width)) if out is None else \
            out.when(n >= width, F.lit(width))
    return out.otherwise(F.lit(MULTISCALE_WINDOWS[-1]))


def decompose_multiscale(df: DataFrame, keys: Sequence[str], value: str,
                         ts: str = "ts") -> DataFrame:
    """Fallback decomposition: centred mean trend over 720, 168 or 24 rows
    (the largest that fits; half the frame required), edge-filled; seasonal =
    daily phase mean + 0.5 x weekly phase mean of the detrended series."""
    k = list(keys)
    s = positioned(df, k, value, ts).withColumn("_w", multiscale_window(F.col("n")))
    options = []
    for width in MULTISCALE_WINDOWS:
        total, count = window_sum(k, width // 2, width // 2 - 1, ts)
        options.append((width, F.when(count >= width // 2, total / count)))
    s = s.withColumn("_t", _choose(F.col("_w"), options))
    s = s.withColumn("trend", F.coalesce(F.col("_t"), forward_filled("_t", k, ts),
                                         backward_filled("_t", k, ts)))
    s = s.withColumn("_d", F.col("x") - F.col("trend"))
    return _seasonal_parts(s, k, [(24, 1.0, False), (168, 0.5, False)], ts)
