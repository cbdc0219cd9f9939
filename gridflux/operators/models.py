"""Fitted forecasts: robust trend lines, degree-day regressions, pooled MLlib models.

Per-series fits are expressed as grouped moment aggregates, so every series
is fitted in the same job and nothing is collected to the driver.  The random
forest is a pooled MLlib fit over all series, with the series' own statistics as scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import ordered

# Huber threshold in units of the robust residual scale.
HUBER_EPSILON = 1.35
# Median absolute deviation to standard deviation for normal errors.
MAD_TO_STD = 0.6745


def _moments(keys: list[str], x: str, y: str, w: Column) -> list[Column]:
    return [F.sum(w).alias("sw"), F.sum(w * F.col(x)).alias("sx"), F.sum(w * F.col(y)).alias("sy"),
            F.sum(w * F.col(x) * F.col(x)).alias("sxx"),
            F.sum(w * F.col(x) * F.col(y)).alias("sxy")]


def _solve(m: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Weighted least-squares line from moments: ``_a`` (intercept) and ``_b``."""
    det = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    b = F.when(det != 0, (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / det) \
        .otherwise(F.lit(0.0))
    a = (F.col("sy") - b * F.col("sx")) / F.col("sw")
    return m.select(*keys, a.alias("_a"), b.alias("_b"), *extra)


def huber_line(df: DataFrame, keys: Sequence[str], x: str, y: str, iterations: int = 10,
               epsilon: float = HUBER_EPSILON) -> DataFrame:
    """Robust (Huber) line of ``y`` on ``x`` per key by iteratively reweighted
    least squares.

    Each round is one grouped aggregate that yields both the new weighted
    moments and the robust residual scale (median absolute residual / 0.6745)
    used by the next round.  The input rows are written once and the small
    coefficient table after every round, so rounds never recompute lineage.
    """
    k = list(keys)
    rows = df.select(*k, x, y).filter(F.col(y).isNotNull()).checkpoint()
    coef = _solve(rows.groupBy(*k).agg(*_moments(k, x, y, F.lit(1.0))), k,
                  [F.lit(None).cast("double").alias("_s")])
    for _ in range(iterations):
        r = rows.join(coef, k).withColumn(
            "_r", F.abs(F.col(y) - F.col("_a") - F.col("_b") * F.col(x)))
        limit = F.lit(epsilon) * F.col("_s")
        weight = F.when(F.col("_s").isNull() | (F.col("_s") <= 0) | (F.col("_r") <= limit),
                        F.lit(1.0)).otherwise(limit / F.col("_r"))
        m = r.groupBy(*k).agg(*_moments(k, x, y, weight),
                              (F.percentile_approx("_r", 0.5, 10_000) / MAD_TO_STD).alias("_s"))
        coef = _solve(m, k, ["_s"]).checkpoint()
    return coef.select(*k, F.col("_a").alias("intercept"), F.col("_b").alias("slope"))


def damped_trend(trend: DataFrame, keys: Sequence[str], steps: int = 48, damping: float = 0.95,
                 recent: int = 168, ts: str = "ts") -> DataFrame:
    """Extend each series' trend: Huber line on row position, blended toward the
    mean of its last ``recent`` trend values as ``line * d^h + m * (1 - d^h)``."""
    k = list(keys)
    s = (trend.filter(F.col("trend").isNotNull())
         .withColumn("pos", (F.row_number().over(ordered(k, ts)) - 1).cast("double"))
         .checkpoint())
    line = huber_line(s, k, "pos", "trend")
    tail = s.withColumn("_rn", F.row_number().over(ordered(k, ts, descending=True)))
    stats = tail.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"), F.max(ts).alias("last_ts"),
        F.avg(F.when(F.col("_rn") <= recent, F.col("trend"))).alias("m"))
    hz = stats.join(line, k).select(
        *k, "n", "last_ts", "m", "intercept", "slope",
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("h"))
    decay = F.pow(F.lit(damping), F.col("h"))
    fit = F.col("intercept") + F.col("slope") * (F.col("n") + F.col("h"))
    return hz.select(*k, F.col("h").cast("int").alias("h"),
                     F.timestamp_add("HOUR", F.col("h") + 1, "last_ts").alias(ts),
                     (fit * decay + F.col("m") * (1 - decay)).alias("forecast"))


def quadratic_fit(df: DataFrame, keys: Sequence[str], x: str, y: str, min_rows: int = 3
                  ) -> DataFrame:
    """Least squares ``y = a + b1 x + b2 x^2`` per key from grouped moments.

    With one or two distinct ``x`` the design is singular; of all solutions, the one
    with the smallest norm over the three coefficients is then used.  Keys with
    fewer than ``min_rows`` rows give no row.
    """
    k = list(keys)
    d = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *k, F.col(x).alias("x1"), (F.col(x) * F.col(x)).alias("x2"), F.col(y).alias("y"))
    m = d.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.avg("y").alias("my"), F.min("x1").alias("lo"), F.max("x1").alias("hi"),
        F.covar_pop("x1", "x1").alias("c11"), F.covar_pop("x1", "x2").alias("c12"),
        F.covar_pop("x2", "x2").alias("c22"), F.covar_pop("x1", "y").alias("c1y"),
        F.covar_pop("x2", "y").alias("c2y"))
    det = F.col("c11") * F.col("c22") - F.col("c12") * F.col("c12")
    full = (det > 1e-12 * (F.col("c11") * F.col("c22") + F.lit(1e-300)))
    b1 = F.when(full, (F.col("c22") * F.col("c1y") - F.col("c12") * F.col("c2y")) / det)
    b2 = F.when(full, (F.col("c11") * F.col("c2y") - F.col("c12") * F.col("c1y")) / det)
    # Two distinct values l and h: the curve passes through both group means on the line
    # of slope s, and (lh, -(l + h), 1) can be added freely, as it is 0 at l and h.
    lo, hi = F.col("lo"), F.col("hi")
    slope = F.col("c1y") / F.col("c11")
    free = [lo * hi, -(lo + hi), F.lit(1.0)]
    line = F.col("my") - slope * F.col("m1")
    shift = (line * free[0] + slope * free[1]) / (free[0] * free[0] + free[1] * free[1] + 1)
    b1 = F.coalesce(b1, slope - shift * free[1])
    b2 = F.coalesce(b2, -shift)
    a = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    # Constant x: minimum-norm solution along v = (1, c, c^2).
    c = F.col("lo")
    vv = 1 + c * c + c * c * c * c
    const = F.col("lo") == F.col("hi")
    return m.filter(F.col("n") >= min_rows).select(
        *k,
        F.when(const, F.col("my") / vv).otherwise(a).alias("intercept"),
        F.when(const, F.col("my") * c / vv).otherwise(b1).alias("b_hdd"),
        F.when(const, F.col("my") * c * c / vv).otherwise(b2).alias("b_hdd_sq"),
        F.col("n").cast("long").alias("n"))


def calendar_vector_columns(ts: str = "ts") -> list[Column]:
    """Features of the residual forest: hour and day-of-year sine/cosine, weekday."""
    t = F.col(ts)
    hour = F.hour(t) * (2 * math.pi / 24)
    doy = F.dayofyear(t) * (2 * math.pi / 365.25)
    return [F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
            F.sin(doy).alias("doy_sin"), F.cos(doy).alias("doy_cos"),
            F.weekday(t).cast("double").alias("weekday")]


FOREST_FEATURES = ["hour_sin", "hour_cos", "doy_sin", "doy_cos", "weekday"]


def fit_residual_forest(train: DataFrame, label: str, trees: int = 150, depth: int = 16,
                        min_leaf: int = 10, seed: int = 42) -> PipelineModel:
    """Pooled random forest of a (per-series scaled) residual on calendar features.

    Rows with the same features, i.e. the same calendar hour of other series and years, are
    one example with their mean and number, so the fit grows with the calendar and not with
    the series.  ``min_leaf`` counts the rows behind the examples.

    Every tree level is one pass over the examples, which are spread over as
    many partitions as the session has cores.  Each keeps the id of its node between passes (checkpointed every ten
    passes to the session's checkpoint folder) instead of every pass shipping
    all deep trees to the executors to route the rows again.
    """
    rows = train.count()
    train = train.groupBy(*FOREST_FEATURES).agg(F.round(F.avg(label), 6).alias(label),
                                                F.count(F.lit(1)).cast("double").alias("_rows"))
    # The trees' samples depend on where each example lies, so that is fixed by its features.
    cores = train.sparkSession.sparkContext.defaultParallelism
    train = train.repartition(cores, *FOREST_FEATURES).sortWithinPartitions(*FOREST_FEATURES).checkpoint()
    assembler = VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   maxDepth=depth, weightCol="_rows", seed=seed,
                                   minWeightFractionPerNode=min(0.49, min_leaf / rows),
                                   featureSubsetStrategy="all", predictionCol="_correction",
                                   cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[assembler, forest]).fit(train)
