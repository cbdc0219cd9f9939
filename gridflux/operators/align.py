"""Aligning series on time: multi-way alignment, as-of attachment, spines, overlays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import bounded_broadcast, dealt, ordered, running


def align_many(frames: Mapping[str, DataFrame], keys: Sequence[str], ts: str = "ts",
               value: str = "mw") -> DataFrame:
    """Align N long series on the union of their timestamps, one column each.

    ``frames`` maps an output column to a frame of (keys, ts, value) rows,
    unique per (keys, ts).  Implemented as one union and one grouped
    aggregate, so N inputs cost a single shuffle instead of N-1 full joins.
    """
    parts = [f.select(*keys, ts, F.lit(name).alias("_series"), F.col(value).alias("_v"))
             for name, f in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys, ts).agg(
        *[F.max(F.when(F.col("_series") == name, F.col("_v"))).alias(name)
          for name in frames])


def attach_asof(facts: DataFrame, points: DataFrame, keys: Sequence[str],
                value: str, ts: str = "ts", fact_flag: str | None = None,
                least: int = 1) -> DataFrame:
    """Give every fact row the latest non-null ``value`` of ``points`` at or before it.

    ``facts`` holds (keys, ts, ...) and ``points`` (keys, ts, value).  Point
    times that are not fact times also yield rows, with the fact columns null.
    With ``fact_flag``, a boolean column of that name tells fact rows apart.
    Done as a union and a running ``last(ignorenulls)`` per series, so there is
    no range join and each series is scanned once in time order.  The union is
    hash-partitioned by the series keys once; that partitioning serves both the
    per-hour merge and the window, so the rows are shuffled a single time.
    There are ``least`` partitions or more.  A series holds one row per hour, so it never
    outgrows its calendar.
    """
    fact_cols = [c for c in facts.columns if c not in (*keys, ts)]
    f = facts.select(*keys, ts, *fact_cols, F.lit(None).cast("double").alias("_p"),
                     F.lit(True).alias("_fact"))
    p = points.select(*keys, ts, *[F.lit(None).cast(facts.schema[c].dataType).alias(c)
                                   for c in fact_cols],
                      F.col(value).cast("double").alias("_p"), F.lit(False).alias("_fact"))
    merged = (dealt(f.unionByName(p), keys, least).groupBy(*keys, ts)
              .agg(*[F.max(F.when(F.col("_fact"), F.col(c))).alias(c) for c in fact_cols],
                   F.max("_p").alias("_p"), F.max("_fact").alias("_fact")))
    out = merged.withColumn(value, F.last("_p", ignorenulls=True).over(running(keys, ts)))
    if fact_flag:
        out = out.withColumnRenamed("_fact", fact_flag)
    return out.drop("_p", "_fact")


def fill_hour_gaps(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts",
                   fill_value: float = 0.0) -> DataFrame:
    """Complete each series to every whole hour from its first to its last row.

    Absent hours get ``fill_value`` and ``filled = true``; existing rows keep
    their value (null included) with ``filled = false``.  Each row emits the
    hours up to its successor, so no spine join is needed.
    """
    nxt = F.lead(ts).over(ordered(keys, ts))
    gaps = (df.select(*keys, ts, nxt.alias("_next"))
            .filter(F.col("_next") > F.col(ts) + F.expr("INTERVAL 1 HOUR"))
            .select(*keys, F.explode(F.sequence(F.col(ts) + F.expr("INTERVAL 1 HOUR"),
                                                F.col("_next") - F.expr("INTERVAL 1 HOUR"),
                                                F.expr("INTERVAL 1 HOUR"))).alias(ts))
            .select(*keys, ts, F.lit(fill_value).cast("double").alias(value),
                    F.lit(True).alias("filled")))
    return df.select(*keys, ts, value, F.lit(False).alias("filled")).unionByName(gaps)


def overlay(df: DataFrame, predictions: DataFrame, keys: Sequence[str],
            targets: Sequence[str], ts: str = "ts") -> DataFrame:
    """Replace ``targets`` with the predictions; rows without one become null."""
    return (df.drop(*targets)
            .join(predictions.select(*keys, ts, *targets), [*keys, ts], "left"))


def exclude_pairs(df: DataFrame, pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose ``cols`` match a listed pair."""
    return df.join(bounded_broadcast(pairs.select(*cols).distinct()), list(cols),
                   "left_anti")
