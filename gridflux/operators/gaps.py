"""Gap filling and per-series window operators.

Every operator windows by series key and time; a series is bounded by its
calendar span (one row per hour), so a partition holds one series at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import (backward_filled, bounded_broadcast,
                                       forward_filled, ordered, running, whole)


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 ts: str = "ts") -> DataFrame:
    """Carry the last non-null value forward without limit; leading nulls stay."""
    return df.select(*[forward_filled(c, keys, ts).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def fill_edges(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
               ts: str = "ts", default: float | None = 0.0) -> DataFrame:
    """Forward fill, then back fill, then an optional constant."""
    def filled(c: str) -> Column:
        parts = [F.col(c), forward_filled(c, keys, ts), backward_filled(c, keys, ts)]
        if default is not None:
            parts.append(F.lit(default))
        return F.coalesce(*parts).alias(c)
    return df.select(*[filled(c) if c in cols else F.col(c) for c in df.columns])


def backfill_gated(df: DataFrame, keys: Sequence[str], value: str, cutoff: str,
                   ts: str = "ts") -> DataFrame:
    """Back-fill a whole series, but only if it has a null before ``cutoff``.

    Trailing nulls stay null; a series without an early gap is unchanged.
    """
    gate = F.bool_or(F.col(value).isNull() & (F.col(ts) < F.lit(cutoff).cast("timestamp_ntz")))
    return df.withColumn(
        value, F.when(gate.over(whole(keys)),
                      F.coalesce(F.col(value), backward_filled(value, keys, ts)))
        .otherwise(F.col(value)))


def backfill_columns_gated(df: DataFrame, keys: Sequence[str], cols: Sequence[str], cutoff: str,
                           ts: str = "ts") -> DataFrame:
    """``backfill_gated`` for several columns of a wide table, each by its own gate, in one pass."""
    early = F.col(ts) < F.lit(cutoff).cast("timestamp_ntz")
    def filled(c: str) -> Column:
        gate = F.bool_or(F.col(c).isNull() & early).over(whole(keys))
        return F.when(gate, backward_filled(c, keys, ts)).otherwise(F.col(c)).alias(c)
    return df.select(*[filled(c) if c in cols else F.col(c) for c in df.columns])


def extend_to_peer(df: DataFrame, keys: Sequence[str], col: str, peer: str,
                   ts: str = "ts") -> DataFrame:
    """Repeat ``col``'s final value up to ``peer``'s last non-null row.

    Rows after the last non-null ``col`` and at or before the peer's last
    non-null row take that final value; interior gaps stay.
    """
    w = whole(keys)
    last_ts = F.max(F.when(F.col(col).isNotNull(), F.col(ts))).over(w)
    peer_ts = F.max(F.when(F.col(peer).isNotNull(), F.col(ts))).over(w)
    last_val = F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(ts))).over(w)
    return df.withColumn(col, F.when((F.col(ts) > last_ts) & (F.col(ts) <= peer_ts),
                                     last_val).otherwise(F.col(col)))


def interpolate_by_position(df: DataFrame, keys: Sequence[str], value: str,
                            ts: str = "ts") -> DataFrame:
    """Linear interpolation by row position (not elapsed time); edges copied."""
    pos = F.row_number().over(ordered(keys, ts))
    with_pos = df.withColumn("_pos", pos)
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"),
                                                      F.col(value).alias("v")))
    prev = F.last(known, ignorenulls=True).over(running(keys, "_pos"))
    nxt = F.last(known, ignorenulls=True).over(running(keys, "_pos", descending=True))
    step = (F.col("_n.v") - F.col("_b.v")) * (F.col("_pos") - F.col("_b.p")) / \
        (F.col("_n.p") - F.col("_b.p"))
    return (with_pos.withColumn("_b", prev).withColumn("_n", nxt)
            .withColumn(value, F.coalesce(
                F.col(value),
                F.when(F.col("_b").isNotNull() & F.col("_n").isNotNull(),
                       F.col("_b.v") + step),
                F.col("_n.v"), F.col("_b.v")))
            .drop("_pos", "_b", "_n"))


def centered_mean(df: DataFrame, keys: Sequence[str], value: str, n: int,
                  min_periods: int, ts: str = "ts", out: str = "smooth") -> DataFrame:
    """Centred moving mean over row positions ``-(n // 2) .. (n - 1) // 2``.

    Null when fewer than ``min_periods`` non-null values fall in the frame.
    """
    w = ordered(keys, ts).rowsBetween(-(n // 2), (n - 1) // 2)
    return df.withColumn(out, F.when(F.count(value).over(w) >= min_periods,
                                     F.avg(value).over(w)))


def split_at_first_null(df: DataFrame, keys: Sequence[str], value: str,
                        ts: str = "ts") -> DataFrame:
    """Tag rows before the first null ``value`` as train and the rest as predict.

    Series without a null give no rows.
    """
    first_null = F.min(F.when(F.col(value).isNull(), F.col(ts))).over(whole(keys))
    return (df.withColumn("_f", first_null).filter(F.col("_f").isNotNull())
            .withColumn("split", F.when(F.col(ts) < F.col("_f"), "train")
                        .otherwise("predict"))
            .drop("_f"))


def seasonal_month_fill(df: DataFrame, spine_key: str, member: str,
                        members: Sequence[str], value: str, month: str = "month"
                        ) -> DataFrame:
    """Complete monthly series and fill gaps from the same calendar month.

    The spine runs per ``spine_key`` from its first to its last month, for
    each of ``members`` (values of column ``member``).  A gap takes the value
    of the nearest later year that has one, else the nearest earlier year;
    ``filled`` marks values taken from another year.
    """
    keys = [spine_key, member]
    span = df.groupBy(spine_key).agg(F.min(month).alias("_a"), F.max(month).alias("_b"))
    months = span.select(spine_key, F.explode(
        F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias(month))
    spine = months.select(spine_key, month,
                          F.explode(F.array(*[F.lit(m) for m in members])).alias(member))
    full = spine.join(df.select(*keys, month, value), [*keys, month], "left") \
        .withColumn("_moy", F.month(month))
    same_month = [*keys, "_moy"]
    later = backward_filled(value, same_month, month)
    earlier = forward_filled(value, same_month, month)
    return (full.withColumn("_v", F.coalesce(F.col(value), later, earlier))
            .withColumn("filled", F.col(value).isNull() & F.col("_v").isNotNull())
            .withColumn(value, F.col("_v"))
            .select(*keys, month, value, "filled"))


def zero_fill_before(df: DataFrame, rules: DataFrame, series: Sequence[str],
                     item: str, value: str, scope: str = "region",
                     ts: str = "ts") -> DataFrame:
    """Null or absent rule metrics become 0 strictly before the rule's start.

    ``rules`` holds (scope, source_name = metric, start_at).  Candidate hours
    are those at which the series owner has any row.  Returns the rule
    metrics' rows: the existing ones (filled where due) and the added zeros.
    """
    r = bounded_broadcast(rules.select(scope, F.col("source_name").alias(item),
                                       "start_at"))
    hours = df.select(*series, scope, ts).distinct()
    due = (hours.join(r, scope).filter(F.col(ts) < F.col("start_at"))
           .select(*series, item, ts, F.lit(True).alias("_due")))
    metric_rows = df.join(r.select(scope, item).distinct(), [scope, item], "left_semi")
    joined = metric_rows.select(*series, item, ts, value).join(due, [*series, item, ts],
                                                               "full")
    return joined.select(*series, item, ts,
                         F.when(F.col("_due"), F.coalesce(F.col(value), F.lit(0.0)))
                         .otherwise(F.col(value)).alias(value))
