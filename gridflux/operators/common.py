"""Shared helpers: bounded broadcasts and per-series window specs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Largest rule or lookup table that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000
# About as many rows as one task is given to sort or group.
ROWS_PER_PART = 500_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``limit`` rows.

    Rule and lookup tables are small by nature, but their size is checked
    rather than assumed; a larger table is joined by shuffle instead.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def dealt(df: DataFrame, keys: Sequence[str], least: int = 1) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many parts as the session sets, or ``least`` if that is more.

    Adaptive execution merges the parts of its own shuffles until there is about one a core, so
    a task would sort or group a share of the table that grows with it.  It leaves alone a
    number that is asked for.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, least), *keys)


def parts_for(df: DataFrame) -> int:
    """How many parts keep each at about ``ROWS_PER_PART`` rows of ``df``.

    For a stored table this reads row counts from the files' footers only.
    """
    return -(-df.count() // ROWS_PER_PART)


def ordered(keys: Sequence[str], order: str | Column = "ts",
            descending: bool = False) -> WindowSpec:
    """Series window: partitioned by ``keys`` and ordered by time."""
    o = F.col(order) if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(o.desc() if descending else o.asc())


def running(keys: Sequence[str], order: str | Column = "ts",
            descending: bool = False) -> WindowSpec:
    """Running frame from the series start (or end, if ``descending``) to the row."""
    return ordered(keys, order, descending).rowsBetween(Window.unboundedPreceding,
                                                        Window.currentRow)


def whole(keys: Sequence[str]) -> WindowSpec:
    """The whole series as one frame."""
    return Window.partitionBy(*keys)


def forward_filled(c: str | Column, keys: Sequence[str], order: str = "ts") -> Column:
    """Last non-null value at or before each row."""
    return F.last(c, ignorenulls=True).over(running(keys, order))


def backward_filled(c: str | Column, keys: Sequence[str], order: str = "ts") -> Column:
    """Next non-null value at or after each row (a running frame in reverse order)."""
    return F.last(c, ignorenulls=True).over(running(keys, order, descending=True))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole hours from ``earlier`` to ``later``."""
    return F.timestamp_diff("HOUR", F.col(earlier) if isinstance(earlier, str) else earlier,
                            F.col(later) if isinstance(later, str) else later)
