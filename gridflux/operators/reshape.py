"""Long/wide reshaping and rule-driven category folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.operators.common import bounded_broadcast, dealt


def pivot_metrics(df: DataFrame, keys: Sequence[str], metric: str, value: str,
                  columns: Mapping[str, str], agg: str = "max",
                  carry: Mapping[str, str] | None = None, by: Sequence[str] | None = None,
                  least: int = 1, numbered: bool = False) -> DataFrame:
    """Long to wide with a fixed column list: ``columns`` maps a metric code
    (exact match) to its output column.  ``agg`` is ``max`` for unique rows or
    ``avg`` to average repeated reports.  Codes outside the list are ignored.
    ``carry`` adds per-key attributes as ``{name: aggregate}``.

    One conditional aggregate per column keeps this a single hash aggregate, instead of a
    pivot's extra distinct-values pass.  The long rows are shuffled, as they are much smaller
    than wide ones with a single value each.  ``by``, some of the keys, and ``least`` say how
    (see ``dealt``); windows by the same columns then need no shuffle.  If ``by`` is a ``numbered``
    column, it says itself to which of the ``least`` parts a row goes, so no two numbers meet in one.
    """
    fn = {"max": F.max, "avg": F.avg, "first": F.first}[agg]
    aggs = [fn(F.when(F.col(metric) == code, F.col(value))).alias(name)
            for code, name in columns.items()]
    extra = [getattr(F, how)(name).alias(name) for name, how in (carry or {}).items()]
    rows = df.select(*dict.fromkeys([*keys, metric, value, *(carry or {})]))
    rows = rows.repartitionById(least, *by) if numbered else dealt(rows, by or keys, least)
    return rows.groupBy(*keys).agg(*extra, *aggs)


def pivot_measures(df: DataFrame, keys: Sequence[str], entity: str, entities: Sequence[str],
                   measures: Mapping[str, str]) -> DataFrame:
    """Several measures of each entity side by side: columns ``{entity}_{suffix}``.

    ``measures`` maps a value column to its suffix.  Every entity listed has its columns, null
    where it has no row; entities outside the list are ignored.  Names are in lower case.
    """
    return df.groupBy(*keys).agg(*[
        F.max(F.when(F.col(entity) == name, F.col(value))).alias(f"{name.lower()}_{suffix}")
        for name in entities for value, suffix in measures.items()])


def unpivot_prefixed(df: DataFrame, ts: str, pattern: str, names: Sequence[str],
                     value: str = "value") -> DataFrame:
    """Wide prefixed columns back to long rows, one per non-null cell.

    Every column except ``ts`` is unpivoted; ``pattern`` is a regular
    expression over the column name whose groups give ``names``.
    """
    cols = [c for c in df.columns if c != ts]
    long = df.unpivot([ts], cols, "_column", value).filter(F.col(value).isNotNull())
    return long.select(*[F.regexp_extract("_column", pattern, i + 1).alias(n)
                         for i, n in enumerate(names)], ts, value)


def fold_routes(rules: DataFrame, scope: str = "region") -> DataFrame:
    """Per (scope, item named in a rule): the items its value is added to.

    A target feeds itself; a source feeds each of its targets, and itself
    too when it is also a target.  Items in no rule are not listed.
    """
    r = rules.select(scope, "source_name", "target_name").distinct()
    targets = r.select(scope, F.col("target_name").alias("_item"))
    edges = (r.select(scope, F.col("source_name").alias("_item"),
                      F.col("target_name").alias("_to"))
             .unionByName(targets.select(scope, "_item", F.col("_item").alias("_to"))))
    return edges.distinct().groupBy(scope, "_item").agg(F.collect_set("_to").alias("_to"))


def fold_categories(df: DataFrame, rules: DataFrame, keys: Sequence[str], item: str,
                    value: str, scope: str = "region", least: int = 1) -> DataFrame:
    """Fold source items into target items by per-``scope`` rules.

    ``rules`` holds (scope, source_name, target_name); one source may feed
    several targets.  A target becomes the sum of the non-null values of
    itself and its sources (null when all are null or absent); sources that
    are not targets themselves are dropped; other items pass unchanged.  The
    result has one row per (keys, item) where the item, or for a target any of
    its sources, has a row.  ``keys`` must include ``scope``.

    One pass: each row is routed through a small broadcast table to the items
    it feeds, then a grouped sum forms the totals, in ``least`` parts or more.
    """
    routes = bounded_broadcast(fold_routes(rules, scope))
    routed = df.join(routes, [df[scope] == routes[scope], df[item] == routes["_item"]], "left")
    out = routed.select(*[df[k] for k in keys], df[value],
                        F.explode(F.coalesce(F.col("_to"), F.array(df[item]))).alias(item))
    return dealt(out, [*keys, item], least).groupBy(*keys, item).agg(F.sum(value).alias(value))
