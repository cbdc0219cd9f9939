"""Writing tables: partitioned stage outputs, CSV exports, upserts and vintages.

Tables that change in place are kept as snapshots (see ``sources.snapshots``): a change
writes the partitions it touches once and takes place in a single step, so a job that stops
anywhere can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridflux.functions.numeric import fixed_decimals
from gridflux.operators.common import bounded_broadcast, dealt, parts_for
from gridflux.sources import snapshots
from gridflux.sources.feeds import pick_per_key


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, clustered so each partition value gets few files.

    The rebalance hint clusters rows by the partition columns and lets adaptive
    execution split a partition value that holds a large share of the rows
    over several tasks (several files), so one hot value never lands in a
    single writer; small values are merged.
    """
    writer = df
    if partition_by:
        writer = df.hint("rebalance", *partition_by)
    w = writer.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read the table at ``path`` with the columns of ``like`` (partition columns
    last, as Parquet stores them), also when no row was ever written."""
    return spark.read.schema(like.schema).parquet(path)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The changing table at ``path``: its newest snapshot, else plain Parquet, else None."""
    table = snapshots.read(spark, path)
    return read_or_none(spark, path) if table is None else table


def _change(spark: SparkSession, path: str, current: DataFrame | None, touched: DataFrame,
            merge: Callable[[DataFrame], DataFrame], partition_by: Sequence[str]) -> DataFrame:
    """Replace the partitions of ``touched`` by ``merge(their present rows)`` in one step.

    A table that was written as plain Parquet is taken over whole by its first change.
    """
    whole = not snapshots.newest(spark, path)[0]
    if current is None:
        rows = merge(touched.limit(0))
    elif whole:
        rows = merge(current)
    else:
        # Plain equality lets Spark skip the folders of other partitions.  It never matches a
        # null, so rows without a partition value are always merged along.
        known = current.dropna(subset=[*partition_by])
        rows = merge(known.join(touched.select(*partition_by).distinct(), [*partition_by], "left_semi")
                     .select(*current.columns)
                     .unionByName(current.where(" OR ".join(f"{c} IS NULL" for c in partition_by))))
    snapshots.replace_partitions(rows, path, partition_by, whole)
    table = snapshots.read(spark, path)
    return spark.createDataFrame([], rows.schema) if table is None else table.select(*rows.columns)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
           partition_by: Sequence[str], flag: str | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path``.

    Matched keys take every column present in the update, nulls included;
    new keys are inserted; other rows are kept.  ``updates`` must carry the
    partition columns and be unique per key.  With ``flag``, a boolean column
    of that name marks rows last written by an update.  Rerunning the same
    update leaves the table unchanged.  Returns the table as read back.
    """
    upd = updates.withColumn(flag, F.lit(True)) if flag else updates
    current = stored_table(spark, path)
    cols = upd.columns if current is None else current.columns

    def merge(old: DataFrame) -> DataFrame:
        if current is None:
            return upd
        u = upd.select(*[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_hit"))
        cond = [old[k].eqNullSafe(u[f"_u_{k}"]) for k in keys]
        return old.join(u, cond, "full").select(*[
            F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(old[c]).alias(c) for c in cols])

    return _change(spark, path, current, upd, merge, partition_by)


def replace_keys(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_by: Sequence[str]) -> DataFrame:
    """Replace rows of the table whose ``keys`` appear in ``batch``; insert the rest.

    Used for vintages: a rerun of the same publication replaces its rows
    instead of duplicating them.  Returns the table as read back.
    """
    current = stored_table(spark, path)

    def merge(old: DataFrame) -> DataFrame:
        kept = old.join(batch.select(*keys), list(keys), "left_anti")
        return kept.select(*batch.columns).unionByName(batch)

    return _change(spark, path, current, batch, merge, partition_by)


def keep_latest_partitions(spark: SparkSession, path: str, column: str,
                           n: int) -> DataFrame:
    """Keep the partitions whose ``column`` is among its ``n`` newest distinct values.

    The others leave the table with its next snapshot; no row is rewritten.
    """
    table = stored_table(spark, path)
    if not snapshots.newest(spark, path)[0]:  # plain Parquet until now
        snapshots.replace_partitions(table, path, [column], whole=True)
    newest = table.select(column, snapshots.partition_name([column]).alias("_part")).distinct() \
        .orderBy(F.col(column).desc()).limit(n)
    snapshots.keep_partitions(spark, path, [r._part for r in newest.collect()])
    return snapshots.read(spark, path).select(*table.columns)


def export_csv(df: DataFrame, path: str, file_key: str, order: Sequence[str]) -> None:
    """One header CSV per ``file_key`` value, rows sorted by ``order``.

    Hash-partitioning on the file key puts each key's rows in one task, which
    then writes them in sorted order as a single file.
    """
    (dealt(df, [file_key]).sortWithinPartitions(file_key, *order)
     .write.mode("overwrite").option("header", True)
     .partitionBy(file_key).csv(path))


def export_own_columns(df: DataFrame, path: str, file_key: str, ts: str, columns: Sequence[str],
                       digits: int, required: str) -> None:
    """One header CSV per ``file_key`` value with only the ``columns`` that it has values of.

    Keys without any ``required`` value get no file.  Lines follow ``ts``, which is written as the
    first column ``date``; numbers have ``digits`` decimals, and a null is an empty field.
    """
    has = df.groupBy(file_key).agg(*[F.count(c).alias(f"_{c}") for c in columns]).where(f"_{required} > 0")
    names = F.concat_ws(",", F.lit("date"), *[F.when(F.col(f"_{c}") > 0, F.lit(c)) for c in columns])
    # concat_ws leaves nulls out, so a column that the file lacks takes no field.
    cells = F.transform(F.array(*columns), lambda x: F.coalesce(fixed_decimals(x, digits), F.lit("")))
    fields = [F.when(F.col(f"_{c}") > 0, F.col("_cells")[k]) for k, c in enumerate(columns)]
    lines = df.join(bounded_broadcast(has), file_key).withColumn("_cells", cells).select(file_key, ts, F.concat_ws(
        ",", F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), *fields).alias("line"))
    headers = has.select(file_key, F.lit(None).cast("timestamp_ntz").alias(ts), names.alias("line"))
    (dealt(lines.unionByName(headers), [file_key]).sortWithinPartitions(file_key, ts)
     .select(file_key, "line").write.partitionBy(file_key).text(path))


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str], partition_by: Sequence[str],
                 newest: bool = True) -> None:
    """Merge ``batch`` into the table at ``path`` keeping, per key, the row with
    the largest (``newest``) or smallest ``order`` tuple among stored and new rows.

    The result does not depend on the order batches arrive in, and replaying a
    batch changes nothing, so a restarted stream can re-apply its last batch.
    """
    values = [c for c in batch.columns if c not in keys]
    current = stored_table(spark, path)

    def merge(old: DataFrame) -> DataFrame:
        rows = old.select(*batch.columns).unionByName(batch)
        return pick_per_key(rows, keys, order, values, newest, parts_for(rows)).select(*batch.columns)

    _change(spark, path, current, batch, merge, partition_by)
