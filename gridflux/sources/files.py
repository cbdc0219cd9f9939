"""File sources: header CSV exports and families of datasets named by region,
technology or sector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridflux.operators.common import bounded_broadcast


def time_column(columns: Sequence[str]) -> str:
    """The first column whose name contains ``date`` or ``time`` (any case)."""
    for c in columns:
        if "date" in c.lower() or "time" in c.lower():
            return c
    raise ValueError(f"no date or time column among {list(columns)}")


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             date_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Header CSV files with their time column parsed to ``timestamp_ntz``.

    The time column is found by name (see ``time_column``); text that does not
    match ``date_format`` becomes null.  Other columns keep ``schema``'s types,
    or stay text without one.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    t = time_column(df.columns)
    if isinstance(df.schema[t].dataType, StringType):
        parsed = F.try_to_timestamp(F.col(t), F.lit(date_format)).cast("timestamp_ntz")
        df = df.withColumn(t, parsed)
    return df


def scan_by_header(spark: SparkSession, path: str, file_key: str, columns: Sequence[str],
                   first: str = "date") -> DataFrame:
    """Read header CSV files whose columns differ as one table, each by its own header.

    The files lie in folders named ``file_key=value``; a header is a line that begins with the
    name of the ``first`` column.  Returns the key as text, ``first`` as text, the ``header``
    and ``columns`` as numbers, null where a field is empty or the file has no such column.
    """
    lines = spark.read.schema(f"line string, {file_key} string").text(path)
    is_header = F.col("line").startswith(f"{first},")
    headers = lines.where(is_header).select(file_key, F.col("line").alias("header")).distinct()
    cells = F.map_from_arrays(F.split("header", ","), F.split("line", ",", -1))
    return (lines.where(~is_header).join(bounded_broadcast(headers), file_key).withColumn("_cells", cells).select(
        file_key, F.try_element_at("_cells", F.lit(first)).alias(first), "header",
        *[F.try_element_at("_cells", F.lit(c)).try_cast("double").alias(c) for c in columns]))


def scan_family(spark: SparkSession, paths: str | Sequence[str],
                patterns: Sequence[tuple[str, Sequence[str]]], ts: str = "ts",
                fmt: str = "parquet") -> DataFrame:
    """Read a family of datasets in one scan and tag rows from the file names.

    ``patterns`` are (regex, attribute names) pairs tried in order against each
    file's name; the first regex that matches supplies the attributes, one per
    capture group.  Files that no pattern matches are skipped, and so are rows
    without a time, which drops files that lack the time column.  Files may
    differ in columns: the union of their schemas is read.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", True)
    df = reader.load(list(paths) if not isinstance(paths, str) else paths)
    if ts not in df.columns:
        raise ValueError(f"no file of the family has the time column {ts!r}")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    df = df.withColumn("_name", name)
    which: Column = F.coalesce(*[F.when(F.col("_name").rlike(rx), F.lit(i))
                                 for i, (rx, _) in enumerate(patterns)])
    attributes: list[str] = []
    for _, names in patterns:
        attributes += [n for n in names if n not in attributes]
    tagged = df.withColumn("_pattern", which)
    for attr in attributes:
        picks = [F.when(F.col("_pattern") == i,
                        F.regexp_extract("_name", rx, list(names).index(attr) + 1))
                 for i, (rx, names) in enumerate(patterns) if attr in names]
        tagged = tagged.withColumn(attr, F.coalesce(*picks))
    return (tagged.filter(F.col("_pattern").isNotNull() & F.col(ts).isNotNull())
            .drop("_name", "_pattern"))
