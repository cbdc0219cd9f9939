"""Helpers the corpus operators share: text columns, Arrow tasks, stored tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridflux.session import work_path


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, a null text being empty; other columns never matter."""
    return docs.select(F.col(key).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    A lost executor then costs a re-read instead of recomputing the lineage, and joins
    see the table's true size.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among those of ``dropped``.

    The ids are written first, so Spark knows their size and broadcasts them only if small.
    """
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id",
                     "left_anti").select(*docs.columns)


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows at most: those with the smallest hashes of ``key``.

    The cut is found on the keys alone, so the other columns are only read for the sample.
    """
    h = F.xxhash64(key)
    last = df.select(h.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(h <= F.lit(last)) if last is not None else df.where(F.lit(False))


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a Spark schema string; needs a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """Python or numpy columns as an Arrow batch."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema],
                                      schema=schema)


def map_texts(docs: DataFrame, rows: Callable[..., dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows(*columns)`` to each Arrow batch of ``docs``; it returns the new columns."""

    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(rows(*(c.to_pylist() for c in batch.columns)), arrow)

    return docs.mapInArrow(run, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
