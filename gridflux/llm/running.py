"""Running totals over sorted groups of any size.

The rows are range-partitioned on group and order, so a group that holds a large share of them
spreads over many tasks.  Each task adds up its own rows as they stream by; what earlier tasks
already saw of a group is one row a task, and is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridflux.llm.common import stored

INNER = "task int, line long, piece boolean"


def accumulate(values: np.ndarray, starts: np.ndarray, carry: int, xor: bool) -> np.ndarray:
    """Running totals that begin anew at ``starts``; ``carry`` is what the first rows continue."""
    add, take = (np.bitwise_xor, np.bitwise_xor) if xor else (np.add, np.subtract)
    sums = add.accumulate(values)
    bases = np.concatenate([[0], take(sums[starts], values[starts])]).astype(np.int64)
    runs = np.zeros(len(values), np.int64)
    runs[starts] = 1
    runs = np.cumsum(runs)
    out = take(sums, bases[runs])
    return np.where(runs == 0, add(out, carry), out)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   sums: Sequence[str] = (), xors: Sequence[str] = ()) -> DataFrame:
    """Replace the columns ``sums`` and ``xors`` by their totals within ``keys`` up to each row.

    Totals follow ``order`` (nulls first unless the column says otherwise); rows that tie in it
    stay in any order.  ``xors`` are combined by exclusive or.  Both must be longs without
    nulls.  ``number`` is added: the row's place in the whole sorted table, from 0.
    """
    spark, totals, group = df.sparkSession, [*sums, *xors], "group_hash"
    by = [*keys, *order]
    rows = df.withColumn(group, F.xxhash64(*keys) if keys else F.lit(0).cast("long"))
    schema = StructType(rows.schema.fields + StructType.fromDDL(INNER).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, line, last, first, carry = TaskContext.get().partitionId(), 0, None, True, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(group).to_numpy()
            new = np.concatenate([[last is not None and groups[0] != last],
                                  groups[1:] != groups[:-1]])
            starts = np.flatnonzero(new)
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in totals:
                made = accumulate(batch.column(name).to_numpy(), starts, carry.get(name, 0),
                                  name in xors)
                columns[name], carry[name] = made, made[-1]
            columns["task"] = np.full(len(new), task, np.int32)
            columns["line"] = np.arange(line, line + len(new))
            columns["piece"] = first & (np.cumsum(new) == 0)
            first, last, line = bool(columns["piece"][-1]), groups[-1], line + len(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    done = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(run, schema),
                  "running-totals")
    state = F.struct(group, "piece", *totals)
    ends = done.groupBy("task").agg(
        F.count(F.lit(1)).alias("rows"), F.max_by(state, "line").alias("last"),
        F.max_by(state, F.when(F.col("piece"), F.col("line"))).alias("first")).collect()
    before, offset, previous, carried = [], 0, None, [0] * len(totals)
    for end in sorted(ends):  # one row a task
        if previous is None or previous[group] != end.first[group]:
            carried = [0] * len(totals)
        before.append((end.task, offset, *carried))
        own = [end.last[t] for t in totals]
        if end.last.piece:  # the whole task is one piece of a group
            own = [a ^ b if t in xors else a + b for t, a, b in zip(totals, own, carried)]
        previous, carried, offset = end.last, own, offset + end.rows
    names = [f"before_{k}" for k in range(len(totals))]
    carries = spark.createDataFrame(before, ", ".join(
        ["task int", "offset long", *(f"{n} long" for n in names)]))
    whole = {t: F.when(F.col("piece"), F.col(t).bitwiseXOR(F.col(n)) if t in xors
                       else F.col(t) + F.col(n)).otherwise(F.col(t))
             for t, n in zip(totals, names)}
    return done.join(F.broadcast(carries), "task").select(
        *(whole.get(c, F.col(c)).alias(c) for c in df.columns),
        (F.col("offset") + F.col("line")).alias("number"))
