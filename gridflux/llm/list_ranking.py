"""Rank a linked list that is spread over many machines.

Each element names its successor and carries values; it is ranked by the total of the values
of all elements before it.  Elements that follow one another and lie in the same task
are joined to one run there.  Runs then move so that neighbours meet, and join again, until
the rest fits one task.  The ranks of runs are handed back down to the elements.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.common import arrow_schema, record_batch, stored

#: Elements joined in one task; a list of this many or fewer is ranked in one go.
TASK_ELEMENTS = 100_000


def join_runs(ids: np.ndarray, nexts: np.ndarray,
              values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(head, before, last): each element's run, the run's values before it, and whether it ends it.

    Elements point to the one before them and double the distance in every step.
    """
    n, order = len(ids), np.argsort(ids)
    place = np.minimum(np.searchsorted(ids, nexts, sorter=order), n - 1)
    follower = order[place]
    here = ids[follower] == nexts
    head, before = np.arange(n), np.zeros_like(values)
    head[follower[here]] = np.flatnonzero(here)
    before[follower[here]] = values[here]
    while True:
        further = head[head]
        if np.array_equal(further, head):
            return head, before, ~here
        before, head = before + before[head], further


def rank_list(items: DataFrame, values: Sequence[str], near: str,
              task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """(id, *values) with each value replaced by its total over the elements before ``id``.

    ``items`` holds id and next (longs; next is null at the end) and the ``values`` (longs).
    Elements with similar ``near`` should follow one another often: they start in one task.
    Several separate lists are ranked each on its own.
    """
    totals = [f"{v}_total" for v in values]
    schema = ", ".join(["id long, next long, run long", *(f"{c} long" for c in [*values, *totals])])
    arrow = arrow_schema(schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        ids, own = rows["id"].to_numpy(), np.stack([rows[v].to_numpy() for v in values], axis=1)
        nexts = rows["next"].fill_null(-1).to_numpy()
        head, before, last = join_runs(ids, nexts, own)
        out = {"id": ids, "run": ids[head], "next": pa.array(nexts, mask=~last)}
        for k, v in enumerate(values):
            out[v] = before[:, k]
            out[totals[k]] = pa.array(before[:, k] + own[:, k], mask=~last)
        for k in range(0, len(ids), 100_000):
            yield record_batch({c: x[k:k + 100_000] for c, x in out.items()}, arrow)

    items = items.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *values, near)
    left, rounds = items.count(), []
    while True:
        tasks = -(-left // task_elements)
        if tasks <= 1:
            spread = items.drop(near).repartition(1)
        elif not rounds:
            spread = items.repartitionByRange(tasks, near, "id").drop(near)
        else:
            # A run goes to its follower's task if that one stays, which the hashes decide.
            turn = F.lit(len(rounds))
            moves = (F.col("next") >= 0) & (F.xxhash64("next", turn) < F.xxhash64("id", turn))
            spread = items.repartition(tasks, F.when(moves, F.col("next")).otherwise(F.col("id")))
        rounds.append(stored(spread.mapInArrow(join, schema), "list-runs"))
        if tasks <= 1:
            break
        items = rounds[-1].where(F.col(totals[0]).isNotNull()).select(
            F.col("run").alias("id"), "next", *(F.col(t).alias(v) for t, v in zip(totals, values)))
        left = items.count()
    ranks = rounds.pop()
    while rounds:
        lower = rounds.pop()
        above = ranks.select(F.col("id").alias("run"), *(F.col(v).alias(t) for v, t in zip(values, totals)))
        ranks = stored(lower.drop(*totals).join(above, "run").select(
            "id", *((F.col(v) + F.col(t)).alias(v) for v, t in zip(values, totals))), "list-ranks")
    return ranks.select("id", *values)
