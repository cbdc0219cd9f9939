"""Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf; the leaves of one group form a tree of their own, and the groups' roots
form the tree above them.  A tree is cut into aligned blocks of three levels, and each block is
hashed in one task.  The tops of the blocks are the leaves of the next round, until one node is
left.  A changed row makes a new version of the tree that copies the row's ancestors and
shares every other node with the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflux.llm.common import arrow_schema, record_batch, stored
from gridflux.llm.running import running_totals

#: Children of a node, and levels of a block.
FAN, LEVELS = 8, 3
BLOCK = FAN ** LEVELS

#: The siblings of a node's ancestors: place among them, and their digests, level by level.
PATH = "path array<struct<place: int, others: array<string>>>"


def digest(parts: Sequence[str]) -> str:
    """SHA-256 of the digests of a node's children, in order."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the values, each as byte count, colon and value; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def block_levels(leaves: list[str], block: int) -> list[list[str]]:
    """All levels of a block, the given nodes first.

    Only the first block of a tree can be short of nodes and have none beside it; it ends as
    soon as one node is left.  Every other block has exactly ``LEVELS`` levels above.
    """
    alone, levels = block == 0 and len(leaves) < BLOCK, [leaves]
    while len(levels) <= LEVELS and not (alone and len(levels[-1]) == 1):
        low = levels[-1]
        levels.append([digest(low[k:k + FAN]) for k in range(0, len(low), FAN)])
    return levels


def block_path(levels: list[list[str]], place: int) -> Iterator[tuple[int, list[str]]]:
    """(place among its siblings, the siblings) of a node and of its ancestors in the block."""
    for level in levels[:-1]:
        own, start = place % FAN, place - place % FAN
        run = level[start:start + FAN]
        yield own, run[:own] + run[own + 1:]
        place //= FAN


def copied_ancestors(changed: str, path: list[tuple[int, list[str]]]) -> Iterator[str]:
    """The new ancestors of a changed node, up to the root of its version."""
    for place, others in path:
        changed = digest([*others[:place], changed, *others[place:]])
        yield changed


def in_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` grouped by block."""
    return nodes.groupBy("tree", (F.col("place") / BLOCK).cast("long").alias("block"))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Rounds of (tree, place, digest): ``nodes``, then block tops, down to one node a tree."""
    schema = "tree string, place long, digest string"
    arrow = arrow_schema(schema)

    def top(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = key[1].as_py()
        levels = block_levels(rows.sort_by("place")["digest"].to_pylist(), block)
        return pa.Table.from_batches([record_batch(
            {"tree": [key[0].as_py()], "place": [block], "digest": levels[-1]}, arrow)])

    rounds, left = [nodes], True
    while left:
        rounds.append(stored(in_blocks(rounds[-1].select("tree", "place", "digest"))
                             .applyInArrow(top, schema), "block-tops"))
        left = rounds[-1].agg(F.max("place")).first()[0]
    return rounds


def path_of(top: dict) -> list[tuple[int, list[str]]]:
    """The stored path of a node as pairs."""
    return [(step["place"], step["others"]) for step in top["path"]]


def descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the nodes of the first of ``rounds``, given those of the round after the last."""
    schema = f"tree string, place long, subroot string, root string, {PATH}"
    arrow = arrow_schema(schema)

    def extend(key: tuple[pa.Scalar, ...], rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        levels = block_levels(rows["digest"].to_pylist(), key[1].as_py())
        paths = [[{"place": p, "others": o} for p, o in [*block_path(levels, k), *path_of(top)]]
                 for k in range(len(rows))]
        same = {c: [top[c]] * len(rows) for c in ("tree", "subroot", "root")}
        return pa.Table.from_batches([record_batch(
            {**same, "place": rows["place"].to_pylist(), "path": paths}, arrow)])

    for nodes in reversed(rounds):
        above = stored(in_blocks(nodes).cogroup(above.groupBy("tree", "place"))
                       .applyInArrow(extend, schema), "block-paths")
    return above


def verify(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Fold the received digest of every leaf with the original siblings, up to the root."""
    schema = (f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, "
              "root string, proof_sha256 string, folded_root string, verified boolean")
    arrow = arrow_schema(schema)

    def fold(key: tuple[pa.Scalar, ...], rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, top = rows.sort_by("place"), tops.to_pylist()[0]
        own, upper = rows["digest"].to_pylist(), path_of(top)
        levels = block_levels(own, key[1].as_py())
        shared = "".join(d for _, others in upper for d in others)
        proofs, folded = [], []
        for k, changed in enumerate(rows["changed"].to_pylist()):
            path = list(block_path(levels, k))
            proofs.append(digest([*(d for _, others in path for d in others), shared]))
            version = changed or own[k]
            for version in copied_ancestors(version, path + upper):
                pass
            folded.append(version)
        return pa.Table.from_batches([record_batch(
            {"id": rows["id"].to_pylist(), "leaf": own, "subroot": [top["subroot"]] * len(own),
             "root": [top["root"]] * len(own), "proof_sha256": proofs, "folded_root": folded,
             "verified": [f == top["root"] for f in folded]}, arrow)])

    return in_blocks(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(fold, schema)


def audit(docs: DataFrame, columns: Sequence[str], group: str, received: dict[str, str],
          key: str = "doc_id") -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each row against it.

    ``received`` names, for columns that may have changed on the way, the column of ``docs`` that
    holds the received value.  Leaves are ordered by ``key`` within ``group``, groups by name, a
    null one first.  Returns per row: the key, ``leaf``, ``subroot`` of its group, ``root``,
    ``proof_sha256`` (digest of the siblings that a verifier needs, from leaf to root),
    ``folded_root`` (the root of the version that the received row makes) and ``verified``.
    Rows that repeat a key are leaves of their own, in the order of their digests.  Nulls are
    told apart from empty texts.  An empty table gives no rows.
    """
    same = F.lit(True)
    for name, other in received.items():
        same &= F.col(name).eqNullSafe(F.col(other))
    leaves = stored(docs.select(
        F.col(key).alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        row_digest(columns).alias("digest"), F.lit(1).cast("long").alias("place"),
        F.when(~same, row_digest([received.get(c, c) for c in columns])).alias("changed")), "leaves")
    leaves = stored(running_totals(leaves, ["tree"], ["id", "digest"], ["place"])
                    .withColumn("place", F.col("place") - 1).drop("number"), "placed-leaves")
    trees = climb(leaves)
    subroots = stored(running_totals(trees[-1].select("tree", "digest"), [], ["tree"]).select(
        F.col("tree").alias("name"), F.lit("").alias("tree"), F.col("number").alias("place"),
        "digest"), "subroots")
    forest = climb(subroots.drop("name"))
    summit = forest[-1].select("tree", "place", F.lit("").alias("subroot"),
                               F.col("digest").alias("root"),
                               F.array().cast(PATH.split(" ", 1)[1]).alias("path"))
    tops = descend(forest[:-1], summit).select("place", "root", "path").join(
        subroots, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                  F.col("digest").alias("subroot"), "root", "path")
    return verify(leaves, descend(trees[1:-1], tops)).withColumnRenamed("id", key)
