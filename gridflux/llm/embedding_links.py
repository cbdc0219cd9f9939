"""Near-duplicate embeddings: all pairs above a cosine, by a dual walk over cover trees.

Equal vectors are compared once.  The rest are sorted so that near vectors lie together, and cut
into blocks that each become one cover tree.  The blocks' roots are balls too, so the walk starts
there: only pairs of blocks that may hold a link meet in a task.  Links are counted, not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm import cover_tree
from gridflux.llm.common import arrow_schema, bounded_sample, record_batch, stored
from gridflux.llm.components import connected_components
from gridflux.llm.running import running_totals
from gridflux.sources.tables import read_table

#: Vectors of one tree, and vectors whose tree gives all others their sorting order.
BLOCK, SAMPLE = 8192, 2048


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def comparable(embeddings: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """((id, vector), length): every row; vectors without a direction are null, others padded."""
    rows = embeddings.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above
    rows = rows.withColumn("vector", F.when(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.col("vector")))
    width = rows.agg(F.max(F.when(F.col("vector").isNotNull(), F.size("vector")))).first()[0] or 0
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    padding = F.array_repeat(zero, F.lit(width) - F.size("vector"))
    return rows.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", padding))
                           .otherwise(F.col("vector"))), width


def in_order(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``place``: where the nearest vector of a sample lies in the sample's own tree."""
    drawn = bounded_sample(vectors, SAMPLE, "vector").select("vector").toPandas()["vector"]
    guide = cover_tree.build(cover_tree.unit_rows(np.stack(drawn)))[1].units
    schema = f"id long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, place long"
    arrow = arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = cover_tree.unit_rows(matrix(batch.column("vector"), width))
            nearest = [(units[k:k + 1024] @ guide.T).argmax(axis=1) for k in range(0, len(units), 1024)]
            yield record_batch({**{c: batch.column(c) for c in ("id", "copies", "vector")},
                                "place": np.concatenate([np.zeros(0, np.int64), *nearest])}, arrow)

    return vectors.mapInArrow(place, schema)


def grow_trees(vectors: DataFrame, width: int) -> DataFrame:
    """One row per block: its cover tree, with numbers and copies of its vectors in tree order."""
    kind = vectors.schema["vector"].dataType.simpleString()
    schema = (f"block long, centre array<double>, reach double, numbers array<long>, copies array<long>, "
              f"vectors {kind}, lo array<long>, hi array<long>, radius array<double>, "
              "first array<long>, kids array<long>")
    arrow = arrow_schema(schema)

    def grow(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        vectors = matrix(rows["vector"], width)
        order, tree = cover_tree.build(cover_tree.unit_rows(vectors))
        made = {"centre": tree.units[0], "reach": tree.radius[0], "numbers": rows["number"].to_numpy()[order],
                "copies": rows["copies"].to_numpy()[order], "vectors": vectors[order].ravel(),
                "lo": tree.lo, "hi": tree.hi, "radius": tree.radius, "first": tree.first,
                "kids": tree.kids}
        return pa.Table.from_batches([record_batch(
            {"block": [key[0].as_py()], **{k: [v] for k, v in made.items()}}, arrow)])

    return vectors.groupBy("block").applyInArrow(grow, schema)


def meeting_blocks(trees: DataFrame, cosine: float) -> DataFrame:
    """(a, b) with a <= b: the pairs of blocks whose balls are near enough to hold a link.

    Roots are compared in groups of up to ``BLOCK``, so each task sees a bounded number.
    """
    schema = "a long, b long"
    arrow = arrow_schema(schema)
    reach = np.sqrt(2 - 2 * cosine)

    def meet(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        x, y = (np.stack(t["centre"].to_numpy()) for t in (left, right))
        a, b = left["block"].to_numpy(), right["block"].to_numpy()
        batches = []
        for k in range(0, len(a), 256):
            far = np.minimum(2, reach + left["reach"].to_numpy()[k:k + 256, None]
                             + right["reach"].to_numpy())
            near = x[k:k + 256] @ y.T >= 1 - far * far / 2 - cover_tree.SLACK
            i, j = np.nonzero(near & (a[k:k + 256, None] <= b))
            batches.append(record_batch({"a": a[k + i], "b": b[j]}, arrow))
        return pa.Table.from_batches(batches, arrow)

    roots = trees.select("block", "centre", "reach", (F.col("block") / BLOCK).cast("long").alias("part"))
    last = roots.agg(F.max("part")).first()[0] or 0
    left = roots.withColumn("other", F.explode(F.sequence("part", F.lit(last))))
    right = roots.withColumn("other", F.col("part")).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), "part")))
    return left.groupBy("part", "other").cogroup(right.groupBy("part", "other")).applyInArrow(
        meet, schema)


def walk(trees: DataFrame, pairs: DataFrame, width: int, cosine: float) -> DataFrame:
    """(number, links, group) from every pair of blocks that meets.

    ``links`` counts what the pair adds to a vector's links; ``group`` is a vector that links
    within the pair reach.
    """
    schema = "number long, links long, group long"
    arrow = arrow_schema(schema)

    def tree(row: pa.Table) -> tuple[cover_tree.Tree, np.ndarray, np.ndarray]:
        lists = {c: row[c].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                 for c in ("numbers", "copies", "vectors", *cover_tree.Tree._fields[1:])}
        units = cover_tree.unit_rows(lists["vectors"].reshape(-1, width))
        return (cover_tree.Tree(units, *(lists[f] for f in cover_tree.Tree._fields[1:])),
                lists["numbers"], lists["copies"])

    def link(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        sides = [tree(rows.slice(k, 1)) for k in range(len(rows))]
        (a, _, wa), (b, _, wb) = sides[0], sides[-1]
        links, group = cover_tree.count_links(a, b, (wa, wb), cosine, len(sides) == 1)
        numbers = np.concatenate([s[1] for s in sides])
        found = links > 0
        return pa.Table.from_batches([record_batch(
            {"number": numbers[found], "links": links[found], "group": numbers[group[found]]}, arrow)])

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return trees.join(sides, "block").groupBy("a", "b").applyInArrow(link, schema)


def linked_groups(distinct: DataFrame, width: int, cosine: float) -> DataFrame:
    """(vector, n_links, component_id) of distinct vectors with an id and a number of copies."""
    numbered = running_totals(in_order(distinct, width), [], ["place", "id"])
    trees = stored(grow_trees(numbered.withColumn("block", (F.col("number") / BLOCK).cast("long")), width),
                   "cover-trees")
    found = stored(walk(trees, stored(meeting_blocks(trees, cosine), "block-pairs"), width, cosine),
                   "links-by-pair")
    roots = connected_components(found.select(F.col("number").alias("a"), F.col("group").alias("b")))
    counts = found.groupBy("number").agg((F.sum("links") - 1).alias("n_links"))  # not itself
    named = stored(numbered.select("number", "id", "vector").join(counts, "number").join(
        roots, F.col("number") == F.col("node"), "left").select(
        "id", "vector", "n_links", F.coalesce("root", "number").alias("root")), "vector-roots")
    least = stored(named.groupBy("root").agg(F.min("id").alias("component_id")), "least-ids")
    return stored(named.join(least, "root").select("vector", "n_links", "component_id"), "vector-groups")


def near_vectors(embeddings: DataFrame, cosine: float = 0.9, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors link if their cosine, in double precision, is ``cosine`` or more; n_links counts the
    other rows that link directly, and component_id is the smallest key that links reach, the
    row's own included.  Null, empty and zero vectors and those with null or non-finite
    components link with nothing, nor do rows with a null key.  Shorter vectors count as padded
    with zeros.  Rows that repeat a key are vectors of their own.  An empty table gives no rows.
    """
    rows, width = comparable(embeddings, key, vector)
    rows = stored(rows, "vectors")
    groups = rows.select("vector", F.lit(0).cast("long").alias("n_links"),
                         F.col("id").alias("component_id")).limit(0)
    if width:
        distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "vector")
        groups = linked_groups(stored(distinct, "distinct-vectors"), width, cosine)
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Compare all ``embeddings`` with each other at a cosine of 0.9."""
    return near_vectors(read_table(spark, base, "embeddings"))
