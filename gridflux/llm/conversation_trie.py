"""Prefix trie of conversations: what batches of prompts share, and what a cache would save.

Conversations that begin with the same turns share the nodes of those turns.  An Euler tour
walks the whole trie along one arc into each node and one out of it.  Ranking the arcs as a
linked list gives running totals along the tour, and a subtree's total is the difference
between its two arcs, however deep or wide the trie is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.common import arrow_schema, record_batch, stored
from gridflux.llm.list_ranking import rank_list
from gridflux.llm.running import running_totals

#: A node: its depth and 128 bits that tell its turns from any others.
NODE, PARENT = ["depth", "k1", "k2"], ["above", "p1", "p2"]
#: Conversation ids that are joined to one piece of text before they are hashed.
PIECE = 10_000


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, k1, k2, above, p1, p2, chars) for the prefix that ends at each turn.

    A prefix is known by the hashes of its turns, each taken with its depth, combined by
    exclusive or; so a very long conversation can be worked on in several tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = stored(turns.select(
        "conv_id", "turn", *(F.xxhash64(F.lit(k), role, text).alias(f"t{k}") for k in (1, 2)),
        F.char_length(text).cast("long").alias("chars"), F.lit(1).cast("long").alias("depth")),
        "turn-hashes")
    placed = running_totals(rows, ["conv_id"], ["turn", "t1", "t2"], ["depth"]).select(
        "conv_id", "depth", "chars", *(F.xxhash64(f"t{k}", "depth").alias(f"t{k}") for k in (1, 2)))
    whole = running_totals(placed.withColumns({f"k{k}": F.col(f"t{k}") for k in (1, 2)}),
                           ["conv_id"], ["depth"], xors=["k1", "k2"])
    return stored(whole.select(
        "conv_id", *NODE, (F.col("depth") - 1).alias("above"),
        *(F.col(f"k{k}").bitwiseXOR(F.col(f"t{k}")).alias(f"p{k}") for k in (1, 2)), "chars"),
        "prefixes")


def hashed_members(ends: DataFrame) -> DataFrame:
    """(*node, ends_sha256): SHA-256 of the comma-joined ids of the conversations that end there.

    Ids are joined to long pieces in many tasks.  The pieces of a node then stream through one
    task in order, as the digest demands, and only its state is kept.
    """
    keys = ", ".join(f"{c} long" for c in NODE)
    pieces, digests = (arrow_schema(f"{keys}, {rest}") for rest in
                       ("first long, ids string", "ends_sha256 string"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, last = [], None
            for *node, conv in zip(*(batch.column(c).to_pylist() for c in [*NODE, "conv_id"])):
                if node != last or len(out[-1][1]) >= PIECE:
                    out.append(([*node, conv], []))
                    last = node
                out[-1][1].append(str(conv))
            made = {c: [key[k] for key, _ in out] for k, c in enumerate([*NODE, "first"])}
            yield record_batch({**made, "ids": [",".join(ids) for _, ids in out]}, pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            out = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in [*NODE, "ids"])):
                if node == last:
                    state.update(b",")
                else:
                    out += [(*last, state.hexdigest())] if last else []
                    last, state = node, sha256()
                state.update(ids.encode())
            if out:
                yield record_batch(dict(zip(digests.names, map(list, zip(*out)))), digests)
        if last:
            yield record_batch(dict(zip(digests.names, ([x] for x in (*last, state.hexdigest())))),
                               digests)

    by = [*NODE, "conv_id"]
    parts = ends.select(*by).repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(
        join, f"{keys}, first long, ids string")
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        digest, f"{keys}, ends_sha256 string")


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs (id, next, leaves, saved, near) of the Euler tour.

    Node s is entered by arc 2s and left by 2s + 1.  Siblings have consecutive numbers and are
    visited from the highest (``last``) down to the lowest (``first``).
    """
    enter, leave = 2 * F.col("number"), 2 * F.col("number") + 1
    none = F.lit(0).cast("long")

    def arc(at: F.Column, following: F.Column, leaves: F.Column = none,
            saved: F.Column = none) -> F.Column:
        return F.struct(at.alias("id"), following.alias("next"), leaves.alias("leaves"),
                        saved.alias("saved"))

    childless = F.col("last").isNull()
    return nodes.select(F.col("conv_id").alias("near"), F.inline(F.array(
        arc(enter, F.when(childless, leave).otherwise(2 * F.col("last")),
            childless.cast("long"), F.col("saved")),
        arc(F.when(F.col("sibling") > 1, leave), enter - 2),
        arc(2 * F.col("first") + 1, leave),
        arc(F.when(F.col("number") == 0, leave), F.lit(None).cast("long"))))).where("id IS NOT NULL")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of all ``conversations`` (conv_id) with their ``turns``.

    ``turns`` holds conv_id, turn, role and text; turns that tie follow one another in the
    order of a hash, a null turn comes first, a null role or text counts as empty, and
    conversations without turns belong to the root.  Returns per node: conv_id (the smallest
    member), depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens of its
    subtree (characters that all conversations but the first could take from a cache), and
    ends_sha256 of the conversations that end there.  No conversations give no rows.
    """
    ids = stored(conversations.select("conv_id").union(turns.select("conv_id")).distinct(),
                 "conversation-ids")
    rows = prefixes(turns)
    zero = F.lit(0).cast("long")
    lower = stored(rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.min(c).alias(c) for c in [*PARENT, "chars"])).withColumn("sibling", zero + 1), "trie-nodes")
    numbered = stored(running_totals(lower, PARENT, [F.desc("conv_id")], ["sibling"])
                      .withColumn("number", F.col("number") + 1), "numbered-nodes")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").select("conv_id", "n_convs", *(zero.alias(c) for c in [*NODE, "chars", "number"]))
    children = numbered.groupBy(*(F.col(p).alias(k) for p, k in zip(PARENT, NODE))).agg(
        F.min("number").alias("first"), F.max("number").alias("last"),
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(numbered.unionByName(root, allowMissingColumns=True).join(children, NODE, "left")
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "linked-nodes")
    ranks = rank_list(tour(nodes), ["leaves", "saved"], "near")
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    subtrees = ranks.groupBy((F.col("id") - F.col("id") % 2).alias("arc")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    # The longest prefix of a conversation is the node where it ends.
    last = F.max(F.struct(*NODE)).alias("last")
    ends = ids.join(rows.groupBy("conv_id").agg(last), "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", zero).alias(c) for c in NODE))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"),
                           *(F.col(k).alias(p) for k, p in zip(NODE, PARENT)))
    # Written before they are joined: Spark then splits the children of a crowded node.
    known = stored(nodes.join(parents, PARENT, "left"), "nodes-with-parents")
    return known.join(subtrees, 2 * F.col("number") == F.col("arc")).join(
        stored(hashed_members(ends), "end-digests"), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
