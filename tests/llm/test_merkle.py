"""The Merkle manifest against a plain single-machine tree, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest

from gridflux.llm import merkle
from gridflux.llm.running import running_totals

SCHEMA = "doc_id long, lang string, text string, received string, leaf int, tree string"


def plain_hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values: object) -> str:
    return plain_hash(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([plain_hash(levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows: list[tuple]) -> set[tuple]:
    groups = {}
    for doc_id, lang, text, received, *_ in rows:
        groups.setdefault(lang, []).append((doc_id, plain_leaf(doc_id, lang, text), received))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[1] for x in sorted(groups[g], key=lambda x: x[:2])]) for g in order}
    top = plain_tree([trees[g][-1][0] for g in order])
    out = set()
    for at, g in enumerate(order):
        for place, (doc_id, leaf, received) in enumerate(sorted(groups[g], key=lambda x: x[:2])):
            node, siblings = plain_leaf(doc_id, g, received), []
            for levels, p in ((trees[g], place), (top, at)):
                for level in levels[:-1]:
                    run = level[p // 8 * 8:p // 8 * 8 + 8]
                    siblings += run[:p % 8] + run[p % 8 + 1:]
                    run[p % 8] = node
                    node, p = plain_hash(run), p // 8
            out.add((doc_id, leaf, trees[g][-1][0], top[-1][0], plain_hash(siblings), node,
                     node == top[-1][0]))
    return out


def audited(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return [tuple(r) for r in merkle.audit(docs, ["doc_id", "lang", "text"], "lang",
                                           {"text": "received"}).collect()]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 9, "": 8, "é": 513, "z": 65}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            k = len(rows)
            text = [None, "", "x" * 5000, f"Text é {k}"][min(k % 9, 3)]
            received = text.lower() if text and k % 3 == 0 else text
            rows.append((k * 7 % 5003, lang, text, received, 0, "t"))
    got = audited(spark, rows)
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_rows_that_lost_or_gained_a_null_or_repeat_an_id(spark):
    rows = [(1, "a", None, "", 0, "t"), (2, "a", "", None, 0, "t"), (3, "a", "x", "x", 0, "t"),
            (3, "a", "x", "x", 0, "t"), (3, "a", "y", "y", 0, "t")]
    got = audited(spark, rows)
    assert set(got) == expected(rows)
    assert sorted((r[0], r[-1]) for r in got) == [(1, False), (2, False), (3, True), (3, True), (3, True)]


def test_empty_table_has_no_leaves(spark):
    assert audited(spark, []) == []


def test_running_totals_continue_over_tasks(spark):
    """One group fills most tasks; its totals go on from one to the next."""
    rows = [("a" if k < 900 else f"b{k % 7}", k, k % 5, k * 2654435761 % 2**40) for k in range(1000)]
    df = spark.createDataFrame(rows, "g string, k long, n long, h long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: r for r in running_totals(df, ["g"], ["k"], ["n"], ["h"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sums, xors = {}, {}
    for place, (g, k, n, h) in enumerate(sorted(rows)):
        sums[g], xors[g] = sums.get(g, 0) + n, xors.get(g, 0) ^ h
        assert (got[k].n, got[k].h, got[k].number) == (sums[g], xors[g], place)
