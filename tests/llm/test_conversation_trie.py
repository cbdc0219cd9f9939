"""The conversation trie and its list ranking against plain loops, on made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from gridflux.llm.conversation_trie import prefix_trie
from gridflux.llm.list_ranking import rank_list

SCHEMA = "conv_id long, turn long, role string, text string, depth string, number int"


def plain_trie(turns: list[tuple], convs: list[int]) -> list[tuple]:
    said = {c: [] for c in convs}
    for c, turn, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said[c].append((role or "", text or ""))
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c in sorted(said):
        for k in range(len(said[c]) + 1):
            members[tuple(said[c][:k])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(below[k][0] for k in children[node]) or 1,
                       own + sum(below[k][1] for k in children[node]))
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), *below[n],
                   sha256(",".join(str(c) for c in m if len(said[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def test_trie_matches_plain_loops(spark):
    r = random.Random(2)
    words = [None, "", "hi", "hé 😀", "x" * 3000]
    convs = [r.randrange(10**9) for _ in range(120)] + [0, 7]
    turns = [(c, None if k == 0 and c % 2 else k, r.choice(["user", None]), r.choice(words), "d", 1)
             for c in convs[:-1] for k in range(r.randrange(6))]
    turns += [(5, k, "user", f"{k}", "d", 1) for k in range(300)]  # one long conversation
    convs.append(5)
    got = prefix_trie(spark.createDataFrame(turns, SCHEMA).repartition(4),
                      spark.createDataFrame([(c,) for c in convs], "conv_id long"))
    rows = sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect())
    assert rows == plain_trie(turns, convs)


def test_no_conversations_have_no_nodes(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing, nothing.select("conv_id")).collect() == []


def test_lists_are_ranked_over_several_rounds(spark):
    """Two lists in random order, in tasks far smaller than the lists."""
    r = random.Random(5)
    ids = r.sample(range(10**12), 2000)
    lists, rows, want = (ids[:1500], ids[1500:]), [], {}
    for chain in lists:
        total = 0
        for k, (a, b) in enumerate(zip(chain, [*chain[1:], None])):
            value = r.randrange(100)
            rows.append((a, b, value, k // 50))
            want[a] = total
            total += value
    df = spark.createDataFrame(rows, "id long, next long, v long, near long").repartition(3)
    assert {r.id: r.v for r in rank_list(df, ["v"], "near", task_elements=400).collect()} == want
