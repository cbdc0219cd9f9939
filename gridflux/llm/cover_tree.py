"""Cover trees of unit vectors, and all pairs of two trees above a cosine.

A node is a ball around one of its points; its children are balls of at most half the radius,
and the first of them keeps the node's centre.  Two trees are walked together: a pair of balls
too far apart is dropped, a pair so near that all their points must link is counted as a whole,
and only pairs in between are opened.  Points are compared one by one where balls end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Pairs handled at a time, and the allowance for rounding in the bounds (never in results).
PAIRS, SLACK = 1 << 16, 1e-7


class Tree(NamedTuple):
    """Points in tree order; node k spans points lo[k] to hi[k] and is centred on point lo[k]."""

    units: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    radius: np.ndarray
    first: np.ndarray  # its first child; the others follow
    kids: np.ndarray


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_centres(units: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """(owner of each point, centres): centres lie over ``radius`` apart and cover all points."""
    least = 1 - radius * radius / 2
    owner, centres, left, size = np.full(len(units), -1), [], np.arange(len(units)), 1
    while len(left):
        batch, left = left[:size], left[size:]
        close, new, size = units[batch] @ units[batch].T >= least, [], 256
        for k, point in enumerate(batch):
            if owner[point] < 0:
                owner[batch[close[k] & (owner[batch] < 0)]] = owner[point] = len(centres) + len(new)
                new.append(point)
        if len(left):
            near = units[left] @ units[new].T
            best = near.argmax(axis=1)
            covered = near[np.arange(len(left)), best] >= least
            owner[left[covered]] = len(centres) + best[covered]
            left = left[~covered]
        centres += new
    return owner, np.array(centres)


def build(units: np.ndarray) -> tuple[np.ndarray, Tree]:
    """(order, tree) of unit vectors; the tree holds ``units[order]``."""
    n, order = len(units), np.arange(len(units))
    reach = np.sqrt(np.maximum(0, 2 - 2 * (units @ units[0]))).max()
    lo, hi, radius, first, kids = [0], [n], [float(reach)], [0], [0]
    k = 0
    while k < len(lo):
        if hi[k] - lo[k] > 1:
            members = order[lo[k]:hi[k]]
            points = units[members]
            owner = None
            if radius[k] > 10 * SLACK:
                owner, centres = choose_centres(points, radius[k] / 2)
            if owner is None or len(centres) == 1:  # nothing left to tell apart: single points
                owner = centres = np.arange(len(members))
            away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, points[centres[owner]])))
            away[centres] = 0
            reach, sizes = np.zeros(len(centres)), np.bincount(owner)
            np.maximum.at(reach, owner, away)
            other = np.ones(len(members), bool)
            other[centres] = False
            order[lo[k]:hi[k]] = members[np.lexsort((other, owner))]
            first[k], kids[k] = len(lo), len(centres)
            ends = lo[k] + np.cumsum(sizes)
            lo += (ends - sizes).tolist()
            hi += ends.tolist()
            radius += reach.tolist()
            first += [0] * len(centres)
            kids += [0] * len(centres)
        k += 1
    return order, Tree(units[order], *map(np.array, (lo, hi, radius, first, kids)))


def opened(tree: Tree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child and number of children; a single point stands for itself."""
    single = tree.kids[nodes] == 0
    return np.where(single, nodes, tree.first[nodes]), np.maximum(tree.kids[nodes], 1)


def candidates(a: Tree, b: Tree, x: np.ndarray, y: np.ndarray,
               reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of children of the node pairs (x, y), without most of those too far apart."""
    (x, nx), (y, ny) = opened(a, x), opened(b, y)
    wide = nx * ny > PAIRS
    for k in np.flatnonzero(wide):  # many children: one matrix product a stripe
        right = np.arange(y[k], y[k] + ny[k])
        right = right[np.argsort(b.radius[right], kind="stable")]
        cut = np.searchsorted(b.radius[right], 0, side="right")
        for part in (right[:cut], right[cut:]):
            if not len(part):
                continue
            columns = b.units[b.lo[part]].astype(np.float32).T
            for start in range(x[k], x[k] + nx[k], 1024):
                rows = np.arange(start, min(start + 1024, x[k] + nx[k]))
                far = np.minimum(2, reach + a.radius[rows] + b.radius[part].max())
                near = a.units[a.lo[rows]].astype(np.float32) @ columns
                i, j = np.nonzero(near >= (1 - far * far / 2 - 1e-5).astype(np.float32)[:, None])
                yield rows[i], part[j]
    x, nx, y, ny = x[~wide], nx[~wide], y[~wide], ny[~wide]
    ends = np.cumsum(nx * ny)
    start = 0
    while start < len(x):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        many = (nx * ny)[start:stop]
        pair = np.repeat(np.arange(start, stop), many)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        yield x[pair] + at // ny[pair], y[pair] + at % ny[pair]
        start = stop


def linked_nodes(a: Tree, b: Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Node pairs all of whose points have at least ``cosine``; every such point pair is in one."""
    reach = np.sqrt(2 - 2 * cosine)
    waiting = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        for xs, ys in candidates(a, b, *waiting.pop(), reach):
            for k in range(0, len(xs), PAIRS):
                x, y = xs[k:k + PAIRS], ys[k:k + PAIRS]
                dot = np.einsum("ij,ij->i", a.units[a.lo[x]], b.units[b.lo[y]])
                points = (a.kids[x] == 0) & (b.kids[y] == 0)
                both = a.radius[x] + b.radius[y]
                inside = (both < reach) & (dot > 1 - (reach - both) ** 2 / 2 + SLACK)
                linked = np.where(points, dot >= cosine, inside)
                far = np.minimum(2, reach + both)
                more = ~points & ~inside & (dot >= 1 - far * far / 2 - SLACK)
                yield x[linked], y[linked]
                if more.any():
                    waiting.append((x[more], y[more]))


def unite(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the sets of ``x`` and ``y``, pair by pair; ``parent`` names the first of each set."""
    while True:
        low, high = np.minimum(parent[x], parent[y]), np.maximum(parent[x], parent[y])
        if np.array_equal(low, high):
            return parent
        np.minimum.at(parent, high, low)
        while not np.array_equal(further := parent[parent], parent):
            parent = further


def count_links(a: Tree, b: Tree, weights: tuple[np.ndarray, np.ndarray], cosine: float,
                same: bool) -> tuple[np.ndarray, np.ndarray]:
    """(links, group) of the points of ``a``, then those of ``b`` unless it is the ``same`` tree.

    A link counts with its partner's weight; within one tree a point links with itself too.
    ``group`` is the position of the first point that links reach.
    """
    n = len(a.units)
    shift = 0 if same else n
    size = n + (0 if same else len(b.units))
    before = [np.concatenate([[0], np.cumsum(w)]) for w in weights]
    steps, glued, parent = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64), np.arange(size)
    for x, y in linked_nodes(a, b, cosine):
        sides = [(a.lo[x], a.hi[x], before[1][b.hi[y]] - before[1][b.lo[y]])]
        if not same:
            sides.append((n + b.lo[y], n + b.hi[y], before[0][a.hi[x]] - before[0][a.lo[x]]))
        for lo, hi, weight in sides:
            np.add.at(steps, lo, weight)
            np.add.at(steps, hi, -weight)
        for lo, hi in ((a.lo[x], a.hi[x]), (shift + b.lo[y], shift + b.hi[y])):
            np.add.at(glued, lo, 1)  # the points of a linked ball belong together
            np.add.at(glued, hi - 1, -1)
        parent = unite(parent, a.lo[x], shift + b.lo[y])
    together = np.flatnonzero(np.cumsum(glued)[:size] > 0)
    return np.cumsum(steps)[:size], unite(parent, together, together + 1)
