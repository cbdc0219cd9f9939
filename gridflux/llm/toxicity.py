"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters as a learned word vector, the mean of learned vectors of its leading
characters, and how strongly the word and its beginnings go with toxic labels.  Overlapping
windows of words run through one recurrent layer in each direction; attention pools a
window, and a text scores as its most toxic window.  Training and scoring are numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import copysign, log, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import map_texts, texts
from gridflux.llm.language import held_out
from gridflux.sources.tables import read_table

SEPARATED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
WINDOW, STRIDE = 48, 32
HIDDEN, EMBEDDED, BUCKETS = 8, 4, 4096
#: Bytes at the start of a word that form its character inputs.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Distinct words a Python worker remembers before it starts afresh.
REMEMBERED = 130_000


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(SEPARATED).split()


def beginnings(word: bytes) -> list[bytes]:
    return [b"^" + word[:n] for n in BEGINNINGS if len(word) >= n] or [b"^" + word]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def texts_with(sample: list[str]) -> Counter:
    """In how many texts each word and word beginning occurs; under None, all texts."""
    seen: Counter = Counter({None: len(sample)})
    for text in sample:
        found = set(words_of(text))
        seen.update(found.union(*map(beginnings, found)))
    return seen


def evidence(clean: Counter, toxic: Counter) -> dict[bytes, float]:
    """How strongly words and word beginnings go with the toxic label, or with the clean one.

    The value is the log-odds less 3.5 standard errors, so what few texts have, or both
    kinds have, says nothing.
    """
    base, made = log(clean[None] + 2) - log(toxic[None] + 2), {}
    for gram in clean.keys() | toxic.keys():
        a, b = toxic[gram], clean[gram]
        if gram is not None and a + b > 2:
            x = log(a + 0.5) - log(b + 0.5) + base
            if (sure := abs(x) - 3.5 * sqrt(1 / (a + 1) + 1 / (b + 1))) > 0:
                made[gram] = copysign(sure, x)
    return made


def features(word: bytes, known: dict[bytes, float]) -> tuple[int, list[int], float, float]:
    """Word bucket, character buckets, and the evidence of the word and its beginnings."""
    parts = beginnings(word)
    chars = [crc32(p) % BUCKETS for p in parts]
    return (crc32(word) % BUCKETS, chars + [chars[-1]] * (len(BEGINNINGS) - len(chars)),
            known.get(word, 0.0), max((known.get(p, 0.0) for p in parts), key=abs))


@dataclass
class ToxicityNetwork:
    """Weights, and the evidence table that two of the inputs come from."""

    known: dict[bytes, float]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            r, d = np.random.default_rng(7), 2 * EMBEDDED + 2
            shapes = {"word": (BUCKETS, EMBEDDED), "char": (BUCKETS, EMBEDDED),
                      "in": (d, 6 * HIDDEN), "in_bias": (6 * HIDDEN,),
                      "forward": (HIDDEN, 3 * HIDDEN), "backward": (HIDDEN, 3 * HIDDEN),
                      "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
            # Vectors start at zero, so words that training never met add nothing.
            scale = {"word": 0, "char": 0, "in_bias": 0, "out_bias": 0}
            self.weights = {k: (r.normal(size=s) * scale.get(k, s[0] ** -0.5)).astype(np.float32)
                            for k, s in shapes.items()}

    def inputs(self, made: list[tuple[int, list[int], float, float]]) -> np.ndarray:
        """Input vectors of words, from their features."""
        word, char = self.weights["word"], self.weights["char"]
        return np.concatenate([word[[m[0] for m in made]],
                               char[np.array([m[1] for m in made])].mean(axis=1),
                               np.array([m[2:] for m in made], np.float32)], axis=1)

    def recur(self, gates: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """One direction over time-major gate inputs; ``keep`` collects what training needs."""
        u, h = self.weights[side], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)) if side == "forward" else range(len(gates) - 1, -1, -1):
            g = h @ u
            zr = sigmoid(gates[t, :, :2 * HIDDEN] + g[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[t, :, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, n, g[:, 2 * HIDDEN:]))
            h = n + z * (h - n)
            states[t] = h
        return states

    def pool(self, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention over the filled positions, the pooled state, and the window's score."""
        a = np.where(filled, states @ self.weights["attend"], -1e9)
        a = np.exp(a - a.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", a, states)
        return a, pooled, sigmoid(pooled @ self.weights["out"] + self.weights["out_bias"])

    def score_windows(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Scores of windows of word numbers; ``gates`` has a row per word, row 0 for none."""
        scores = []
        for k in range(0, len(windows), 1024):
            some = windows[k:k + 1024].T
            g = gates[some]
            states = np.concatenate([self.recur(g[..., :3 * HIDDEN], "forward"),
                                     self.recur(g[..., 3 * HIDDEN:], "backward")], axis=2)
            filled = some > 0
            filled[0] = True
            scores.append(self.pool(states, filled)[2])
        return np.concatenate(scores)

    def gradients(self, x: np.ndarray, filled: np.ndarray, y: np.ndarray,
                  weight: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weighted cross-entropy, for the weights and for the inputs x."""
        w, grads = self.weights, {}
        gates = x @ w["in"] + w["in_bias"]
        kept: dict[str, list] = {"forward": [], "backward": []}
        sides = [(s, slice(k * 3 * HIDDEN, (k + 1) * 3 * HIDDEN)) for k, s in enumerate(kept)]
        states = np.concatenate([self.recur(gates[..., at], s, kept[s]) for s, at in sides], axis=2)
        a, pooled, p = self.pool(states, filled)
        d = weight * (p - y) / len(y)
        grads["out"], grads["out_bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = np.outer(d, w["out"])
        d_a = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = a * (d_a - (a * d_a).sum(axis=0))
        grads["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = a[..., None] * d_pooled + d_score[..., None] * w["attend"]
        d_gates = np.empty_like(gates)
        for k, (side, at) in enumerate(sides):
            dh, u, du = np.zeros_like(kept[side][0][1]), w[side], np.zeros_like(w[side])
            for t, h, z, r, n, gn in reversed(kept[side]):
                dh = dh + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                dn = dh * (1 - z) * (1 - n * n)
                dz, dr = dh * (h - n) * z * (1 - z), dn * gn * r * (1 - r)
                d_gates[t, :, at] = np.concatenate([dz, dr, dn], axis=1)
                inner = np.concatenate([dz, dr, dn * r], axis=1)
                du += h.T @ inner
                dh = dh * z + inner @ u.T
            grads[side] = du
        flat = d_gates.reshape(-1, 6 * HIDDEN)
        grads["in"], grads["in_bias"] = x.reshape(-1, x.shape[2]).T @ flat, flat.sum(axis=0)
        return grads, d_gates @ w["in"].T


def window_starts(n: int) -> range:
    """Starts of the overlapping windows that cover ``n`` words; one window if there is none."""
    return range(0, max(1, n - WINDOW + STRIDE), STRIDE)


def train_network(sample: list[tuple[str, int]], epochs: int = 3,
                  batch: int = 128) -> ToxicityNetwork | None:
    """Fit the network to (text, label) rows, or None if a label is missing.

    While it learns, the evidence in a text comes from the half of the rows that the text is
    not in, so it learns how far to trust evidence on texts that did not supply it.  A toxic
    text teaches its window of strongest evidence; a clean text that window and a random one.
    """
    labels = np.array([y for _, y in sample])
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        return None
    half = np.zeros(len(sample), int)
    for y in (0, 1):
        half[np.flatnonzero(labels == y)[::2]] = 1
    r = np.random.default_rng(11)
    seen = [[texts_with([t for (t, z), h in zip(sample, half) if (z, h) == (y, k)]) for y in (0, 1)]
            for k in (0, 1)]
    other = [evidence(*seen[1]), evidence(*seen[0])]
    net = ToxicityNetwork(evidence(seen[0][0] + seen[1][0], seen[0][1] + seen[1][1]))
    looked_up = [lru_cache(None)(lambda w, k=k: features(w, other[k])) for k in (0, 1)]
    made, y = [], []
    for (text, label), h in zip(sample, half):
        found = [looked_up[h](w) for w in words_of(text)]
        starts = window_starts(len(found))
        worth = [sum(max(0, f[2], f[3]) for f in found[s:s + WINDOW]) for s in starts]
        chosen = {int(np.argmax(worth))} | (set() if label else {int(r.integers(len(starts)))})
        made += [found[starts[k]:starts[k] + WINDOW] for k in chosen]
        y += [label] * len(chosen)
    y = np.array(y, np.float32)
    blank = (0, [0] * len(BEGINNINGS), 0.0, 0.0)
    filled = np.array([[k < max(1, len(m)) for k in range(WINDOW)] for m in made]).T
    flat = [f for m in made for f in m + [blank] * (WINDOW - len(m))]
    word = np.array([f[0] for f in flat]).reshape(-1, WINDOW).T
    char = np.array([f[1] for f in flat]).reshape(-1, WINDOW, len(BEGINNINGS)).transpose(1, 0, 2)
    given = np.array([f[2:] for f in flat], np.float32).reshape(-1, WINDOW, 2).transpose(1, 0, 2)
    # The sample has more toxic texts than the corpus; clean windows weigh about three times as much.
    rare = np.clip(0.3 * (len(y) - y.sum()) / y.sum(), 0.3, 2)
    weight = np.where(y == 1, rare, 1).astype(np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.weights.items()}
    step, e = 0, EMBEDDED
    for _ in range(max(epochs, 200 * batch // len(y))):
        for some in np.array_split(r.permutation(len(y)), max(1, len(y) // batch)):
            x = np.concatenate([net.weights["word"][word[:, some]],
                                net.weights["char"][char[:, some]].mean(axis=2),
                                given[:, some]], axis=2)
            x *= filled[:, some, None]
            grads, dx = net.gradients(x, filled[:, some], y[some], weight[some])
            dx *= filled[:, some, None]
            for name, ids, part in (("word", word[:, some], dx[..., :e]),
                                    ("char", char[:, some], np.repeat(
                                        dx[..., None, e:2 * e] / len(BEGINNINGS), len(BEGINNINGS), axis=2))):
                grads[name] = np.stack([np.bincount(ids.ravel(), part[..., k].ravel(), BUCKETS)
                                        for k in range(e)], axis=1) + 1e-3 * net.weights[name]
            step += 1
            for k, g in grads.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net.weights[k] -= (0.01 * (m / (1 - 0.9 ** step))
                                   / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


class Scorer:
    """Scores whole texts; the gate inputs of a distinct word are computed once."""

    def __init__(self, net: ToxicityNetwork):
        self.net = net
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.gates = np.zeros((1 << 16, 6 * HIDDEN), np.float32)
        self.gates[0] = self.net.weights["in_bias"]

    def learn(self, new: list[bytes]) -> None:
        first = len(self.numbers) + 1
        while first + len(new) > len(self.gates):
            self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)])
        w = self.net.weights
        for k in range(0, len(new), 50_000):
            x = self.net.inputs([features(b, self.net.known) for b in new[k:k + 50_000]])
            self.gates[first + k:first + k + len(x)] = x @ w["in"] + w["in_bias"]
        self.numbers.update(zip(new, range(first, first + len(new))))

    def score(self, batch: list[str]) -> np.ndarray:
        scores, group, size = [], [], 0
        for text in batch:
            group.append(words_of(text))
            size += len(group[-1])
            if size > 200_000:
                scores.append(self.score_words(group))
                group, size = [], 0
        return np.concatenate([*scores, self.score_words(group)]) if group else np.concatenate(scores)

    def score_words(self, group: list[list[bytes]]) -> np.ndarray:
        distinct = set().union(*group)
        if len(self.numbers) + len(distinct) > REMEMBERED:
            self.clear()
        if new := list(distinct.difference(self.numbers)):
            self.learn(new)
        windows, first = [], []
        number = self.numbers.__getitem__
        for words in group:
            starts = window_starts(len(words))
            row = np.zeros(starts[-1] + WINDOW, np.int64)
            row[:len(words)] = np.fromiter(map(number, words), np.int64, len(words))
            first.append(len(starts))
            windows.append(np.lib.stride_tricks.sliding_window_view(row, WINDOW)[::STRIDE])
        made = self.net.score_windows(self.gates, np.concatenate(windows))
        return np.maximum.reduceat(made, np.cumsum([0, *first[:-1]]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> list[tuple[str, int]]:
    """At most ``rows`` whole labelled texts, chosen by a hash of their ids, half of them toxic
    if there are so many."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    chosen = [known.where(F.col("toxic") == y).orderBy("h").limit(rows // 2) for y in (0, 1)]
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # at most ``rows`` small rows
    return [(r.text, r.toxic) for r in found.select("text", "toxic", "h").orderBy("h", "text").collect()]


def batch_scorer(spark: SparkSession, net: ToxicityNetwork | None) -> Callable[[list[str]], np.ndarray]:
    """A function for tasks that scores a batch of texts; without a network, with 0."""
    shared = spark.sparkContext.broadcast(net)  # its size does not depend on the data
    scorers: list[Scorer] = []  # one for each task, which remembers words from batch to batch

    def score(batch: list[str]) -> np.ndarray:
        if shared.value is None or not batch:
            return np.zeros(len(batch))
        if not scorers:
            scorers.append(Scorer(shared.value))
        return scorers[0].score(batch).astype(float)

    return score


def score_toxicity(docs: DataFrame, net: ToxicityNetwork | None) -> DataFrame:
    """(doc_id, score, predicted) for every row, from its whole text alone.

    A null or empty text scores as a window without words; without a network all scores
    are 0.  ``predicted`` is 1 from a score of 0.5.
    """
    score = batch_scorer(docs.sparkSession, net)

    def rows(ids: list[int], batch: list[str]) -> dict[str, list]:
        scores = score(batch)
        return {"doc_id": ids, "score": scores, "predicted": (scores >= 0.5).astype(int)}

    return map_texts(texts(docs), rows, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, net: ToxicityNetwork | None) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below 0.5."""
    score = batch_scorer(docs.sparkSession, net)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score([t or "" for t in batch["text"].to_pylist()]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score all ``documents`` with a network learned from four folds of five of ``labels``."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    net = train_network(labelled_sample(docs, labels.where(~held_out(5, 0))))
    return score_toxicity(docs, net).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
