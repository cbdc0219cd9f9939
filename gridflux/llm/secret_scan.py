"""Secrets in texts: fixed patterns, and spans that a conditional random field adds.

The field tags white-space-separated tokens as begin, inside or outside of a secret.  Its
scores come from a token's shape, from cue words beside it and from the kind of file; it is
trained on a bounded sample in which the fixed patterns' matches are the labels, and decoded
by Viterbi.  Some training windows show their secret in another format and without cue words,
so the field also finds values that look and stand like secrets but fit no pattern.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import map_texts, stored, texts
from gridflux.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "tagged")
CUE = re.compile(r"pass|pwd|secret|token|key|auth|credential|private", re.IGNORECASE)
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
SWITCH = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
CODE = re.compile(r"[{};]\n|^[ \t]*(?:import|def|export|set)\b", re.MULTILINE)
#: Characters of keys and passwords that the disguised secrets are made of.
FORMATS = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits,
           string.ascii_uppercase + string.digits, "0123456789abcdef"]
OUTSIDE, BEGIN, INSIDE = range(3)
NEVER = -1e9
SHAPES, CUES, FILES = 128, 4, 2
#: Distinct tokens a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

Span = tuple[int, int, int]  # start, index of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that are long enough, by start, then kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def token_class(token: str) -> int:
    """Shape and cue of a token as one number; shape 0, a value without digits, cannot be a secret."""
    cue = 2 * (token[-1] in ":=") + bool(CUE.search(token))
    value = max(VALUE.findall(token), key=len, default="")
    if not any(map(str.isdigit, value)):
        return cue
    traits = (len(SWITCH.findall(value)) >= 3, value != value.upper(), value != value.lower(),
              "." in value[:-1], not value.strip("0123456789abcdefABCDEF"))
    shape = 32 * (1 + (len(value) >= 16) + (len(value) >= 32)) + sum(
        t << k for k, t in enumerate(traits))
    return shape * CUES + cue


def file_class(text: str) -> int:
    """1 for a text with lines of code."""
    return int(bool(CODE.search(text)))


@dataclass
class SecretField:
    """Label scores of a token's class, of the cues beside it and of the file; transitions."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    steps: np.ndarray

    def scores(self, classes: np.ndarray, file: np.ndarray | int) -> np.ndarray:
        """Label scores along the last axis of ``classes``."""
        cues = classes % CUES
        first = np.concatenate([np.zeros_like(cues[..., :1]), cues[..., :-1]], axis=-1)
        last = np.concatenate([cues[..., 1:], np.zeros_like(cues[..., :1])], axis=-1)
        return self.own[classes] + self.before[first] + self.after[last] + self.file[file]

    def __post_init__(self):
        self.own[:CUES, 1:] = NEVER

    def possible(self) -> np.ndarray:
        """Classes that some context could make part of a secret; the best path has all
        others outside, so it falls into short runs that can be decoded one by one."""
        most = sum((w - w[:, :1])[:, 1:].max() for w in (self.before, self.after, self.file))
        most += 2 * (self.steps.max() - self.steps[self.steps > NEVER / 2].min())
        return (self.own[:, 1:].max(axis=1) - self.own[:, 0]) + most > 0

    def decode(self, scores: np.ndarray) -> list[int]:
        """Viterbi over one run, with outside on both ends."""
        best, back = self.steps[OUTSIDE] + scores[0], []
        for s in scores[1:]:
            through = best[:, None] + self.steps
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + s
        path = [int(np.argmax(best + self.steps[:, OUTSIDE]))]
        for b in reversed(back):
            path.append(int(b[path[-1]]))
        return path[::-1]


def sums(ids: np.ndarray, size: int, part: np.ndarray) -> np.ndarray:
    """Sums of ``part`` by id, for each label."""
    return np.stack([np.bincount(ids.ravel(), part[..., k].ravel(), size) for k in range(3)], axis=1)


def disguised(classes: list[int], tags: list[int], r: random.Random) -> list[int]:
    """The same window with each secret in another format.

    Half of the time no cue words stand beside it; otherwise one may be written to it, as in key=value.
    """
    hidden = r.random() < 0.5
    made = []
    for c, tag in zip(classes, tags):
        if tag != OUTSIDE:
            value = "".join(r.choices(r.choice(FORMATS), k=r.randint(12, 48)))
            c = token_class(value) // CUES * CUES + r.choice((c % CUES, 1))
        made.append(c - c % CUES if hidden else c)
    return made


def train_field(sample: list[str], width: int = 12, passes: int = 100) -> SecretField | None:
    """Fit the field by gradient ascent on the likelihood of windows of tokens.

    A token that holds the value of a pattern match is labelled begin, or inside after
    another one.  Windows lie around matches and around other tokens shaped like secrets.
    Each window with a secret is followed by a disguised one.
    """
    rows, labels, files, r = [], [], [], random.Random(3)
    for text in sample:
        spans, tokens = pattern_spans(text), list(re.finditer(r"\S+", text))
        ends = {end for _, _, end in spans}
        tags, file = [], file_class(text)
        for m in tokens:
            hit = any(m.start() < end <= m.end() for end in ends) if ends else False
            tags.append((INSIDE if tags and tags[-1] else BEGIN) if hit else OUTSIDE)
        shaped = [k for k, m in enumerate(tokens) if not m[0].isalpha() and token_class(m[0]) >= CUES]
        for k in sorted(shaped, key=lambda k: tags[k] == OUTSIDE)[:6]:
            k = max(0, k - width // 2)
            some = [token_class(m[0]) for m in tokens[k:k + width]]
            own = tags[k:k + width]
            for shown in [some, disguised(some, own, r)] if any(own) else [some]:
                rows.append(shown + [0] * (width - len(some)))
                labels.append(own + [0] * (width - len(some)))
                files.append(file)
    y = np.array(labels, np.int64).reshape(-1, width)
    if not y.any():
        return None
    x, file = np.array(rows), np.array(files)[:, None]
    steps = np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = NEVER
    field = SecretField(np.zeros((SHAPES * CUES, 3)), np.zeros((CUES, 3)), np.zeros((CUES, 3)),
                        np.zeros((FILES, 3)), steps)
    hot, cues = np.eye(3)[y], x % CUES
    moved = np.einsum("ntj,ntk->jk", hot[:, :-1], hot[:, 1:])
    squares = {k: 1e-8 for k in vars(field)}
    for _ in range(passes):
        e = field.scores(x, file)
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[:, 0] = e[:, 0] + field.steps[OUTSIDE]
        for t in range(1, width):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.steps, axis=1) + e[:, t]
        for t in range(width - 2, -1, -1):
            behind[:, t] = np.logaddexp.reduce(
                field.steps + (behind[:, t + 1] + e[:, t + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        off = hot - np.exp(ahead + behind - total[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + field.steps
                      + (behind[:, 1:] + e[:, 1:])[:, :, None] - total[:, None, None, None])
        grads = {"own": sums(x, SHAPES * CUES, off), "before": sums(cues[:, :-1], CUES, off[:, 1:]),
                 "after": sums(cues[:, 1:], CUES, off[:, :-1]),
                 "file": sums(np.broadcast_to(file, x.shape), FILES, off),
                 "steps": moved - pair.sum(axis=(0, 1))}
        for k, g in grads.items():  # Adagrad with a small pull to zero
            w = getattr(field, k)
            g = g - 0.05 * np.where(w > NEVER / 2, w, 0)
            squares[k] = squares[k] + g * g
            w += 0.5 * g / np.sqrt(squares[k])
    return field


class Tagger:
    """Applies a field to whole texts; a distinct token is classified once."""

    def __init__(self, field: SecretField):
        self.field, self.possible, self.known = field, field.possible(), {}

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Values of tagged tokens that no span of ``taken`` touches."""
        tokens = text.split()
        known = self.known
        classes = np.fromiter(map(known.get, tokens, repeat(-1)), np.int64, len(tokens))
        if (classes < 0).any():
            if len(known) > REMEMBERED:
                known.clear()
            known.update((t, token_class(t)) for t in set(tokens).difference(known))
            classes = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        at = np.flatnonzero(self.possible[classes])
        if not len(at):
            return []
        scores = self.field.scores(classes, file_class(text))
        chosen = {int(k) for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)
                  for k, y in zip(run, self.field.decode(scores[run])) if y != OUTSIDE}
        if not chosen:
            return []
        found = []
        for k, m in enumerate(re.finditer(r"\S+", text)):
            if k in chosen and (values := list(VALUE.finditer(m[0]))):
                v = max(values, key=lambda v: len(v[0]))
                start, end = m.start() + v.start(), m.start() + v.end()
                if not any(s < end and start < e for s, _, e in taken):
                    found.append((start, 3, end))
        return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, field: SecretField | None) -> DataFrame:
    """Find secrets in every whole text: one row per input row.

    n_assign, n_access, n_hex count the pattern matches; base_sha256 is the digest of their
    list ``kind:start:end,...`` in code points, end exclusive; spans lists all spans, those
    tagged by the field included.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a few kB
    taggers: list[Tagger] = []

    def rows(ids: list[int], batch: list[str]) -> dict[str, list]:
        if shared.value and not taggers:
            taggers.append(Tagger(shared.value))
        base = [pattern_spans(t) for t in batch]
        more = [taggers[0].spans(t, b) if taggers else [] for t, b in zip(batch, base)]
        return {"doc_id": ids,
                **{f"n_{KINDS[k]}": [sum(s[1] == k for s in b) for b in base] for k in range(3)},
                "base_sha256": [hashlib.sha256(written(b).encode()).hexdigest() for b in base],
                "spans": [written(sorted(b + m)) for b, m in zip(base, more)]}

    return map_texts(texts(docs), rows, "doc_id long, n_assign long, n_access long, n_hex long, "
                                        "base_sha256 string, spans string")


def training_texts(docs: DataFrame, rows: int = 600) -> list[str]:
    """At most ``rows`` whole texts with a likely match and as many others.

    Texts are searched once; what is likely is kept for the choice by a hash of the ids.
    """
    likely = F.col("text").rlike(
        r"AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|secret|token|api_?key)\W{1,4}\w{8}")
    marked = stored(docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("doc_id").alias("h"), likely.alias("likely")), "likely-secrets")
    chosen = [marked.where(F.col("likely") == y).orderBy("h").limit(rows).select("doc_id") for y in (True, False)]
    return sorted(r.text for r in docs.where("text IS NOT NULL").select("doc_id", "text").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id", "left_semi").collect())  # at most 2 x rows ids


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Scan all ``documents`` for secrets with a field trained on a sample of them."""
    docs = read_table(spark, base, "documents")
    return scan_secrets(docs, train_field(training_texts(docs)))
