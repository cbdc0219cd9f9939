"""Removal of long byte strings that occur earlier in the corpus, by suffix arrays.

Suffixes are only sorted where it can matter.  Every 100-byte string is filed under the first
smallest hash of the 32-byte strings in it, its anchor; equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a text falls into short runs with one anchor
each.  One pass over the texts counts anchors, and a fixed-size table tells the next pass
which runs can be left out because their anchor occurs once.  Of identical runs, which are
grouped by digest, the first stays and the others are repeats.  What is left are different
runs with the same anchor.  They are joined to one text in each task, and its suffixes are
sorted in two stages: only suffixes smaller than their successor are compared directly, the
rest follow from scans over the buckets of first bytes.  Neighbours in the suffix array with
a long enough common prefix are repeats of the earliest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import arrow_schema, map_texts, record_batch, stored, texts
from gridflux.sources.tables import read_table

ANCHOR = 32
#: Bytes of text whose hashes are computed together, and whose suffixes are sorted together.
TOGETHER, SORTED = 1 << 17, 1 << 19
#: Different runs under one anchor that a task may hold together.
CROWDED = 5000
SLOT_BITS, CHUNK_BITS = 26, 18
#: The bits that hold a position among bytes hashed together.
PLACE = np.uint64(TOGETHER - 1)
IDENTICAL, DIFFERING = 1, 2

_random = np.random.default_rng(3)
CODES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    made = np.full(n, base, np.uint64)
    made[:1] = 1
    return np.cumprod(made)


POWERS, INVERSES = (powers(b, TOGETHER + (1 << 16)) for b in (BASE, INVERSE))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Runs:
    """The runs of a piece of joined texts: strings ``first`` to ``first + n - 1`` of each run
    have the smallest hash, ``anchor``, at the same place, so no run repeats itself;
    ``digest``, of 64 bits, stands for all bytes the run covers."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, span: int):
        """``ends`` gives, for each byte, the end of its text."""
        size, width = len(data), span - ANCHOR + 1
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(CODES[data] * POWERS[:size], out=self.sums[1:])
        hashes = mixed((self.sums[ANCHOR:] - self.sums[:-ANCHOR]) * INVERSES[:size - ANCHOR + 1])
        # Hashes are compared by their high bits; the low ones hold the position, so that one
        # minimum gives the first smallest hash and its place.
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        seen = 1  # positions that least covers
        while seen < width:
            step = min(seen, width - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        where = (least & PLACE).astype(np.int32)
        starts = np.arange(len(least))
        inside = starts + span <= ends[:len(least)]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (where[1:] != where[:-1])
        self.first = np.flatnonzero(new)
        stops = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
        self.n = stops - self.first
        self.anchor = hashes[where[self.first]]
        self.digest = mixed(self.digests(self.first, self.n + span - 1))

    def digests(self, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes from ``first``."""
        return (self.sums[first + length] - self.sums[first]) * INVERSES[first]


def pieces(ids: list[int], batch: list[str], span: int) -> Iterator[tuple]:
    """Texts joined to pieces of about TOGETHER bytes: (bytes, text of each byte, position of
    each text, ends, ids).  A longer text is cut into pieces that overlap by span - 1."""
    held, size = [], 0

    def joined() -> tuple:
        lengths = [len(b) for _, _, b in held]
        stops = np.cumsum(lengths)
        return (np.frombuffer(b"".join(b for _, _, b in held), np.uint8),
                np.repeat(np.arange(len(held)), lengths), np.array([p for _, p, _ in held]),
                np.repeat(stops, lengths), np.array([d for d, _, _ in held], np.int64),
                stops - lengths)

    for doc_id, text in zip(ids, batch):
        data = text.encode()
        for k in range(0, len(data) - span + 1, TOGETHER - span + 1):
            part = data[k:k + TOGETHER]
            if len(part) >= span:
                if size + len(part) > TOGETHER and held:
                    yield joined()
                    held, size = [], 0
                held.append((doc_id, k, part))
                size += len(part)
    if held:
        yield joined()


def anchor_needs(docs: DataFrame, span: int) -> np.ndarray:
    """The table of what each anchor needs, by the low bits of its hash; the top bits of a
    smallest hash are mostly zeros.

    Its size is fixed.  Anchors that share a slot share their needs, which costs some
    shuffled rows and never a repeat.
    """

    def count(ids: list[int], batch: list[str]) -> dict[str, list]:
        anchors, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for data, _, _, ends, _, _ in pieces(ids, batch, span):
            r = Runs(data, ends, span)
            anchors.append(r.anchor.view(np.int64))
            digests.append(r.digest.view(np.int64))
        return {"anchor": np.concatenate(anchors), "digest": np.concatenate(digests)}

    anchors = map_texts(docs, count, "anchor long, digest long").groupBy("anchor").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high"), F.count(F.lit(1)).alias("runs"))
    slot = F.col("anchor").bitwiseAND((1 << SLOT_BITS) - 1)
    needs = F.when(F.col("low") == F.col("high"), IDENTICAL).otherwise(DIFFERING)
    repeated = anchors.where("runs > 1").select(
        F.shiftright(slot, CHUNK_BITS).cast("int").alias("chunk"),
        slot.bitwiseAND((1 << CHUNK_BITS) - 1).cast("int").alias("slot"), needs.alias("needs"))

    def fill(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << CHUNK_BITS, np.uint8)
        for batch in rows:
            np.bitwise_or.at(table, batch["slot"].to_numpy(), batch["needs"].to_numpy().astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([key[0].as_py()], pa.int32()),
                                          "part": [table.tobytes()]})

    table = np.zeros(1 << SLOT_BITS, np.uint8)
    for chunk, part in repeated.groupBy("chunk").applyInArrow(fill, "chunk int, part binary").collect():
        table[chunk << CHUNK_BITS:(chunk + 1) << CHUNK_BITS] = np.frombuffer(part, np.uint8)
    return table


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    changes = np.append(np.flatnonzero(data[1:] != data[:-1]) + 1, size)
    end_of_run = changes[np.searchsorted(changes, np.arange(size), side="right")]
    smaller = (data < padded[end_of_run]) & (end_of_run < size)  # than the next suffix
    direct = np.flatnonzero(smaller)
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    direct = direct[np.argsort(data[direct], kind="stable")]
    rank = np.zeros(size + 1, np.int64)
    rank[size] = -1
    order, filled = np.empty(size, np.int64), 0
    rest = np.flatnonzero(~smaller)
    rest = rest[np.argsort(data[rest], kind="stable")]
    values = np.arange(257)
    rest_at, direct_at = np.searchsorted(data[rest], values), np.searchsorted(data[direct], values)
    for c in np.unique(data):
        bucket = rest[rest_at[c]:rest_at[int(c) + 1]]
        length = end_of_run[bucket] - bucket  # of the run of c: longer runs come later
        bucket = bucket[np.argsort(length, kind="stable")]
        for some in np.split(bucket, np.flatnonzero(np.diff(np.sort(length))) + 1):
            some = some[np.argsort(rank[some + 1], kind="stable")]
            order[filled:filled + len(some)] = some
            rank[some] = np.arange(filled, filled + len(some))
            filled += len(some)
        some = direct[direct_at[c]:direct_at[int(c) + 1]]
        order[filled:filled + len(some)] = some
        rank[some] = np.arange(filled, filled + len(some))
        filled += len(some)
    return order


def repeats_in(ids: np.ndarray, firsts: np.ndarray, runs: list[bytes], span: int) -> np.ndarray:
    """(doc_id, first, n) of strings in ``runs`` that an earlier text or position also has."""
    lengths = np.array([len(r) + 1 for r in runs])
    data = np.frombuffer(b"\0".join(runs) + b"\0", np.uint8)
    begins = np.cumsum(lengths) - lengths
    run = np.repeat(np.arange(len(runs)), lengths)
    offset = np.arange(len(data)) - begins[run]
    order = suffix_array(data, span)
    order = order[offset[order] + span < lengths[run[order]]]
    strings = np.lib.stride_tricks.sliding_window_view(data, span)
    common = np.zeros(len(order), np.int64)  # prefix shared with the suffix before
    for k in range(1, len(order), 100_000):
        same = strings[order[k:k + 100_000]] == strings[order[k - 1:k - 1 + len(order[k:k + 100_000])]]
        common[k:k + 100_000] = np.where(same.all(axis=1), span, same.argmin(axis=1))
    group = np.cumsum(common < span)
    doc, start = ids[run[order]], firsts[run[order]] + offset[order]
    by = np.lexsort((start, doc, group))
    group, doc, start = group[by], doc[by], start[by]
    lead = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(by)), 0)) \
        if len(by) else by
    late = (doc != doc[lead]) | (start != start[lead])
    return joined_runs(doc[late], start[late])


def joined_runs(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Single strings as rows (doc_id, first, n) of consecutive ones."""
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
    last = np.append(new[1:], len(doc))[:len(new)] - 1
    return np.stack([doc[new], start[new], start[last] - start[new] + 1], axis=1)


def repeated_strings(docs: DataFrame, span: int) -> DataFrame:
    """(doc_id, first, n): strings of ``span`` bytes from ``first`` on that occur earlier."""
    # 64 MB, but nearly all zeros; broadcast files take disk on every machine.
    shared = docs.sparkSession.sparkContext.broadcast(
        pa.compress(anchor_needs(docs, span).tobytes(), "zstd", asbytes=True))
    table: list[np.ndarray] = []  # unpacked once in each task
    shipped: set[int] = set()  # runs whose bytes this task has given

    def select(ids: list[int], batch: list[str]) -> dict[str, list]:
        if not table:
            table.append(np.frombuffer(pa.decompress(shared.value, 1 << SLOT_BITS, "zstd"), np.uint8))
        made: dict[str, list] = {k: [] for k in ("anchor", "digest", "doc_id", "first", "n", "run")}
        for data, text, position, ends, owners, begins in pieces(ids, batch, span):
            r = Runs(data, ends, span)
            needs = table[0][(r.anchor & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)]
            used = np.flatnonzero(needs)
            at, n, whole = r.first[used], r.n[used], data.tobytes()
            columns = (r.anchor[used].view(np.int64), r.digest[used].view(np.int64), owners[text[at]],
                       at - begins[text[at]] + position[text[at]], n)
            runs = [None] * len(used)
            keys = columns[0] ^ columns[1]
            for k in np.flatnonzero(needs[used] >= DIFFERING).tolist():
                if (key := int(keys[k])) not in shipped:
                    shipped.add(key)
                    runs[k] = whole[at[k]:at[k] + n[k] + span - 1]
            if len(shipped) > 1_000_000:
                shipped.clear()
            for name, column in zip(made, (*columns, runs)):
                made[name].append(column)
        return {k: [x for part in v for x in part] if k == "run" else
                np.concatenate(v) if v else [] for k, v in made.items()}

    found = stored(map_texts(docs, select, "anchor long, digest long, doc_id long, first long, n int, "
                                           "run binary"), "runs")
    place = F.struct("doc_id", "first")
    earliest = stored(found.groupBy("anchor", "digest").agg(
        F.min(place).alias("lead"), F.count(F.lit(1)).alias("runs"),
        F.any_value("run", True).alias("run")), "earliest-runs")
    repeats = found.drop("run").join(
        earliest.where("runs > 1").select("anchor", "digest", "lead"), ["anchor", "digest"]).where(
        place != F.col("lead")).select("doc_id", "first", "n")
    different = earliest.where("run IS NOT NULL").select("anchor", "lead.*", "run")
    crowded = stored(different.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"))
                     .where(F.col("runs") > CROWDED).select("anchor"), "crowded-anchors")
    return (repeats.union(sorted_repeats(different.join(crowded, "anchor", "left_anti"), span))
            .union(spread_repeats(different.join(crowded, "anchor", "left_semi"), span)))


def spread_repeats(runs: DataFrame, span: int) -> DataFrame:
    """Repeats among runs whose anchor has too many for one task: each string goes by itself,
    and equal strings meet in an aggregation that starts before the shuffle."""
    each = runs.select("doc_id", "first", "run", F.explode(F.sequence(
        F.lit(0), F.length("run") - span)).alias("k")).select(
        "doc_id", (F.col("first") + F.col("k")).alias("first"),
        F.unhex(F.md5(F.substring("run", F.col("k") + 1, F.lit(span)))).alias("string"))
    lead = each.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("lead"),
                                      F.count(F.lit(1)).alias("times")).where("times > 1")
    return each.join(stored(lead, "crowded-strings"), "string").where(
        F.struct("doc_id", "first") != F.col("lead")).select("doc_id", "first", F.lit(1).alias("n"))


def sorted_repeats(runs: DataFrame, span: int) -> DataFrame:
    """Repeats among runs (anchor, doc_id, first, run), from suffix arrays of whole anchors."""
    arrow = arrow_schema("doc_id long, first long, n long")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            made = repeats_in(table["doc_id"].to_numpy(), table["first"].to_numpy(),
                              table["run"].to_pylist(), span)
            return record_batch(dict(zip(arrow.names, made.T)), arrow)

        for batch in batches:
            for k in range(0, len(batch), 2000):
                held.append(batch.slice(k, 2000))
                if sum(b["run"].nbytes for b in held) > SORTED:
                    table = pa.Table.from_batches(held)
                    anchors = table["anchor"].to_numpy()
                    whole = int(np.searchsorted(anchors, anchors[-1]))  # the last may go on
                    if whole:
                        yield flush(table.slice(0, whole))
                        held = table.slice(whole).to_batches()
        if held:
            yield flush(pa.Table.from_batches(held))

    return runs.repartition("anchor").sortWithinPartitions("anchor").select(
        "anchor", "doc_id", "first", "run").mapInArrow(sort, "doc_id long, first long, n long")


def remove_repeats(docs: DataFrame, span: int = 100, with_text: bool = False) -> DataFrame:
    """Remove every byte that a ``span``-byte string covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or in the same one before it; strings
    are compared on the input, as UTF-8 bytes, and never cross documents.  Returns a row per
    document: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 of the bytes
    that stay, and with ``with_text`` those bytes.  A null text is empty.  Rows that repeat
    a doc_id count as one document at the same place.
    """
    docs = texts(docs)
    spans = (repeated_strings(docs, span).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans")))
    # Texts are shuffled once, to meet their spans, and packed for that.
    packed = map_texts(docs, lambda ids, batch: {
        "doc_id": ids, "size": [len(t.encode()) for t in batch],
        "text": [pa.compress(t.encode(), "zstd", asbytes=True) for t in batch]},
        "doc_id long, size long, text binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def cut(ids: list[int], sizes: list[int], batch: list[bytes],
            found: list[list[dict] | None]) -> dict[str, list]:
        rows = []
        for doc_id, size, text, repeated in zip(ids, sizes, batch, found):
            data, kept, end, n = pa.decompress(text, size, "zstd", asbytes=True), [], 0, 0
            for s in repeated or []:
                if s["first"] > end or not n:
                    kept.append(data[end:s["first"]])
                    n += 1
                end = max(end, s["first"] + s["n"] + span - 1)
            left = b"".join([*kept, data[end:]])
            rows.append((doc_id, len(data), len(data) - len(left), n,
                         hashlib.sha256(left).hexdigest(), left))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
        return {name: [r[k] for r in rows] for k, name in enumerate(names)}

    return map_texts(packed.join(spans, "doc_id", "left").select("doc_id", "size", "text", "spans"), cut,
                     schema + (", kept binary" if with_text else ""))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Remove from all ``documents`` what repeats an earlier string of 100 bytes."""
    return remove_repeats(read_table(spark, base, "documents"))
