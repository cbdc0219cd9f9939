"""Near-duplicate texts by SimHash fingerprints and generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most r bits must, for any split of the bits into
m parts with thresholds that sum to r - m + 1, differ within the threshold in some part.
Correlated bits are grouped into one part, which leaves the parts nearly independent, and
a dynamic programme gives each part its own threshold by the candidates it is expected to
cost.  Fingerprints then meet on part values and are verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import map_texts, stored, texts
from gridflux.llm.components import connected_components
from gridflux.sources.tables import read_table

BITS = 64
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Fingerprints of one part value that are compared in pairs; a value with more of them is
#: searched by shared one-bit neighbours, whose number is proportional to the fingerprints.
CROWDED = 32


def simhash(text: str, width: int = 3) -> int:
    """The text's fingerprint: bit b is set if it is set in over half the shingle hashes.

    Words are runs without ASCII white space, A-Z in lower case; a text of fewer than
    ``width`` words is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) < width:
        words = [b" ".join(words)]
        width = 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(b" ".join(s), 42) for s in
                       zip(*(words[k:] for k in range(width)))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fp) for every row; fp is the fingerprint as a signed long."""

    def rows(ids: list[int], batch: list[str]) -> dict[str, list]:
        made = np.array([simhash(t, width) for t in batch], np.uint64)
        return {"doc_id": ids, "fp": made.view(np.int64)}

    return map_texts(texts(docs), rows, "doc_id long, fp long")


def bit_statistics(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each pair of bits is set together."""

    def together(batch: list[int]) -> dict[str, list]:
        bits = np.unpackbits(np.array(batch, np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little").astype(np.float32)
        row, column = np.divmod(np.arange(BITS * BITS), BITS)
        return {"i": row, "j": column, "n": (bits.T @ bits).ravel().astype(np.int64)}

    counts = np.zeros((BITS, BITS))
    pairs = map_texts(fps.select("fp"), together, "i int, j int, n long")
    for i, j, n in pairs.groupBy("i", "j").agg(F.sum("n")).collect():  # 4,096 rows at most
        counts[i, j] = n
    return fps.count(), counts


def group_bits(n: int, counts: np.ndarray, m: int) -> list[list[int]]:
    """Split the bits into ``m`` parts of nearly equal size, correlated bits together."""
    p = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(counts / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, parts = set(range(BITS)), []
    for k in range(m):
        size = (BITS - sum(map(len, parts))) // (m - k)
        part = [max(free, key=lambda b: related[b, list(free)].sum())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: related[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def neighbours(bits: int, radius: int) -> int:
    """Values within ``radius`` of a value of so many bits; none for radius -1."""
    return sum(len(list(combinations(range(bits), r))) for r in range(radius + 1))


def allocate(n: int, counts: np.ndarray, parts: list[list[int]],
             distance: int) -> tuple[float, list[int]]:
    """Thresholds of least expected cost that sum to distance - m + 1, by dynamic programming.

    A part's cost is its probes plus the candidate pairs expected from how often two
    fingerprints agree in its bits; threshold -1 leaves a part out.
    """
    p = np.diag(counts) / max(n, 1)
    agree = p ** 2 + (1 - p) ** 2
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        chance = np.zeros(distance + 1)  # that two fingerprints differ in exactly r bits
        chance[0] = 1
        for b in part:
            chance[1:] = chance[1:] * agree[b] + chance[:-1] * (1 - agree[b])
            chance[0] *= agree[b]
        options: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                more = n * neighbours(len(part), t) + n * n / 2 * chance[:t + 1].sum()
                new = (cost + more, [*chosen, t])
                if total + t not in options or new < options[total + t]:
                    options[total + t] = new
        best = options
    return best[distance - len(parts) + 1]


def plan_search(fps: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part that is probed, for the cheapest number of parts."""
    n, counts = bit_statistics(fps)
    plans = []
    for m in range(2, distance + 3):
        parts = group_bits(n, counts, m)
        cost, thresholds = allocate(n, counts, parts, distance)
        plans.append((cost, list(zip(parts, thresholds))))
    return [x for x in min(plans)[1] if x[1] >= 0]


def signed(mask: int) -> int:
    """An unsigned 64-bit value as Spark's long."""
    return mask - (mask >> 63 << 64)


def flips(bits: list[int] | range, radius: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of every change of at most ``radius`` of the bits."""
    return [(signed(sum(1 << b for b in c)), r) for r in range(radius + 1)
            for c in combinations(bits, r)]


def similar_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints at most ``distance`` bits apart.

    ``fps`` holds distinct fingerprints (fp) with an id each.  Fingerprints that meet on a
    part value few others have are verified pair by pair.  Those that meet on a crowded one
    are linked to the smallest id around each value that lies between them, so the work
    stays in proportion to their number and no connection is lost.
    """
    own, asked = [], []
    for k, (bits, threshold) in enumerate(plan_search(fps, distance)):
        value = F.col("fp").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        own.append(F.struct(F.lit(k).alias("part"), value.alias("value"),
                            F.lit(threshold).alias("threshold")))
        asked += [F.struct(F.lit(k).alias("part"), value.bitwiseXOR(F.lit(f)).alias("value"),
                           F.lit(r == 0).alias("own")) for f, r in flips(bits, threshold)]
    sizes = stored(fps.select(F.inline(F.array(*own))).groupBy("part", "value", "threshold")
                   .agg(F.count(F.lit(1)).alias("size")).where("size > 1 or threshold > 0")
                   .drop("threshold"), "part-values")
    met = stored(fps.select("id", "fp", F.inline(F.array(*asked))).join(sizes, ["part", "value"]),
                 "part-members")
    few = met.where(F.col("size") <= CROWDED)
    pairs = (few.select("part", "value", F.col("id").alias("a"), F.col("fp").alias("x"))
             .join(few.where("own").select("part", "value", F.col("id").alias("b"),
                                           F.col("fp").alias("y")), ["part", "value"])
             .where((F.col("a") != F.col("b"))
                    & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance)))
    # Two fingerprints r bits apart have a value between them that is within r/2 of one,
    # rounded up, and of the other, rounded down.
    between = [F.struct(F.col("fp").bitwiseXOR(F.lit(f)).alias("middle"),
                        F.lit(r <= distance // 2).alias("inner"))
               for f, r in flips(range(BITS), (distance + 1) // 2)]
    many = stored(met.where(F.col("size") > CROWDED).select("id", "fp").distinct()
                  .select("id", F.inline(F.array(*between))), "between")
    hubs = stored(many.where("inner").groupBy("middle").agg(F.min("id").alias("hub")), "hubs")
    crowd = many.join(hubs, "middle").where("id != hub")
    return pairs.select("a", "b").union(crowd.select("id", "hub")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints of ``width``-word shingles link at ``distance`` differing bits or fewer;
    component_id is the smallest doc_id that links reach, the document itself included.
    Null texts and texts without words share fingerprint zero and link like any other.
    Rows that repeat a doc_id each get a row.  An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(fps, distance))
    named = stored(fps.join(roots, fps.id == roots.node, "left").select(
        "fp", F.coalesce("root", "id").alias("component_id")), "fingerprint-groups")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group all ``documents`` whose 3-word SimHash fingerprints differ in at most 2 bits."""
    return near_duplicates(read_table(spark, base, "documents"))
