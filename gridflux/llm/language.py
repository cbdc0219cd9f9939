"""Language identification with one bit-sliced Bloom filter for all languages.

A slot of the filter holds one bit per language.  Looking an n-gram up ANDs its slots and
gives every language that has the n-gram at once.  A text's n-grams are looked up, counted
per language, corrected for the filter's false positives, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflux.llm.common import map_texts, stored, texts
from gridflux.sources.tables import read_table

#: Everything in ASCII that is not a letter separates words.
SEPARATED = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
UNKNOWN = "und"
#: Bytes of a text that are looked up at a time.
CHUNK = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """All 4-byte n-grams of the lower-cased text that hold a letter, as integers."""
    a = np.frombuffer(b"  " + text.lower().encode().translate(SEPARATED) + b"   ", np.uint8)
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(a, 4)).view("<u4").ravel()
    return grams[a[1:len(grams) + 1] != 32]


@dataclass
class LanguageFilter:
    """Blocks of up to 64 languages, each with its slots and false-positive rates."""

    languages: list[str]
    blocks: list[tuple[np.ndarray, np.ndarray]]
    shift: int

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams.astype(np.uint64) * h) >> np.uint64(self.shift) for h in HASHES]

    def predict(self, text: str) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it explains."""
        if not any(c.isalpha() for c in text):
            return UNKNOWN, 0.0
        counts, n = np.zeros(len(self.languages)), 0
        grams = ngrams(text)
        for k in range(0, len(grams), CHUNK):
            first, second = self.slots(grams[k:k + CHUNK])
            n += len(first)
            for b, (filled, _) in enumerate(self.blocks):
                have = filled[first] & filled[second]
                for x in range(64 * b, min(64 * b + 64, len(self.languages))):
                    counts[x] += np.count_nonzero(have & have.dtype.type(1 << x % 64))
        wrong = np.concatenate([rates for _, rates in self.blocks])
        counts = np.maximum(0, (counts - n * wrong) / (1 - wrong)) / max(n, 1)
        best = int(np.argmax(counts))
        return self.languages[best], float(min(1, counts[best]))


def build_filter(samples: list[tuple[str, str]], least: float = 2e-5,
                 size_bits: int = 20) -> LanguageFilter | None:
    """Fill the filter from (language, text) samples.

    An n-gram belongs to a language if at least two of its texts have it and it makes up at
    least ``least`` of the language's n-grams, which keeps foreign and garbled passages out.
    Languages come in order of their sample size, so one with more samples wins a tie.
    """
    per: dict[str, list[np.ndarray]] = {}
    for lang, text in samples:
        per.setdefault(lang, []).append(ngrams(text))
    languages = sorted(per, key=lambda x: (-len(per[x]), x))
    if not languages:
        return None
    made = LanguageFilter(languages, [], 64 - size_bits)
    for b in range(0, len(languages), 64):
        some = languages[b:b + 64]
        kind = np.min_scalar_type((1 << len(some)) - 1)
        filled = np.zeros(1 << size_bits, kind)
        for x, lang in enumerate(some):
            grams, times = np.unique(np.concatenate(per[lang]), return_counts=True)
            known, in_texts = np.unique(np.concatenate([np.unique(g) for g in per[lang]]),
                                        return_counts=True)
            own = known[(times >= least * times.sum()) & (in_texts >= min(2, len(per[lang])))]
            for slot in made.slots(own):
                filled[slot] |= kind.type(1 << x)
        share = np.array([np.mean(filled & kind.type(1 << x) != 0) for x in range(len(some))])
        made.blocks.append((filled, np.minimum(share ** len(HASHES), 0.999)))
    return made


def training_sample(docs: DataFrame, rows: int = 1500) -> list[tuple[str, str]]:
    """At most ``rows`` whole labelled texts of each language, chosen by a hash of their ids.

    The choice is written first, so its size is known and small ones are broadcast.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(known.select("doc_id", "lang").withColumn("_n", F.row_number().over(first))
                    .where(F.col("_n") <= rows), "language-sample")
    return sorted((r.lang, r.text) for r in known.select("doc_id", "lang", "text").join(
        chosen, ["doc_id", "lang"], "left_semi").collect())


def identify_languages(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    A null text, one without a letter, and every text under no model give ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most a few MB a block

    def rows(ids: list[int], batch: list[str]) -> dict[str, list]:
        made = [shared.value.predict(t) if shared.value else (UNKNOWN, 0.0) for t in batch]
        return {"doc_id": ids, "lang_pred": [m[0] for m in made], "score": [m[1] for m in made]}

    return map_texts(texts(docs), rows, "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int) -> F.Column:
    """Whether the document's id falls into the fold that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of all ``documents`` with a filter learned from three folds of four."""
    docs = read_table(spark, base, "documents")
    model = build_filter(training_sample(docs.where(~held_out(4, 2))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
