"""Packing of tokenised examples into training sequences, as vector bin packing.

A sequence has three limits at once: tokens, segments, and tokens that bear loss.  The next
example for a sequence is the waiting one whose demand has the largest dot product with
what the sequence has left, so an example that is heavy where there is room goes first.
When nothing fits whole, the best example is cut.  Packing needs no view of the whole
corpus: each task packs its own rows from a bounded pool, and nothing is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import arrow_schema, record_batch, tokenizer_file
from gridflux.sources.tables import read_table

#: Distinct words a Python worker learns before it forgets those it has not met since the last time.
REMEMBERED = 200_000
#: What the tokenizer's own split pattern separates inside a word without white space.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Texts with these are encoded whole: separators that only one side takes for white space,
#: a letter whose lower case depends on its neighbours, and special-token brackets.
ENCODED_WHOLE = ["\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ", "<|"]
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, loss_tokens long")


@dataclass(frozen=True)
class Limits:
    """Capacity of one sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Words(dict):
    """The ids of each word met so far, in two halves of which the older one is forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids


class WordEncoder:
    """Ids of whole texts, each distinct white-space-separated word being encoded once."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.parts = regex.compile(WORD_PARTS)
        self.known = Words(self.word)
        # The byte-level alphabet: printable bytes stand for themselves, others follow from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.alphabet = {b: chr(256 + i) for i, b in enumerate(others)}

    def word(self, word: str) -> bytes:
        tokenize = self.model.tokenize
        if word.isascii() and word.isalpha():  # one part, and its bytes stand for themselves
            return array("I", [token.id for token in tokenize(word)]).tobytes()
        return array("I", [token.id for part in self.parts.findall(word) for token in tokenize(
            part.encode().decode("latin-1").translate(self.alphabet))]).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids, without added special tokens."""
        if any(mark in text for mark in ENCODED_WHOLE):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = unicodedata.normalize("NFC", text).lower().split()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Packer:
    """Fills one sequence at a time from a bounded pool of waiting examples.

    An example is (doc_id, ids, first id of this rest, first id that bears loss).
    """

    def __init__(self, limits: Limits, first_sequence: int, pool: int = 256):
        self.limits, self.pool, self.next_sequence = limits, pool, first_sequence
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[tuple[int, bytes, int, int]] = []
        self.demand = np.zeros((0, 3))
        self.placed: list[tuple[tuple[int, bytes, int, int], int]] = []
        self.left = self.capacity.copy()
        self.done: list[tuple] = []

    @staticmethod
    def loss(item: tuple[int, bytes, int, int], length: int) -> int:
        _, _, start, loss_from = item
        return max(0, start + length - max(start, loss_from))

    def add(self, items: list[tuple[int, bytes, int, int]]) -> None:
        if items:
            new = [(n := len(i[1]) // 4 - i[2], 1, self.loss(i, n)) for i in items]
            self.waiting += items
            self.demand = np.vstack([self.demand, np.array(new, float)])
        while len(self.waiting) > self.pool:
            self.step()

    def step(self) -> None:
        """Place the best waiting example, whole or cut, or close the sequence."""
        worth = (self.demand / self.capacity) @ (self.left / self.capacity)
        fits = (self.demand <= self.left).all(axis=1)
        k = int(np.argmax(np.where(fits, worth + 10, worth)))
        item, n = self.waiting[k], int(self.demand[k, 0])
        doc_id, ids, start, loss_from = item
        if not fits[k]:  # cut where the tokens or the loss-bearing tokens run out
            n = min(n, int(self.left[0]), max(0, loss_from - start) + int(self.left[2]))
        if self.left[1] < 1 or n < 1:
            self.close()
            return
        self.placed.append((item, n))
        self.left -= (n, 1, self.loss(item, n))
        if start + n == len(ids) // 4:
            self.waiting[k] = self.waiting[-1]
            self.demand[k] = self.demand[-1]
            self.waiting.pop()
            self.demand = self.demand[:-1]
        else:
            self.waiting[k] = rest = (doc_id, ids, start + n, loss_from)
            m = len(ids) // 4 - start - n
            self.demand[k] = (m, 1, self.loss(rest, m))
        if self.left[0] < 1:
            self.close()

    def close(self) -> None:
        """End the sequence; one that is not full is cut into power-of-two lengths."""
        total = sum(n for _, n in self.placed)
        while self.placed:
            size = self.limits.tokens if total == self.limits.tokens else 1 << (total.bit_length() - 1)
            offset, rest = 0, []
            for (doc_id, ids, start, loss_from), n in self.placed:
                m = min(n, size - offset)
                if m:
                    self.done.append((doc_id, start, m, ids, self.next_sequence, offset,
                                      self.loss((doc_id, ids, start, loss_from), m)))
                    offset += m
                if n > m:
                    rest.append(((doc_id, ids, start + m, loss_from), n - m))
            self.placed, total = rest, total - size
            self.next_sequence += 1
        self.left = self.capacity.copy()

    def finish(self) -> None:
        while self.waiting:
            self.step()
        self.close()


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(),
               prompt: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack every text of ``docs`` into sequences and return one row per placed piece.

    A text's ids are followed by ``end_id``; a null text is only that id.  ``prompt`` may
    name a text column that precedes the text and bears no loss; without it, all ids bear
    loss.  A piece: doc_id, start (ids of its document before it), length, ids_crc32,
    doc_tokens, sequence_id, offset in the sequence, loss_tokens, and with ``with_ids`` the
    ids themselves.  Each id lies in exactly one piece.  A sequence is full, or its length
    is a power of two, so none needs padding.  Rows that repeat a doc_id are packed one by
    one.  An empty table gives no pieces.
    """
    schema = SCHEMA + (", ids array<long>" if with_ids else "")
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()

        def made() -> pa.RecordBatch:
            rows = [
                (doc, start, n, zlib.crc32(memoryview(ids)[4 * start:4 * (start + n)]),
                 len(ids) // 4, sequence, offset, loss)
                + ((np.frombuffer(ids, "<u4")[start:start + n].tolist(),) if with_ids else ())
                for doc, start, n, ids, sequence, offset, loss in packer.done]
            packer.done.clear()
            return record_batch({c: [r[k] for r in rows] for k, c in enumerate(arrow.names)}, arrow)

        for batch in batches:
            for doc_id, text, before in zip(*(c.to_pylist() for c in batch.columns)):
                first = encoder.encode(before) if before else b""
                packer.add([(doc_id, first + encoder.encode(text) + end, 0, len(first) // 4)])
            yield made()
        packer.finish()
        yield made()

    before = F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       before.alias("before")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all ``documents`` into 4,096-token training sequences."""
    return pack_texts(read_table(spark, base, "documents"),
                      tokenizer_file("word_bpe_49k.json"), end_id=2)
