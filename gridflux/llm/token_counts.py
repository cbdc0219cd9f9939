"""Token counts of whole texts under a sentencepiece model.

No piece of the model spans the start of a word, so a text's count is the sum over its
pre-tokens (a run of spaces with the word behind it).  Each task counts the pieces of a
distinct pre-token once, keeps the count in a bounded dictionary, and joins a document's
pre-token frequencies to it.  No document's ids ever exist, and nothing is shuffled: a
dictionary of all pre-tokens would have to meet every (document, pre-token) pair in a join
that moves more than the texts themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from gridflux.llm.common import map_texts, texts, tokenizer_file
from gridflux.sources.tables import read_table

#: Distinct pre-tokens a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000
WORD_START = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")


@lru_cache(maxsize=1)
def _model(path: str):
    """The model and the piece counts known so far, kept for a worker's later tasks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spans = [p for p in map(model.id_to_piece, range(model.get_piece_size()))
             if WORD_START in p.lstrip(WORD_START)]
    if spans:
        raise ValueError(f"pieces of this model span word starts: {spans[:5]}")
    return model, {}


def pre_token_frequencies(text: str) -> Counter:
    """How often each pre-token occurs; one leading space is left out of each.

    >>> pre_token_frequencies("a b  a")
    Counter({'a': 1, 'b': 1, ' a': 1})
    """
    if not text:
        return Counter()
    text = text.replace(WORD_START, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return Counter(text.split(" "))
    return Counter(p[1:] for p in PRE_TOKEN.findall(" " + text))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    n_tokens is what the model's encoder gives for the whole text, without begin or end
    tokens; a null or empty text has 0.  ``over_limit`` is n_tokens > ``limit``.
    """

    def rows(ids: list[int], batch: list[str]) -> dict[str, list]:
        model, known = _model(model_file)
        n_tokens = []
        for text in batch:
            seen = pre_token_frequencies(text)
            if new := [p for p in seen if p not in known]:
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = list(seen)
                # An empty pre-token is a lone space, which encodes as the word-start piece.
                known.update(zip(new, (len(x) if p else 1 for p, x in
                                       zip(new, model.encode(new, num_threads=1)))))
            n_tokens.append(sum(n * known[p] for p, n in seen.items()))
        return {"doc_id": ids, "n_bytes": [len(t.encode()) for t in batch],
                "n_tokens": n_tokens, "over_limit": [n > limit for n in n_tokens]}

    return map_texts(texts(docs), rows,
                     "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count the tokens of all ``documents`` and flag those that exceed a 4,096-token context."""
    return count_tokens(read_table(spark, base, "documents"),
                        tokenizer_file("piece_bpe_32k.model"))
