"""From raw documents to packed training sequences, one corpus operator after another.

Each stage takes (spark, docs, base), where ``base`` is the folder of the landed tables, and
returns the documents that stay, with all their columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflux.llm import decontaminate, packing, simhash, toxicity
from gridflux.llm.common import stored, tokenizer_file, without
from gridflux.llm.exact_dedup import dedupe_batch, new_index
from gridflux.llm.language import held_out
from gridflux.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a network trained on four folds of five of ``labels`` rejects."""
    labels = read_table(spark, base, "labels").where(~held_out(5, 0))
    return toxicity.drop_toxic(docs, toxicity.train_network(toxicity.labelled_sample(docs, labels)))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return without(docs, dedupe_batch(docs, new_index(spark)).where("NOT kept"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group with nearly the same SimHash fingerprint."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    return without(docs, decontaminate.contaminated(docs, read_table(spark, base, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into 4,096-token sequences."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
