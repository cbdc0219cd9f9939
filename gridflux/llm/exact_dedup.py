"""Exact de-duplication of texts against a persistent digest index.

The index is a Parquet table of one row per distinct text, bucketed and sorted by the
text's digest.  A new batch is reduced to one row per digest, anti-joined with the index
by a sort-merge join that leaves the index unshuffled, and the digests that are left are
appended.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.common import stored, texts
from gridflux.sources.tables import read_table

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def create_index(spark: SparkSession, table: str, path: str | None = None,
                 buckets: int = 64) -> str:
    """Create the digest index ``table``, or attach the one that ``path`` already holds.

    Without ``path`` the table lies in the SQL warehouse.  ``buckets`` is fixed for the
    life of the index; choose it so that a bucket of digests fits one task.
    """
    where = f"LOCATION '{path}'" if path else ""
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT)
                  USING parquet CLUSTERED BY (digest) SORTED BY (digest)
                  INTO {buckets} BUCKETS {where}""")
    return table


def new_index(spark: SparkSession) -> str:
    """An empty index of its own in the warehouse."""
    return create_index(spark, f"text_digests_{uuid.uuid4().hex}")


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars): SHA-256 of the text without white space, and the code
    points of the original text; a null text counts as empty."""
    t = texts(docs)
    return t.select("doc_id",
                    F.unhex(F.sha2(F.translate("text", WHITE_SPACE, ""), 256)).alias("digest"),
                    F.char_length("text").alias("n_chars"))


def dedupe_batch(docs: DataFrame, index: str) -> DataFrame:
    """De-duplicate ``docs`` among themselves and against ``index``, and extend the index.

    Returns one row per input row: doc_id, keep_id (the document that stands for the
    text), group_size (rows of this batch with the text), kept, text_sha256.  For a text
    the index knows, the indexed document stays and every new row is dropped; else the
    row with the longest original text stays, then the smallest doc_id.  Running a batch
    again changes nothing.  Rows that repeat a doc_id are rows of one document and share
    its fate.  An empty batch gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(text_digests(docs), "digests")
    groups = stored(rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).doc_id.alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")), "digest-groups")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'")
                  .first().data_type)
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    fresh.select("digest", "keep_id").repartition(buckets, "digest").write.insertInto(index)
    # Written before the last join, so that both its sides are plain shuffles and Spark can
    # split the partition of a text that a large share of the rows has.
    known = stored(groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest"),
                   "digest-keepers")
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Find the exact copies among all ``documents``, starting from an empty index."""
    return dedupe_batch(read_table(spark, base, "documents"), new_index(spark))
