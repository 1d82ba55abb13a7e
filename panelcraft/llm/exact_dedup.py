"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row for each distinct digest, compared with the index by a sort-merge
anti-join, for which the index needs no shuffle, and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.session import materialize, work_dir
from panelcraft.sources.tables import table_path

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space, in lower-case hex. A missing text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """The table over the index kept at ``path``, made if there is none yet. An
    index keeps the number of buckets it was made with, so pass the same again."""
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds a batch of documents to the index at ``path`` and says which to keep.

    Texts are equal when they are identical without white space. Of equal texts
    in the batch the row with the most code points stays, then the one with the
    smallest ``doc_id``, unless the index already holds the text: then the
    document named there stays and the whole batch's copies go. Adding a batch
    again gives the same answer. Rows without an id come last in a tie.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``,
    ``group_size`` (rows of the batch with this text), ``kept``, ``text_sha256``.
    """
    spark = docs.sparkSession
    index = open_index(spark, path, buckets)
    prints = materialize(docs.select(
        F.col("doc_id").cast("long"), F.unhex(text_digest(F.col("text"))).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("size")))
    groups = materialize(prints.groupBy("digest").agg(
        F.min_by("doc_id", F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id")).alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")))

    known = spark.table(index)
    keepers = (groups.join(known.withColumnRenamed("keep_id", "known_id").hint("merge"), "digest", "left")
               .select("digest", F.coalesce("known_id", "keep_id").alias("keep_id"), "group_size"))
    keepers = materialize(keepers)  # before the index changes
    new = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    new.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)

    return (prints.join(keepers, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicates all documents against a new index in the session's work
    folder: which row stands for each text, and how many rows share it."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return deduplicate(docs, work_dir(spark, "digest_index", fresh=True))
