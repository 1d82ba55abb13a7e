"""The corpus pipeline: from collected documents to token ids ready for training.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next one starts, so a run can resume after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from panelcraft.session import work_dir
from panelcraft.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told and corrects the language of the others."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the fullest of the documents with equal text."""
    found = exact_dedup.deduplicate(docs, work_dir(spark, "digest_index", fresh=True))
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    found = near_dedup.near_duplicates(docs)
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out low-quality and toxic text to its target share. No document is repeated."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return mixing.take_mix(docs, mixing.mix(docs, mixing.quality_domains(docs, labels), most=1.0))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode(docs).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_domains),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``. Stages are kept in the session's work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = work_dir(spark, "corpus_pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
