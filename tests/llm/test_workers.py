"""What a Python worker holds once a task has ended."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

from panelcraft.llm import byte_bpe


def test_workers_give_memory_back_after_encoding(spark):
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            with open("/proc/self/statm") as file:
                _, resident, shared, *_ = map(int, file.read().split())
            yield pa.RecordBatch.from_arrays([pa.array([(resident - shared) * os.sysconf("SC_PAGE_SIZE") >> 20])], names=["mb"])

    def largest() -> int:
        return max(r.mb for r in spark.range(8).repartition(8).mapInArrow(held, "mb bigint").collect())

    def encoded(rows: int) -> int:
        """The megabytes of the largest worker after so many texts of 50 words that occur once."""
        words = F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: F.translate(F.md5(F.concat_ws(" ", "id", i)), "0123456789", "ghijklmnop"))
        texts = spark.range(rows).coalesce(1).select(F.array_join(words, " ").alias("text"))
        byte_bpe.encode(texts).agg(F.sum(F.size("ids"))).collect()
        return largest()

    few, many = encoded(10), encoded(8000)
    assert many < few + 50
