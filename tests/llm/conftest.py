"""Small made-up documents with odd rows, for all tests of this folder."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, _found int, ids string"


def prose(rng: random.Random, n: int, letters: str = "etaoinshr") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: plain, missing, empty, blank, repeated, nearly repeated, long and in odd characters."""
    rng = random.Random(3)
    base = prose(rng, 120)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split())) for k in (5, 40, 80)]
    return [base, *near, base.upper(), base.replace(" ", "\n"), None, "", " \t\n ", "one", "One ", "Ünï 日本語 🙂 x  y\t\tz ", "...",
            prose(rng, 20_000), *(prose(rng, rng.randint(1, 60)) for _ in range(20)), "aaaa" * 500]


@pytest.fixture(scope="session")
def docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts with columns whose names clash with those that operators add."""
    rows = [(i, t, None if i % 5 == 0 else "en", "s", 1, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs: DataFrame) -> DataFrame:
    return docs.where("false")
