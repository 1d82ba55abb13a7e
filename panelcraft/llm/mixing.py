"""Mixing documents to target shares of tokens for each domain.

A classifier trained on a labelled table gives every document a probability for
each domain, so a document belongs to several domains in part. Least squares over
all documents then finds how often to take each one, its rate, so that the
expected tokens of every domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import spare_name
from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

# Documents of the labelled table that train the classifier, chosen by their ids.
LABELLED_ROWS = 20_000
FEATURES = 1 << 14

TARGETS = {"high": 0.90, "low": 0.08, "toxic": 0.02}

ROUNDS = 60
TOLERANCE = 1e-4


def _words(text: Column) -> Column:
    """Words and runs of marks, for the classifier and as the measure of length."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+|(?<=\p{L})(?=[^\p{L}\s])"), lambda w: w != "")


def train_classifier(labelled: DataFrame, domains: list[str], rows: int = LABELLED_ROWS) -> PipelineModel:
    """A logistic regression over hashed words from ``doc_id``, ``text`` and
    ``domain``. Rows of no listed domain don't count. Of more than ``rows``
    rows, about that many are used, whole texts all."""
    labelled = labelled.where(F.col("domain").isin(domains))
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = materialize(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
                         .select(_words(F.col("text")).alias("words"),
                                 (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double").alias("label")))
    # One row for each domain, without words, makes the classifier know them all.
    empty = chosen.sparkSession.createDataFrame([([], float(i)) for i in range(len(domains))], "words array<string>, label double")
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES, binary=True),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=40, regParam=1e-4),
    ]).fit(chosen.union(empty))


def memberships(docs: DataFrame, classifier: PipelineModel) -> DataFrame:
    """``doc_id``, ``n_words`` and ``shares``, the probability of each domain."""
    found = classifier.transform(docs.select(F.col("doc_id").cast("long"), _words(F.col("text")).alias("words")))
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), vector_to_array("probability").alias("shares"))


def _rates(shares: np.ndarray, steps: np.ndarray, first: float, most: float) -> np.ndarray:
    """Every document's rate after the gradient steps so far. A rate depends on
    its document and the steps alone, so none has to be stored between rounds."""
    rates = np.full(len(shares), first)
    for step in steps:
        rates = np.clip(rates - shares @ step, 0, most)
    return rates


def fit_rates(members: DataFrame, targets: np.ndarray, total: float | None = None, most: float | None = None) -> DataFrame:
    """``members`` with ``rate``, how often to take each document, 0 or more.

    Projected gradient descent minimises the squared differences between the
    expected words of each domain and ``targets`` times ``total``, each relative to
    the domain's size. Without ``total`` the mix is as large as it can be without
    repeating documents on average. ``most`` bounds the rates from above; then the
    domain with the largest target sets the size, and one that has too few
    documents stays below its target instead of shrinking all others.
    Every round is one pass over ``members`` that adds up a number for each domain.
    """
    spark, k, limit = members.sparkSession, len(targets), np.inf if most is None else most

    def expected(steps: np.ndarray, first: float) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(k)
            for batch in batches:
                shares = batch.column(1).flatten().to_numpy().reshape(-1, k)
                sums += (_rates(shares, steps, first, limit) * batch.column(0).to_numpy()) @ shares
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in sums], names=[f"d{i}" for i in range(k)])

        row = (members.select("n_words", "shares").mapInArrow(summed, ", ".join(f"d{i} double" for i in range(k)))
               .agg(*(F.sum(f"d{i}") for i in range(k))).first())
        return np.array([x or 0.0 for x in row])

    sizes = expected(np.empty((0, k)), 1.0)
    if total is None:
        reach = [s / t if t > 0 else np.inf for s, t in zip(sizes, targets)]
        total = min(reach) if most is None else min(1.0, most) * reach[int(np.argmax(targets))]
    first = min(limit, total / max(1.0, sizes.sum()))
    steps = np.empty((0, k))
    wanted, before = targets * total, np.full(k, np.inf)
    for _ in range(ROUNDS):
        missed = (expected(steps, first) - wanted) / np.maximum(sizes, 1.0)
        if np.abs(missed).max() < TOLERANCE or np.abs(missed - before).max() < TOLERANCE / 1000:
            break
        before = missed
        steps = np.vstack([steps, missed])

    @F.arrow_udf("double")
    def rated(shares: pa.Array) -> pa.Array:
        return pa.array(_rates(shares.flatten().to_numpy().reshape(-1, k), steps, first, limit))

    return members.withColumn("rate", rated("shares"))


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS,
        total: float | None = None, most: float | None = None) -> DataFrame:
    """How often to take each document of ``docs`` so that the domains of
    ``labelled`` (``doc_id``, ``text``, ``domain``) get their target shares.

    Returns for each row ``doc_id``, ``n_words``, ``shares`` (the probability of
    each domain, in the order of ``targets``), ``rate`` and ``copies``, a whole
    number whose expectation is the rate, drawn by a hash of the id. Missing and
    empty texts have no words; they get a rate like any other but weigh nothing.
    """
    weights = np.array(list(targets.values()), float)
    classifier = train_classifier(labelled, list(targets))
    members = materialize(memberships(docs, classifier))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    rates = fit_rates(members, weights / weights.sum(), total, most)
    return rates.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` says, with the columns of ``docs``."""
    times = spare_name(docs, "times")
    copies = mixed.where("copies > 0").select("doc_id", F.array_repeat(F.lit(1), F.col("copies")).alias(times))
    return docs.join(copies, "doc_id").withColumn(times, F.explode(times)).select(*docs.columns)


def quality_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents with their domain: toxic, else high or low quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
    return docs.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rates for all documents at which high-quality text makes up nine tenths of
    the words and toxic text a fiftieth."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix(docs, quality_domains(docs, spark.read.parquet(table_path(root, "labels"))))
