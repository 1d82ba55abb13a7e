"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.columns import spare_name
from panelcraft.llm.units import text_lists
from panelcraft.llm.workers import release_memory
from panelcraft.sources.tables import table_path

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.1

# Training reads about this many texts of each language, chosen by a hash of their ids.
ROWS_PER_LANGUAGE = 3000

UNKNOWN = "und"
# Below this the best language is a guess.
MIN_SCORE = 0.5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds the log-probability of each bucket and language, and
    last a row of zeros; its size depends on the number of languages alone."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order the bucket of the n-gram that begins at each character of
    the lower-cased texts, joined together, and the place where each text begins.
    Bucket ``BUCKETS`` stands where the text ends too soon."""
    lowered = [(t or "").lower() for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    starts = np.concatenate([[0], ends[:-1]])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    grams = np.zeros(len(codes), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        grams = grams[:len(codes) - n + 1] * np.uint64(1 << 21) + codes[n - 1:] + np.uint64(1)
        if n in ORDERS:
            found = np.full(len(codes), BUCKETS, np.int64)
            found[:len(grams)] = (grams * _MULTIPLIER) >> np.uint64(64 - BUCKETS.bit_length() + 1)
            for back in range(1, n):
                found[np.maximum(ends - back, starts)[ends > starts]] = BUCKETS
            yield found, starts


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in column ``lang``, from ``doc_id`` and ``text``.

    Rows without a language don't count. A language's texts are read whole; if
    it has more than ``rows_per_language``, about that many are chosen by their
    ids. The driver receives one count for each language and bucket at most.
    Without any labelled row the model knows no language.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], np.empty(0), np.zeros((BUCKETS + 1, 0), np.float32))
    shares = spark.createDataFrame([(k, min(1.0, rows_per_language / n)) for k, n in rows.items()], "lang string, share double")
    chosen = (labelled.join(F.broadcast(shares), "lang")  # a row for each language
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names, start = np.array(batch.column(0).to_pylist()), 0
            for texts in text_lists(batch.column(1)):
                part = names[start:start + len(texts)]
                start += len(texts)
                for name in set(part):
                    own = [t for t, n in zip(texts, part) if n == name]
                    for found, _ in ngram_buckets(own):
                        counts[name] = counts.get(name, 0) + np.bincount(found, minlength=BUCKETS + 1)[:BUCKETS]
        for name, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(some)), pa.array(some, pa.int32()), pa.array(n[some], pa.int64())],
                                             names=["lang", "bucket", "n"])

    table = (chosen.mapInArrow(counted, "lang string, bucket int, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = np.searchsorted(languages, table["lang"].to_pylist())
    counts[table["bucket"].to_numpy(), column] += table["n"].to_numpy()
    weights = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(languages))])
    priors = np.array([rows[k] for k in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), weights.astype(np.float32))


def posteriors(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """The probability of each language for each text."""
    totals = np.tile(model.priors, (len(texts), 1))
    for found, starts in ngram_buckets(texts):
        some = np.diff(np.append(starts, len(found))) > 0
        if some.any():
            totals[some] += np.add.reduceat(model.weights[found], starts[some], axis=0, dtype=np.float64)
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the most probable language of the whole
    text, and ``score``, its probability.

    A missing text, one without a letter, and any text under a model without
    languages get ``und`` with score 0. Ties go to the first language in
    alphabetical order. Columns of the two names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x buckets

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in columns:
            names, scores = [], []
            for texts in text_lists(column, 1 << 17):  # n-grams of a run fit the processor's cache
                found = posteriors(texts, model)
                names += [model.languages[i] for i in found.argmax(axis=1)]
                scores += found.max(axis=1).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])
            del column
        release_memory()

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    both = spare_name(docs, "found")
    # Spark would run a deterministic function once more for each filter on its result.
    found = docs.withColumn(both, predicted.asNondeterministic()(F.col(text)))
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col(f"{both}.lang")).otherwise(F.lit(UNKNOWN)),
        "score": F.when(lettered, F.col(f"{both}.score")).otherwise(F.lit(0.0))}).drop(both)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is told with probability ``min_score`` or
    more, with the predicted language in ``lang`` and the columns of ``docs``."""
    found = identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of every document. Three quarters of the ids, by a
    checksum, may train the model; ``held_out`` marks the rest, which shows how
    well it does on texts it never saw."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
