"""Language-model scores from a hidden Markov model of the corpus.

Latent states emit classes of words, and a class emits its words in proportion
to their counts. So the states' tables stay the same size however large the
vocabulary grows, while every word keeps its own corpus count. Text likelihood
is then exactly the product of two parts: that of the counts alone, and that of
the forward recursion over the classes, relative to the counts.

Texts are tokenized once, into records of many documents with their distinct
words. Training reads the records again for every round of Baum-Welch; each task
adds up its expected counts and Spark sums them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm.words import mix, text_runs, word_hashes
from panelcraft.session import materialize
from panelcraft.sources.tables import table_path

STATES = 8
CLASSES = 1 << 13

# Rounds of Baum-Welch, each over all training documents.
ROUNDS = 14

# Training cuts documents into passages of at most this many tokens.
PASSAGE = 256
RUN_TOKENS = 1 << 18
RECORD_BYTES = 8 << 20

# Pseudo-tokens that each state draws from the whole corpus.
SMOOTHING = 200.0

END = mix(np.zeros(1, np.uint64) + np.uint64(0xE7D))[0]

RECORDS = "record bigint, doc_ids array<bigint>, learn array<boolean>, sizes array<bigint>, words binary, tokens binary"


@dataclass(frozen=True)
class HiddenMarkov:
    """``ratio`` holds how much likelier each state makes a class than the
    counts do; its last row is for words that training never met."""

    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray


def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``learn`` (may train the model) as records. A
    missing text counts as empty; every document closes with an end token."""

    def recorded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, _, _ in text_runs(batch.column(1), RECORD_BYTES):
                # Hashing takes many times a text's memory, so it works on smaller runs than a record.
                hashed = [word_hashes(data, places) for _, data, places in text_runs(batch.column(1)[rows])]
                hashes = np.concatenate([np.insert(found, borders[1:], END) for found, borders in hashed])
                sizes = np.concatenate([np.diff(borders) + 1 for _, borders in hashed])
                words, tokens = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_pylist([{
                    "record": number, "doc_ids": batch.column(0)[rows].to_pylist(), "learn": batch.column(2)[rows].to_pylist(),
                    "sizes": sizes.tolist(), "words": words.tobytes(), "tokens": tokens.astype(np.int32).tobytes(),
                }], schema=layout)
                number += 1

    layout = pa.schema([("record", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                        ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn")).mapInArrow(recorded, RECORDS)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each record's batch and row, whether each document trains, its tokens' count, the distinct words, and the tokens as places among them."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield (batch, i, np.array(batch.column("learn")[i].as_py(), bool), np.array(batch.column("sizes")[i].as_py(), np.int64),
                   np.frombuffer(batch.column("words")[i].as_py(), np.uint64), np.frombuffer(batch.column("tokens")[i].as_py(), np.int32))


def count_words(records: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in the training documents, end tokens included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, learn, sizes, words, tokens in _opened(batches):
            n = np.bincount(tokens[np.repeat(learn, sizes)], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 0].view(np.int64)), pa.array(n[n > 0])], names=["word", "n"])

    return (records.select("learn", "sizes", "words", "tokens").mapInArrow(counted, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def expected_counts(model: HiddenMarkov, classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch pass over sequences of classes, longest first: expected
    first states, moves, and states for each class."""
    k = len(model.start)
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    steps = np.concatenate([[0], np.cumsum(active)])
    # All sequences' first tokens, then their second ones and so on, so that each step reads one block.
    owner = np.repeat(np.arange(len(sizes)), sizes)
    timed = np.empty(len(classes), np.int64)
    timed[steps[np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] + owner] = classes
    seen = np.take(np.ascontiguousarray(model.ratio.T), timed, axis=1)
    forward = np.empty_like(seen)
    for t, n in enumerate(active):
        at = slice(steps[t], steps[t] + n)
        ahead = (model.move.T @ forward[:, steps[t - 1]:steps[t - 1] + n] if t else model.start[:, None]) * seen[:, at]
        total = ahead.sum(axis=0)
        np.divide(ahead, total, out=forward[:, at])
        seen[:, at] /= total
    moves = np.zeros((k, k))
    back = np.ones((k, active[-1] if len(active) else 0), np.float32)
    for t in range(len(active) - 1, 0, -1):
        n, at, before = active[t], slice(steps[t], steps[t] + active[t]), steps[t - 1]
        coming = seen[:, at] * back
        moves += forward[:, before:before + n] @ coming.T
        forward[:, at] *= back
        back = np.ones((k, active[t - 1]), np.float32)
        np.matmul(model.move, coming, out=back[:, :n])
    forward[:, :len(sizes)] *= back
    return (forward[:, :len(sizes)].sum(axis=1, dtype=np.float64), moves * model.move,
            np.stack([np.bincount(timed, row, CLASSES) for row in forward], axis=1))


def cut_passages(sizes: np.ndarray) -> np.ndarray:
    """The sizes of the passages of at most ``PASSAGE`` tokens that documents of ``sizes`` are cut into."""
    rows = -(-sizes // PASSAGE)
    cut = np.full(rows.sum(), PASSAGE)
    cut[np.cumsum(rows) - 1] = sizes - (rows - 1) * PASSAGE
    return cut


def sorted_runs(classes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences, longest first, in runs of about ``RUN_TOKENS``."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + RUN_TOKENS, "right")))
        some = sizes[first:last]
        yield classes[np.arange(some.sum()) + np.repeat(starts[first:last] - np.cumsum(some) + some, some)], some
        first = last


def _improve(model: HiddenMarkov, records: DataFrame, shares: np.ndarray, unseen: float) -> HiddenMarkov:
    """The model after one round of Baum-Welch over the training documents of ``records``."""
    shared = records.sparkSession.sparkContext.broadcast(model)  # states x classes
    k = len(model.start)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + k + CLASSES, k))
        for _, _, learn, sizes, words, tokens in _opened(batches):
            classes = (words % np.uint64(CLASSES)).astype(np.int64)[tokens[np.repeat(learn, sizes)]]
            for run in sorted_runs(classes, cut_passages(sizes[learn])):
                total += np.vstack(expected_counts(shared.value, *run))
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(total[some, j]) for j in range(k))],
                                         names=["row", *(f"s{j}" for j in range(k))])

    table = (records.select("learn", "sizes", "words", "tokens")
             .mapInArrow(summed, "row int, " + ", ".join(f"s{j} double" for j in range(k)))
             .groupBy("row").agg(*(F.sum(f"s{j}").alias(f"s{j}") for j in range(k))).toArrow())
    total = np.zeros((1 + k + CLASSES, k))
    total[table["row"].to_numpy()] = np.stack([table[f"s{j}"].to_numpy() for j in range(k)], axis=1)
    start, move, emit = total[0] + 1, total[1:1 + k] + 1, total[1 + k:] + SMOOTHING * shares[:, None]
    return _model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / np.maximum(emit.sum(axis=0), 1e-300), shares, unseen)


def _model(start: np.ndarray, move: np.ndarray, emit: np.ndarray, shares: np.ndarray, unseen: float) -> HiddenMarkov:
    ratio = np.divide(emit, shares[:, None], out=np.ones_like(emit), where=shares[:, None] > 0)
    return HiddenMarkov(start.astype(np.float32), move.astype(np.float32), np.vstack([ratio, np.full(len(start), unseen)]).astype(np.float32))


def train(records: DataFrame, counts: DataFrame, states: int = STATES) -> HiddenMarkov:
    """Fits the latent states on all training documents. The driver receives
    sums for each class and state, whose number is fixed."""
    table = counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    shares = np.zeros(CLASSES)
    shares[table["class"].to_numpy()] = table["n"].to_numpy()
    shares /= max(1, shares.sum())
    noise = np.random.default_rng(7).normal(0, 0.5, (CLASSES, states))
    emit = shares[:, None] * np.exp(noise) + 1e-12
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = _model(np.full(states, 1 / states), move, emit / emit.sum(axis=0), shares, 1.0)
    for _ in range(ROUNDS):
        model = _improve(model, records, shares, 1.0)
    return model


def log_likelihoods(model: HiddenMarkov, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The natural log-likelihood of each sequence of classes relative to the
    counts, by the scaled forward recursion, one token of every sequence at a time."""
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    found = np.zeros(len(sizes))
    ahead = np.tile(model.start, (len(sizes), 1))
    for t, n in enumerate(active):
        ahead = (ahead[:n] if t == 0 else ahead[:n] @ model.move) * model.ratio[classes[starts[:n] + t]]
        total = ahead.sum(axis=1)
        ahead /= total[:, None]
        found[:n] += np.log(total)
    result = np.empty_like(found)
    result[order] = found
    return result


def score_texts(docs: DataFrame, states: int = STATES) -> DataFrame:
    """Trains on the rows of ``docs`` whose ``learn`` is true and scores all.

    Returns for each row ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those met in training), ``train_tokens``, ``base_score`` (log10
    probability under the smoothed word counts alone) and ``score`` (under the
    model). All words that training never met are one event to both; the model
    gives it the share of training words met once. Missing texts count as
    empty. Without training rows, or states that tell more, the two scores agree.
    """
    records = materialize(tokenize(docs))
    counts = materialize(count_words(records))
    total, distinct, once = (x or 0 for x in counts.agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first())
    model = train(records, counts, states)
    base_unseen = 0.5 / (total + 0.5 * (distinct + 1))
    unseen = max(once / total, base_unseen) if total else 1.0
    # What the counts give to a met word, against its share of the training tokens.
    ratio = model.ratio * (1 - unseen if unseen < 1 else 1.0)
    ratio[-1] = unseen / base_unseen if total else 1.0
    shared = docs.sparkSession.sparkContext.broadcast(HiddenMarkov(model.start, model.move, ratio))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = np.frombuffer(words.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), record)), pa.array(hashes)], names=["record", "word"])

    def packed(table: pa.Table) -> pa.Table:
        words = table["word"].to_numpy().view(np.uint64)
        return pa.table({"record": table["record"][:1], "counts": pa.array([table["n"].to_numpy()[np.argsort(words)].tobytes()], pa.binary())})

    known = (records.select("record", "words").mapInArrow(asked, "record bigint, word bigint")
             .join(counts, "word", "left").select("record", "word", F.coalesce("n", F.lit(0)).alias("n"))
             .groupBy("record").applyInArrow(packed, "record bigint, counts binary"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, _, sizes, words, tokens in _opened(batches):
            n = np.frombuffer(batch.column("counts")[i].as_py(), np.int64)
            starts = np.cumsum(sizes) - sizes
            base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
            # Against the plain share n / total, which the classes' ratios refer to.
            share = np.log10(np.where(n > 0, n / max(total, 1), base_unseen))
            classes = np.where(n > 0, (words % np.uint64(CLASSES)).astype(np.int64), CLASSES)
            own = log_likelihoods(shared.value, classes[tokens], sizes) / np.log(10)
            yield pa.RecordBatch.from_arrays([
                pa.array(batch.column("doc_ids")[i].as_py(), pa.int64()), pa.array(sizes), pa.array(np.add.reduceat((n > 0)[tokens].astype(np.int64), starts)),
                pa.array(np.full(len(sizes), total)), pa.array(np.add.reduceat(base[tokens], starts)),
                pa.array(np.add.reduceat(share[tokens], starts) + own)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (records.join(known, "record").select("doc_ids", "learn", "sizes", "words", "tokens", "counts")
            .mapInArrow(scored, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document by a model of four fifths of them, chosen by a
    checksum of the id. ``held_out`` marks the rest, whose scores show how well
    the model foretells texts it never saw."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
