"""Duplicate operators against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from panelcraft.llm import embedding_dedup, exact_dedup, near_dedup
from tests.llm.conftest import prose


def groups(ids, linked):
    """The smallest id reachable from each."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def shingles(text, width):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def check_near(spark, texts, width):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    sets = [shingles(t, width) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = groups(range(len(texts)), linked)
    rows = near_dedup.near_duplicates(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), g, g == i) for i, g in wanted.items()}


def test_texts_are_picked_before_they_are_shuffled(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('word ', 50) AS text")
    ids = spark.range(0, 3000, 100).withColumnRenamed("id", "doc_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than may be sent to all tasks
    try:
        found = near_dedup.picked(docs, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in found.collect()) == list(range(0, 2000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(doc_id") < plan.index("BroadcastHashJoin")


def test_near_duplicates_of_odd_texts(spark, texts):
    check_near(spark, texts, 2)


def test_chains_of_edits_and_shared_passages(spark):
    rng = random.Random(9)
    passage = prose(rng, 60)
    chain = [prose(rng, 100).split()]
    for _ in range(25):  # each differs a little from the last, the ends a lot
        words = list(chain[-1])
        words[rng.randrange(100)] = "new" + str(rng.random())
        chain.append(words)
    check_near(spark, [" ".join(w) for w in chain] + [f"{passage} {prose(rng, 40)}" for _ in range(25)], 2)


def test_half_alike_texts_of_different_length(spark):
    rng = random.Random(8)
    whole = [prose(rng, 1000) for _ in range(20)]  # made-up texts, each with its first half
    rows = [(2 * i + j, t) for i, text in enumerate(whole) for j, t in enumerate([text, " ".join(text.split()[:530])])]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), width=2, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_of_nothing(no_docs):
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_exact_copies_and_a_second_batch(spark, docs, texts, scratch):
    def wanted(known):
        kept = dict(known)
        keys = [re.sub("[\x20\x09-\x0D]", "", t or "") for t in texts]
        for i in sorted(range(len(texts)), key=lambda i: (-len(texts[i] or ""), i)):
            kept.setdefault(keys[i], i)
        return {i: (kept[k], keys.count(k), kept[k] == i) for i, k in enumerate(keys)}

    for _ in range(2):  # the same batch again changes nothing
        rows = exact_dedup.deduplicate(docs, f"{scratch}/index", buckets=4).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == wanted({})
    late = spark.createDataFrame([(900, texts[0] + "  "), (901, "never seen"), (902, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r.keep_id for r in exact_dedup.deduplicate(late, f"{scratch}/index", buckets=4).collect()}
    assert rows == {900: wanted({})[0][0], 901: 901, 902: wanted({})[6][0]}


def test_embeddings(spark):
    rng = np.random.default_rng(2)
    near = rng.normal(size=16)
    vectors = [*rng.normal(size=(150, 16)), *(near + rng.normal(size=(60, 16)) * s for s in (0.05, 0.3)), [np.ones(16)] * 3]
    rows = [x.tolist() for block in vectors for x in np.atleast_2d(block)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*odd, *rows])], "vec_id bigint, embedding array<double>")
    units = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    close = units @ units.T >= 0.9
    linked = [(a + len(odd), b + len(odd)) for a, b in zip(*np.nonzero(close)) if a < b]
    wanted = groups(range(len(odd) + len(rows)), linked)
    found = embedding_dedup.near_duplicate_vectors(table, block=50).collect()
    links = [0] * len(odd) + (close.sum(axis=1) - 1).tolist()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], g) for i, g in wanted.items()}
    assert embedding_dedup.near_duplicate_vectors(table.where("false")).count() == 0


def test_blocks_are_sent_once_for_each_share(spark):
    rows = np.random.default_rng(3).normal(size=(600, 16)).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    blocks = embedding_dedup.materialize(embedding_dedup.blocks_of(table, 16, 600, 10))
    cells = embedding_dedup.meeting_blocks(blocks, 4, 0.0).select("cell", "block", "meets").collect()
    names = {r.block for r in blocks.select("block").collect()}
    assert len(names) > 40 and len(cells) <= 4 * len(names)
    assert {(r.block, other) for r in cells for other in r.meets} == {(a, b) for a in names for b in names}


def test_parity_never_differs_in_more_bits_than_the_sets_do():
    draw = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        left, right = (np.unique(draw.integers(0, 5000, size).astype(np.uint64)) for _ in range(2))
        bits = int(np.unpackbits((near_dedup.parity(left) ^ near_dedup.parity(right)).view(np.uint8)).sum())
        apart = len(np.setxor1d(left, right))
        assert bits <= apart and (bits - apart) % 2 == 0


def test_similar_sets_share_a_run_of_retained_values():
    length = near_dedup.run_length(80, 64)
    draw = np.random.default_rng(6)
    shared = draw.random((200_000, 64)) < 0.8
    runs = np.lib.stride_tricks.sliding_window_view(shared, length, axis=1).all(axis=2).any(axis=1)
    assert length > 1 and (~runs).sum() <= 3
    assert near_dedup.run_length(100, 64) == 64 and near_dedup.run_length(1, 64) == 1
