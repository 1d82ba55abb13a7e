"""Quality scores on made-up good and bad texts."""

from __future__ import annotations

import random

import numpy as np

from panelcraft.llm import quality
from tests.llm.conftest import prose


def made_up(spark):
    """Prose, and the same in capitals with marks or with one word again and again."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text, bad = prose(rng, rng.randint(30, 200)), i % 4 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join([text.split()[0]] * 90)
        rows.append((i, text, int(not bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int").repartition(3)


def test_held_out_texts_are_told_apart(spark):
    docs = made_up(spark)
    model = quality.train(docs.drop("quality"), docs.where("doc_id % 3 > 0"))
    found = quality.score(docs, model).where("doc_id % 3 = 0").collect()
    right = [(r.score >= quality.GOOD) == (r.quality == 1) for r in found]
    assert np.mean(right) > 0.97


def test_the_model_does_not_depend_on_the_order_of_rows(spark):
    docs = made_up(spark)
    models = [quality.train(docs.repartition(n), docs.repartition(n, "text")) for n in (1, 5)]
    assert (models[0].weights == models[1].weights).all() and models[0].threshold == models[1].threshold


def test_odd_texts_and_labels(spark, docs, texts, no_docs):
    docs = docs.withColumnRenamed("source", "score")  # a clashing name is replaced
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))] * 2 + [(1, None), (2, 7), (999, 1)], "doc_id bigint, quality int")
    for model in (quality.train(docs, labels), quality.train(docs, labels.where("quality = 1")), quality.train(no_docs, labels)):
        found = quality.score(docs, model)
        assert found.columns == docs.columns
        scores = {r.doc_id: r.score for r in found.collect()}
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
        assert scores[texts.index(None)] == scores[texts.index("")]
        assert quality.score(no_docs, model).count() == 0


def test_measures_of_a_run_of_texts():
    from panelcraft.llm.words import text_runs
    import pyarrow as pa

    rows = ["One one two!\n3", "", None, "  ", "x"]
    (_, data, places), = text_runs(pa.array(rows))
    found = dict(zip(quality.MEASURES, quality.measures(data, places).T))
    assert found["capitals"].tolist() == [1 / 11, 0, 0, 0, 0]
    assert found["digits"].tolist() == [1 / 11, 0, 0, 0, 0]
    assert found["words"].tolist() == np.log1p([4, 0, 0, 0, 1]).tolist()
    assert found["repeated neighbours"].tolist() == [1 / 4, 0, 0, 0, 0]
    assert found["commonest word"].tolist() == [2 / 4, 0, 0, 0, 1]


def test_every_labelled_text_counts(spark):
    docs = made_up(spark)
    packs = quality.measured_packs(docs.drop("quality"), docs.select("doc_id", "quality"), size=50)
    found = quality._summed(packs, lambda found, kind: np.array([len(found)]), 1)[:, 0]
    assert packs.count() > 4 and found.tolist() == [100, 300]
    model = quality.rank_pairs(packs)
    # The weights are where the loss over all pairs has no slope.
    rows = [np.vstack([np.frombuffer(r[k]).reshape(-1, len(quality.MEASURES)) for r in packs.collect()]) for k in ("bad", "good")]
    bad, good = (quality._hinges(r, model.knots) for r in rows)
    wrong = 1 / (1 + np.exp((good @ model.weights)[:, None] - (bad @ model.weights)[None]))
    slope = (wrong.sum(axis=1) @ good - wrong.sum(axis=0) @ bad) / wrong.size - quality.PENALTY * model.weights
    assert np.abs(slope).max() < 1e-3
