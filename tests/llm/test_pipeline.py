"""The corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

from panelcraft.sources.tables import table_path

import corpus_pipeline
from tests.llm.conftest import prose


def test_every_stage_keeps_its_columns_and_clean_documents(spark, scratch):
    rng = random.Random(6)
    languages = {"en": "etaoinshr", "xx": "zqjkvwxyb"}
    rows = [(i, prose(rng, rng.randint(60, 120), letters), lang, "web", 1)
            for i, (lang, letters) in enumerate(sorted(languages.items()) * 40)]
    long, near = prose(rng, 20_000), rows[0][1].replace(" ", "  ", 3) + " more"
    rows += [(100, None, "en", None, 1), (101, "", None, "web", 1), (102, "12 34", "en", "web", None), (103, rows[1][1], "xx", "web", 1),
             (104, rows[1][1] + " ", "xx", "web", 1), (105, near, "en", "web", 1), (106, long, "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").repartition(3).write.parquet(
        table_path(scratch, "documents"))
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(table_path(scratch, "labels"))
    docs, kept = spark.read.parquet(table_path(scratch, "documents")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{number}")
        assert number == 4 or docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert len(kept[-1]) == docs.count()
    everything = {r[0] for r in rows}
    assert kept[0] == everything - {100, 101, 102}  # without a letter there is no language
    assert kept[1] == kept[0] - {1, 103}  # the longest of equal texts stays
    assert kept[2] == kept[1] - {105}
    assert kept[3] == kept[2]  # all labelled texts are good, so nothing is thinned out
    assert kept[4] == kept[3]
    assert {r.doc_id: r.n_tokens > 0 for r in docs.collect()} == {i: True for i in kept[4]}


def test_no_documents(spark, scratch, no_docs):
    no_docs.select("doc_id", "text", "lang", "source").write.parquet(table_path(scratch, "documents"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(table_path(scratch, "labels"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
