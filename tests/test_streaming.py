"""Streaming jobs: totals stay exact across arrivals, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os

from panelcraft.config import RECRUITMENT_PROJECTS
from panelcraft.sources.schemas import DAILY_ACTIVITY, MAIL_EVENTS
from panelcraft.streaming.activity_totals import read_activity_totals, start_activity_totals
from panelcraft.streaming.mail_flags import read_mail_flags, start_mail_flags
from tests.builders import ts


def test_activity_totals_resume_without_double_counting(spark, scratch):
    src, table, ck = (os.path.join(scratch, p) for p in ("src", "table", "ck"))
    first = [("a", dt.date(2022, 3, 1)), ("a", dt.date(2022, 3, 1)), ("b", None)]
    second = [("a", dt.date(1999, 1, 1)), ("c", dt.date(2022, 4, 30)), ("b", dt.date(2022, 3, 5))]
    spark.createDataFrame(first, DAILY_ACTIVITY).write.mode("append").parquet(src)
    start_activity_totals(spark, src, table, ck).awaitTermination()
    assert dict(tuple(r) for r in read_activity_totals(spark, table).collect()) == {"a": 2, "b": 0}
    spark.createDataFrame(second, DAILY_ACTIVITY).write.mode("append").parquet(src)
    start_activity_totals(spark, src, table, ck).awaitTermination()
    start_activity_totals(spark, src, table, ck).awaitTermination()
    assert dict(tuple(r) for r in read_activity_totals(spark, table).collect()) == {"a": 3, "b": 1, "c": 1}


def test_mail_flags_drop_repeats_and_count_second_opens_once(spark, scratch):
    src, table, ck = (os.path.join(scratch, p) for p in ("src", "table", "ck"))
    project = RECRUITMENT_PROJECTS[0]
    # Made-up mail events: one message opened twice, one exact repeat, one other project.
    first = [
        ("m1", "aaaaaaaaaaaa", project, "Open", ts("2022-03-02 10:00:00"), ts("2022-03-02 10:05:00"), None, None),
        ("m1", "aaaaaaaaaaaa", project, "Open", ts("2022-03-02 10:00:00"), ts("2022-03-02 10:05:00"), None, None),
        ("m1", "aaaaaaaaaaaa", project, "Click", ts("2022-03-02 10:00:00"), None, "https://x", "t"),
        ("m9", "aaaaaaaaaaaa", "ffffffffffffffff", "Open", ts("2022-03-02 10:00:00"), ts("2022-03-01 00:00:00"), None, None),
    ]
    second = [
        ("m1", "aaaaaaaaaaaa", project, "Open", ts("2022-03-02 10:00:00"), ts("2022-03-02 09:00:00"), None, None),
        ("m2", "bbbbbbbbbbbb", project, "Send", ts("2022-03-02 11:00:00"), None, None, None),
        ("m3", None, project, "Open", ts("2022-03-02 11:00:00"), ts("2022-03-02 11:00:00"), None, None),
    ]
    spark.createDataFrame(first, MAIL_EVENTS).write.mode("append").parquet(src)
    start_mail_flags(spark, src, table, ck).awaitTermination()
    spark.createDataFrame(second, MAIL_EVENTS).write.mode("append").parquet(src)
    start_mail_flags(spark, src, table, ck).awaitTermination()
    got = {r.p_codigo: (r.n_opens, r.n_clicks, r.first_open_at) for r in read_mail_flags(spark, table).collect()}
    assert got == {"aaaaaaaaaaaa": (1, 1, ts("2022-03-02 09:00:00")), "bbbbbbbbbbbb": (0, 0, None)}


def test_change_log_replay_overwrites_and_newest_batch_wins(spark, scratch):
    from pyspark.sql import types as T

    from panelcraft.streaming.changes import publish_changes, read_latest

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = os.path.join(scratch, "changes")
    publish = publish_changes(table)
    publish(spark.createDataFrame([("a", 1), ("b", 5)], schema), 0)
    publish(spark.createDataFrame([("a", 2)], schema), 1)
    publish(spark.createDataFrame([("a", 2)], schema), 1)
    got = {r.k: r.n for r in read_latest(spark, table, schema, "k").collect()}
    assert got == {"a": 2, "b": 5}


def test_compaction_bounds_reads_and_keeps_the_newest_rows(spark, scratch):
    import glob
    import shutil

    from pyspark.sql import types as T

    from panelcraft.streaming.changes import compact_changes, publish_changes, read_latest, snapshots_path

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = os.path.join(scratch, "compacted")
    publish = publish_changes(table)
    publish(spark.createDataFrame([("a", 1), ("b", 5)], schema), 0)
    publish(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact_changes(spark, table, schema, "k") == 1
    assert compact_changes(spark, table, schema, "k") == 1
    publish(spark.createDataFrame([("b", 6), ("c", 1)], schema), 2)
    # Batches the snapshot covers are no longer needed by readers.
    for folder in glob.glob(os.path.join(table, "batch=[01]")):
        shutil.rmtree(folder)
    assert {r.k: r.n for r in read_latest(spark, table, schema, "k").collect()} == {"a": 2, "b": 6, "c": 1}
    assert compact_changes(spark, table, schema, "k") == 2
    # A snapshot whose write never committed is ignored.
    half = os.path.join(snapshots_path(table), "upto=9")
    spark.createDataFrame([("a", 99)], schema).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert {r.k: r.n for r in read_latest(spark, table, schema, "k").collect()} == {"a": 2, "b": 6, "c": 1}
