"""Round trips through the CSV, JDBC and snapshot sinks."""

from __future__ import annotations

import csv
import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from panelcraft.plans.audit import mapping_extract
from panelcraft.plans.meter import ingest_device_activity
from panelcraft.session import materialize, staged_copies_removed
from panelcraft.sources.schemas import DEVICE_ACTIVITY
from tests.builders import frame

DDL = "k string, v string"
# Values made up for the test: separators, quotes, blanks, line breaks, accents.
AWKWARD = [("a", "x, y"), ("b", 'say "hi"'), ("c", "  padded  "), ("d", "line\nbreak"),
           ("e", ""), ("f", None), ("g", "Sí; ñandú"), ("h", "x" * 5000)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_ingest_returns_its_own_input_only(spark, scratch):
    def load(keys, name):
        rows = frame(spark, "k int", [(k,) for k in keys])
        fact = rows.select(*[(F.col("k") if f.name == "activity_date_key" else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in DEVICE_ACTIVITY])
        loaded = ingest_device_activity(fact, f"{scratch}/{name}", f"{scratch}/{name}_bad")
        return sorted(r.activity_date_key for r in loaded.collect()), spark.read.parquet(f"{scratch}/{name}_bad").count()

    assert load([20220301, 20220302, 20220302, 20220231, 0], "one") == ([20220301, 20220302], 2)
    assert load([20220302], "two") == ([20220302], 0)


def test_staged_copies_go_when_their_block_ends(spark):
    with staged_copies_removed(spark):
        path = materialize(frame(spark, DDL, [("a", "1")])).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
    assert not os.path.exists(os.path.dirname(path))
    assert materialize(frame(spark, DDL, [("a", "1")])).count() == 1
