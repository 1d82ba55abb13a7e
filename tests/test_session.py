"""Session settings: partition sizing from the input size, and the work folder."""

from __future__ import annotations

import os

from panelcraft import session


def test_sized_conf_scales_shuffle_partitions_with_input():
    small = session.sized_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = session.sized_conf(100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // session.PARTITION_BYTES
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(session.PARTITION_BYTES)
    odd = session.sized_conf(session.PARTITION_BYTES * 300 + 1)
    assert odd["spark.sql.shuffle.partitions"] == "301"


def test_input_bytes_matches_the_files_on_disk(spark, sf001):
    paths = [os.path.join(sf001, name) for name in ("members.parquet", "devices.parquet")]
    on_disk = 0
    for p in paths:
        for folder, _, files in os.walk(p):
            on_disk += sum(os.path.getsize(os.path.join(folder, f)) for f in files)
        if os.path.isfile(p):
            on_disk += os.path.getsize(p)
    assert session.input_bytes(spark, paths) == on_disk


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").where("k != 3")
    saved = session.materialize(df)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, df.collect()))
    assert "Range" not in saved._jdf.queryExecution().optimizedPlan().toString()
