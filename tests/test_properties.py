"""Results do not depend on how the input is laid out or partitioned.

Each table is rewritten over many files in a shuffled row order, the jobs
run again with a different shuffle partition count, and the results must be
the same rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.sources.schemas import SCHEMAS
from panelcraft.sources.tables import read_table, table_path

JOBS = ("cohort_extract", "primary_device", "activity_matrix_job", "mail_engagement", "usage_class",
        "mapping_extract", "missing_campaigns", "missing_pairs", "minority_mappings",
        "panel_corrections", "count_deviation", "sort_rows", "group_first", "group_mode",
        "group_string_agg", "top_per_group", "latest_per_key", "audit_all_countries",
        "cohort_segment_summary", "daily_active_members_approx", "meter_gaps", "cohort_report")


@pytest.fixture(scope="module")
def scattered(spark, sf001):
    root = tempfile.mkdtemp(prefix="panelcraft-scattered-")
    for name in SCHEMAS:
        df = read_table(spark, sf001, name)
        df.repartition(11, F.rand(7)).write.parquet(table_path(root, name))
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_job_is_independent_of_layout(spark, sf001, scattered, name):
    job = getattr(jobs, name)
    want = _rows(job(spark, sf001))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = _rows(job(spark, scattered))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want


def test_scattered_copy_is_many_files(scattered):
    files = [f for f in os.listdir(table_path(scattered, "device_activity")) if f.endswith(".parquet")]
    assert len(files) > 1
