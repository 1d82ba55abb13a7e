"""Meter activity jobs: filtering, per-device counts, ingestion and daily reach.

The meter fact is the largest table. Filters are written so they reach the
Parquet scan, counts are plain aggregates (combined map-side, so the
in-house test meter holding a large share of rows is reduced before the
shuffle), and nothing is windowed over a member or device key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.config import MeterFilter
from panelcraft.functions.dates import date_key_reason
from panelcraft.operators.joins import with_group_count
from panelcraft.plans.cohort import device_counts, filtered_activity, primary_device_per_key
from panelcraft.sources.schemas import DEVICE_ACTIVITY

FIRST_DATE_KEY = 20220215
LAST_DATE_KEY = 20220630


def device_row_counts(device_activity: DataFrame, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """Filtered rows per device_key, whichever members they belong to."""
    return device_counts(filtered_activity(device_activity, meter))


def rows_with_device_count(device_activity: DataFrame, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """Every filtered row once, with ``n``, its device's filtered row count."""
    rows = filtered_activity(device_activity, meter).select(
        "panelist_key", "device_key", "activity_date_key", "activity_time_key")
    return with_group_count(rows, ["device_key"], "n")


def primary_device_per_member(device_activity: DataFrame, meter: MeterFilter = MeterFilter()) -> DataFrame:
    """Per warehouse member, the device with the most filtered rows (lowest key on a tie)."""
    return primary_device_per_key(filtered_activity(device_activity, meter))


def valid_activity_rows(device_activity: DataFrame, first: int = FIRST_DATE_KEY,
                        last: int = LAST_DATE_KEY) -> tuple[DataFrame, DataFrame]:
    """Split the fact into (valid rows, quarantined rows with a ``reason``).

    A row is valid when its date key is a real ``yyyyMMdd`` date in
    ``[first, last]``.
    """
    reason = date_key_reason("activity_date_key", first, last)
    tagged = device_activity.withColumn("reason", reason)
    # The plain range says nothing new, but it reaches the scan.
    valid = tagged.where(F.col("activity_date_key").between(first, last) & F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def without_repeats(rows: DataFrame) -> DataFrame:
    """Each distinct row once. Rows are dealt by all their columns first, so a task
    holds the distinct rows of a shuffle partition, not those of a whole scan split."""
    return rows.repartition(*rows.columns).distinct()


def ingest_device_activity(device_activity: DataFrame, output: str, quarantine: str,
                           first: int = FIRST_DATE_KEY, last: int = LAST_DATE_KEY) -> DataFrame:
    """Load the meter fact into a clean table partitioned by activity_date_key.

    Invalid date keys go to ``quarantine`` with their reason; exact repeated
    valid rows are dropped (:func:`without_repeats`). The distinct rows are then
    rebalanced on the date key: adaptive execution packs each date into
    files of the advisory partition size and splits a hot date over several
    tasks, instead of every distinct task writing a small file into every
    date folder. ``output`` and ``quarantine`` must be new folders, so the
    table holds the rows of this input alone. Returns it read back.
    """
    spark = device_activity.sparkSession
    valid, quarantined = valid_activity_rows(device_activity, first, last)
    (without_repeats(valid).hint("rebalance", "activity_date_key").write
     .partitionBy("activity_date_key").parquet(output))
    quarantined.write.parquet(quarantine)
    loaded = spark.read.schema(DEVICE_ACTIVITY).parquet(output)
    return loaded.select(*DEVICE_ACTIVITY.fieldNames())


def daily_active_members(device_activity: DataFrame, first: int = FIRST_DATE_KEY,
                         last: int = LAST_DATE_KEY, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meter members per valid date key.

    HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size sketch per
    day instead of the member set, so the cost does not grow with the
    number of members; ``rsd`` is the relative standard deviation.
    """
    valid, _ = valid_activity_rows(device_activity.select("activity_date_key", "panelist_key"), first, last)
    return valid.groupBy("activity_date_key").agg(
        F.approx_count_distinct("panelist_key", rsd).cast("double").alias("active_members"))
