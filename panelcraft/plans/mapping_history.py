"""One history of the connector mappings from their daily copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAPPING = ("comp_co_id", "comp_source_var_name", "comp_destination_vd_id", "vd_nombre")


def history_of(snapshots: DataFrame) -> DataFrame:
    """A row for each mapping and unbroken run of copy days that have it, with
    the run's first and last day; ``current`` if the last copy still has it.

    Days without any copy don't break a run. Missing values count as equal.
    """
    days = snapshots.select("snapshot_date").distinct()
    numbered = days.withColumn("number", F.row_number().over(Window.orderBy("snapshot_date")))  # a row for each day
    latest = days.agg(F.max("snapshot_date")).scalar()
    found = snapshots.select(*MAPPING, "snapshot_date").distinct().join(numbered, "snapshot_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*MAPPING).orderBy("number"))
    return (found.withColumn("run", run).groupBy(*MAPPING, "run")
            .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
            .withColumn("current", F.col("valid_to") == latest).drop("run"))


def add_copy(history: DataFrame, copy: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with the copy of one more ``day``, later than all in it or the
    last one again. Only rows in force are compared with the copy."""
    date = F.lit(day.isoformat()).cast("date")
    new = copy.select(*MAPPING).distinct().withColumn("present", F.lit(True))
    merged = (history.where("current").drop("current").withColumn("present", F.lit(False))
              .unionByName(new, allowMissingColumns=True).groupBy(*MAPPING)
              .agg(F.max("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.bool_or("present").alias("current")))
    return history.where("NOT current").unionByName(merged.withColumns({
        "valid_from": F.coalesce("valid_from", date), "valid_to": F.when(F.col("current"), date).otherwise(F.col("valid_to"))}))
