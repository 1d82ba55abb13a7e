"""Running per-member activity totals over daily activity files as they arrive.

The stream keeps one count per member code in Spark's state store. There is
no watermark, so a row dated far in the past is counted like any other and
nothing is dropped as late. Offsets, commits and state live under the
checkpoint location: a restarted query resumes from the last committed
batch, and files already processed are never read twice.

The stream runs in update mode: each micro-batch publishes only the totals
it changed (see :mod:`panelcraft.streaming.changes`), so a batch costs as
much as its new files, not as much as every member seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcraft.sources.schemas import DAILY_ACTIVITY
from panelcraft.streaming.changes import publish_changes, read_latest

TOTALS = T.StructType([T.StructField("panelist_code", T.StringType()),
                       T.StructField("days", T.LongType())])


def activity_totals(stream: DataFrame) -> DataFrame:
    """Dated rows per member code of a (streaming or batch) daily activity frame."""
    return stream.groupBy("panelist_code").agg(F.count(F.col("date")).alias("days"))


def start_activity_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the totals stream reading Parquet files that land in ``source``.

    The source is read with the declared schema. With ``available_now`` the
    query processes what is there (in batches of ``max_files_per_trigger``
    files) and stops; otherwise it keeps running on a processing-time trigger.
    """
    reader = spark.readStream.schema(DAILY_ACTIVITY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = activity_totals(reader.parquet(source))

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish_changes(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_activity_totals(spark: SparkSession, table: str) -> DataFrame:
    """The published totals: each member code's latest count."""
    return read_latest(spark, table, TOTALS, "panelist_code")
