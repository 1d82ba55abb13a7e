"""Per-member engagement with recruitment mail, tracked from the mail event feed.

The stream keeps one small row for each member code, event type and message:
the earliest open time. Repeated events and second opens fall into the same
row, so each message counts once, and a member with much mail is many small
rows instead of one that grows. Readers count the rows of each code. There is
no watermark, so late events are counted, never dropped; state grows with the
messages and lives on executor disk under the RocksDB state store that
:data:`panelcraft.session.RECOMMENDED_CONF` selects. State, offsets and commits
live under the checkpoint location, so a restart resumes without counting a
file twice. The stream runs in update mode and publishes only the rows that
changed (see :mod:`panelcraft.streaming.changes`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcraft.config import RECRUITMENT_PROJECTS
from panelcraft.sources.schemas import MAIL_EVENTS
from panelcraft.streaming.changes import publish_changes, read_latest

MESSAGE_KEY = ("p_codigo", "event_type", "mail_message_id")
MESSAGES = T.StructType([*[T.StructField(c, T.StringType()) for c in MESSAGE_KEY],
                         T.StructField("first_open_at", T.TimestampNTZType())])


def mail_messages(events: DataFrame, projects: Sequence[str] = RECRUITMENT_PROJECTS) -> DataFrame:
    """Per member code, event type and message the first open time.

    Events other than opens and clicks leave one row without type and message
    for each code. Works on a streaming or a batch frame of mail events.
    """
    counted = F.col("event_type").isin("Open", "Click")
    return (events.where(F.col("mail_tags_project").isin(list(projects)) & F.col("mail_tags_panelist").isNotNull())
            .groupBy(F.col("mail_tags_panelist").alias("p_codigo"),
                     F.when(counted, F.col("event_type")).alias("event_type"),
                     F.when(counted, F.col("mail_message_id")).alias("mail_message_id"))
            .agg(F.min(F.when(F.col("event_type") == "Open", F.col("open_timestamp"))).alias("first_open_at")))


def start_mail_flags(spark: SparkSession, source: str, table: str, checkpoint: str,
                     projects: Sequence[str] = RECRUITMENT_PROJECTS,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start tracking mail flags from Parquet event files landing in ``source``."""
    reader = spark.readStream.schema(MAIL_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = mail_messages(reader.parquet(source), projects)

    writer = (messages.writeStream.outputMode("update").foreachBatch(publish_changes(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_mail_flags(spark: SparkSession, table: str) -> DataFrame:
    """Per member code: distinct opened and clicked messages and the first open time."""
    opened, clicked = (F.when(F.col("event_type") == kind, F.col("mail_message_id")) for kind in ("Open", "Click"))
    return (read_latest(spark, table, MESSAGES, MESSAGE_KEY).groupBy("p_codigo")
            .agg(F.count(opened).alias("n_opens"), F.count(clicked).alias("n_clicks"),
                 F.min("first_open_at").alias("first_open_at")))
