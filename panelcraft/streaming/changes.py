"""A keyed result table kept up to date by a streaming aggregate in update mode.

A complete-mode sink rewrites every key on every micro-batch, so a batch
costs as much as the whole state. Here each micro-batch writes only the keys
whose aggregate changed, into its own folder ``<table>/batch=<id>``. A
replayed batch (after a crash between write and commit) overwrites its own
folder with the same rows, so nothing is counted twice. Readers take, per
key, the row of the newest batch; that is an ordinary aggregate, combined
map-side.

:func:`compact_changes` keeps reads bounded as batches pile up: it writes
the newest rows as a snapshot covering every batch so far, in a folder the
stream never writes to, and readers then combine that snapshot with the
later batch folders only (the older ones are pruned, never read).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
SNAPSHOT_COLUMN = "upto"


def snapshots_path(table: str) -> str:
    """Folder of the compacted snapshots of change table ``table``."""
    return f"{table.rstrip('/')}_snapshots"


def publish_changes(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to its folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    return publish


def _changes(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(with_batch).parquet(table)


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The batch id covered by the newest complete snapshot, or None.

    Only snapshot folders whose write committed (holding ``_SUCCESS``) count,
    so a compaction stopped halfway is ignored.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshots_path(table))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{SNAPSHOT_COLUMN}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def _newest_rows(rows: DataFrame, schema: T.StructType, key: str | Sequence[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])


def _current_rows(spark: SparkSession, table: str, schema: T.StructType,
                  upto: int | None = None) -> DataFrame:
    """Snapshot rows (tagged with the batch they cover) and later change rows."""
    changes = _changes(spark, table, schema)
    if upto is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= F.lit(upto))
    covered = latest_snapshot(spark, table)
    if covered is None or (upto is not None and covered > upto):
        return changes
    snapshot = (spark.read.schema(schema).parquet(f"{snapshots_path(table)}/{SNAPSHOT_COLUMN}={covered}")
                .withColumn(BATCH_COLUMN, F.lit(covered).cast("long")))
    return snapshot.unionByName(changes.where(F.col(BATCH_COLUMN) > F.lit(covered)))


def read_latest(spark: SparkSession, table: str, schema: T.StructType, key: str | Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch that changed it, in ``schema``'s columns."""
    return _newest_rows(_current_rows(spark, table, schema), schema, key)


def compact_changes(spark: SparkSession, table: str, schema: T.StructType, key: str | Sequence[str]) -> int | None:
    """Write the newest row of every key as a snapshot covering all batches so far.

    Returns the batch id the snapshot covers (None when there are no
    batches). When the newest snapshot already covers the newest batch,
    nothing is written. The
    stream may keep running: batches after the covered id are read from
    their own folders.
    """
    upto = _changes(spark, table, schema).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    if latest_snapshot(spark, table) == upto:
        return int(upto)
    rows = _newest_rows(_current_rows(spark, table, schema, upto), schema, key)
    rows.write.mode("overwrite").parquet(f"{snapshots_path(table)}/{SNAPSHOT_COLUMN}={upto}")
    return int(upto)
