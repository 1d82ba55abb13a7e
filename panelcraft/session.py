"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when it really is small), splits
# skewed sort-merge partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication, running aggregates) on executor disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Target size of a scan split and of a shuffle partition after coalescing:
# small enough to fit one core's share of executor memory without spilling
# much, large enough that task overhead stays small.
PARTITION_BYTES = 256 << 20


def input_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Total size of the files under ``paths``, from the file system's listing."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(hadoop_conf).getContentSummary(path).getLength()
    return int(total)


def sized_conf(total_bytes: int, partition_bytes: int = PARTITION_BYTES,
               minimum_partitions: int = 200) -> dict[str, str]:
    """Partition settings for a job reading ``total_bytes``.

    Scans cut files into ``partition_bytes`` splits. Shuffles start with one
    partition per ``partition_bytes`` of input (at least
    ``minimum_partitions``), and adaptive execution coalesces them toward
    the same size, so a shuffle partition stays near ``partition_bytes``
    whether the input is gigabytes or a hundred terabytes.
    """
    partitions = max(minimum_partitions, -(-total_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def configure(spark: SparkSession, total_bytes: int | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session, and with
    ``total_bytes`` (see :func:`input_bytes`) the partition sizes of
    :func:`sized_conf`."""
    settings = dict(RECOMMENDED_CONF)
    if total_bytes is not None:
        settings.update(sized_conf(total_bytes))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and exports under.

    It is the session's checkpoint directory (``spark.checkpoint.dir``),
    which a cluster points at storage every executor can reach. Only a
    local session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="panelcraft-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """``<work root>/panelcraft/<name>``; with ``fresh`` a new subfolder per call."""
    path = f"{work_root(spark)}/panelcraft/{name}"
    return f"{path}/{uuid.uuid4().hex}" if fresh else path


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staged_copies_removed(spark: SparkSession) -> Iterator[None]:
    """Deletes the copies that :func:`materialize` made inside the block once it
    ends. For jobs that publish their result there and need no copy afterwards."""
    made: list[str] = []
    token = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(token)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared work root and
    read back, lineage cut.

    For an intermediate result that several branches of one plan read: its
    inputs are scanned once, and a task lost later recomputes from the saved
    copy instead of from the sources. Unlike a checkpoint, a written table
    carries its real size, so the planner broadcasts it only when it is
    under the broadcast threshold and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage", fresh=True)
    if (made := _staged.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
