"""Token ids of a corpus as bit-plane shuffled, compressed blocks.

The store is a folder with two Parquet tables. ``frames`` holds the ids: each
row is a frame of whole documents, whose ids are cut into blocks of a fixed
size. A block is transposed into byte or bit planes, so that the seldom-changing
high planes lie together, and each plane is compressed with zstandard. ``index``
tells where in the whole sequence of ids each frame starts. Spark writes and
reads both, so the store works on any file system Spark knows, and a lost task
is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panelcraft.llm.files import tokenizer_file, whole_text_encoder
from panelcraft.llm.units import COLUMN_CHARS, runs
from panelcraft.session import work_dir
from panelcraft.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"

# Ids in a block, and in a frame before it is closed at the end of a document.
BLOCK_IDS = 1 << 16
FRAME_IDS = 1 << 19

FRAMES = ("shard int, frame int, before bigint, n_ids bigint, doc_ids array<bigint>, doc_sizes array<int>,"
          " blocks array<struct<n: int, planes: array<binary>>>")


def shuffle_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """A block of ids as compressed planes: four byte planes, lowest first, or 32 bit planes."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little")
                             .transpose(0, 2, 1).reshape(32, -1), axis=1)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(p.tobytes()) for p in planes]


def join_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block of :func:`shuffle_planes`."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        bits = np.unpackbits(rows, axis=1, count=n).reshape(4, 8, n)
        rows = np.packbits(bits, axis=1, bitorder="little")[:, 0]
    return np.ascontiguousarray(rows.T).view("<u4")[:, 0]


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, bits: bool = False) -> None:
    """Encodes every whole ``text`` of ``docs``, appends ``end_id`` to each
    document and writes the ids in ascending ``doc_id`` order to a new folder.

    A missing or empty text gives the end id alone. Rows of the same id stay
    beside each other in no set order, rows without an id come first. Columns
    other than ``doc_id`` and ``text`` are not stored.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_file(tokenizer or TOKENIZER))
    layout = spark.createDataFrame([], FRAMES).schema
    arrow = to_arrow_schema(layout)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = whole_text_encoder(content.value)
        shard, frame, before = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            blocks = [{"n": len(b), "planes": shuffle_planes(b, bits)}
                      for b in (ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "frame": frame, "before": before, "n_ids": len(ids), "doc_ids": names,
                "doc_sizes": np.concatenate(sizes).tolist(), "blocks": blocks}], schema=arrow)

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in runs(texts, COLUMN_CHARS):
                ids, counts = encode(texts[part])
                names += doc_ids[part]
                sizes.append(counts + 1)
                parts.append(np.insert(ids, np.cumsum(counts), end_id))
                if sum(map(len, parts)) >= FRAME_IDS:
                    yield (out := closed())
                    frame, before = frame + 1, before + out.column("n_ids")[0].as_py()
                    names, sizes, parts = [], [], []
        if names:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frames, layout).write.option("compression", "none").parquet(f"{path}/frames")

    written = spark.read.schema(layout).parquet(f"{path}/frames")
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # a row for each writing task
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start"))
    (written.join(starts, "shard")
     .select("shard", "frame", (F.col("shard_start") + F.col("before")).alias("start"), "n_ids")
     .write.parquet(f"{path}/index"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (the ids of all
    documents before it) and ``ids``, its ids with the end id as little-endian
    unsigned 32-bit integers."""
    frames = spark.read.parquet(f"{path}/frames").select("shard", "frame", "doc_ids", "doc_sizes", "blocks")
    index = spark.read.parquet(f"{path}/index").select("shard", "frame", "start")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("doc_ids", "doc_sizes", "blocks", "start")}
                ids = np.concatenate([join_planes(b["planes"], b["n"]) for b in row["blocks"]])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                packed = ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array([packed[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return (frames.join(index, ["shard", "frame"])
            .mapInArrow(documents, "doc_id bigint, start bigint, ids binary"))


def document_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Writes the ids of all documents to a new store in the session's work
    folder and reads them back. One row per document: where it starts in the
    whole sequence, its ids with the end id, and their checksum."""
    path = work_dir(spark, "token_store", fresh=True)
    write_store(spark.read.parquet(table_path(root, "documents")), path)
    return read_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
