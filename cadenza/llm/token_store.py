"""A compressed store of token ids with access to single documents.

A store is a folder that Spark writes and reads on any file system:

``dictionary``  one row: the zstandard dictionary shared by all documents, its SHA-256, and
                the width in bytes of a serialized id.
``shards``      one row per run of documents in ascending ``doc_id`` order: ``partition`` and
                ``shard`` (their order is the order of the documents), ``first_id`` and
                ``last_id`` (so that looking up a document skips other shards), ``doc_ids``,
                ``n_tokens`` and ``offsets`` of each document, ``frames`` (one zstandard
                frame per document, joined) and ``dictionary_sha256``.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tokens import PieceEncoder, piece_encoder

DICTIONARY_BYTES = 110_000
# Documents whose ids the dictionary is trained on: the first by a hash of their id.
DICTIONARY_DOCUMENTS = 1_000
SHARD_BYTES = 1_000_000
# Ids that a reading task returns at a time, but for longer documents.
BATCH_IDS = 500_000
LEVEL = 3

SHARDS = ("partition int, shard int, first_id bigint, last_id bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
          "offsets array<bigint>, frames binary, dictionary_sha256 string")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for serialized id arrays. With too few samples to train on,
    their own bytes serve as the dictionary; without any, it is empty."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every document (``doc_id``, ``text``; other columns are ignored), append
    ``end_id``, and write a store to the new folder ``path``.

    A null or empty text is the end id alone. Rows with a null ``doc_id`` come first and
    repeated rows next to each other; each is stored. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoder = PieceEncoder(tokenizer)
    width = "<u2" if encoder.size <= 1 << 16 else "<u4"
    # Ids are chosen first, so that only the texts of the sample reach the driver.
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id").limit(DICTIONARY_DOCUMENTS).collect()
    dictionary = train_dictionary(
        [np.append(ids, np.uint32(end_id)).astype(width).tobytes()
         for ids in encoder.encode(r["text"] for r in sample)])
    digest = hashlib.sha256(dictionary).hexdigest()
    del encoder, sample

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
        partition, shard = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            known = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
            return pa.RecordBatch.from_pylist([{
                "partition": partition, "shard": shard, "first_id": known[0], "last_id": known[-1],
                "doc_ids": doc_ids, "n_tokens": counts,
                "offsets": offsets.tolist(), "frames": b"".join(frames),
                "dictionary_sha256": digest}], schema=layout)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype(width)
                doc_ids.append(doc_id)
                counts.append(len(ids))
                frames.append(compressor.compress(ids.tobytes()))
                size += len(frames[-1])
                if size >= SHARD_BYTES:
                    yield row()
                    doc_ids, counts, frames, size, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield row()

    longs = pa.list_(pa.int64())
    layout = pa.schema([("partition", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()),
                        ("last_id", pa.int64()), ("doc_ids", longs), ("n_tokens", longs),
                        ("offsets", longs), ("frames", pa.binary()),
                        ("dictionary_sha256", pa.string())])
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARDS).write.parquet(f"{path}/shards"))
    spark.createDataFrame([(bytearray(dictionary), digest, int(width[-1]))],
                          "content binary, sha256 string, id_bytes int"
                          ).write.parquet(f"{path}/dictionary")


class _Reader:
    """Decompresses the frames of one store."""

    def __init__(self, spark: SparkSession, path: str):
        row = spark.read.parquet(f"{path}/dictionary").first()
        self.content, self.sha256 = bytes(row["content"]), row["sha256"]
        self.width = f"<u{row['id_bytes']}"
        if hashlib.sha256(self.content).hexdigest() != self.sha256:
            raise ValueError(f"the dictionary of {path} is damaged")

    def ids(self, frames: bytes, offsets: np.ndarray, sha256: str) -> Iterator[np.ndarray]:
        if sha256 != self.sha256:
            raise ValueError("a shard was written with another dictionary")
        reader = zstandard.ZstdDecompressor(dict_data=_dictionary(self.content))
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield np.frombuffer(reader.decompress(frames[start:end]), dtype=self.width)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, and its ``ids``."""
    reader = _Reader(spark, path)
    shards = spark.read.schema(SHARDS).parquet(f"{path}/shards")
    sizes = shards.select("partition", "shard", F.expr(
        "aggregate(n_tokens, 0L, (total, n) -> total + n)").alias("size"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the writing job, then one per shard of a partition.
    partitions = (sizes.groupBy("partition").agg(F.sum("size").alias("total"))
                  .select("partition", F.coalesce(F.sum("total").over(
                      earlier.orderBy("partition")), F.lit(0)).alias("before")))
    starts = (sizes.withColumn("within", F.coalesce(F.sum("size").over(
        earlier.partitionBy("partition").orderBy("shard")), F.lit(0)))
        .join(partitions, "partition")
        .select("partition", "shard", (F.col("before") + F.col("within")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This worker may have written the store and still remember the pieces of its texts.
        piece_encoder.cache_clear()
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, counts, offsets, frames, sha256 = (
                    column[row] for column in batch.columns)
                counts = counts.values.to_numpy()
                starts = first.as_py() + np.cumsum(counts) - counts
                offsets, frames = offsets.values.to_numpy(), frames.as_py()
                # Documents whose ids begin in the same part are returned together.
                cuts = np.flatnonzero(np.diff((starts - starts[0]) // BATCH_IDS)) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(counts)]):
                    ids = np.concatenate(list(reader.ids(frames, offsets[a:b + 1], sha256.as_py())))
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.values[a:b], pa.array(starts[a:b]), pa.array(counts[a:b]),
                         pa.ListArray.from_arrays(
                             pa.array(np.concatenate([[0], np.cumsum(counts[a:b])]), type=pa.int32()),
                             pa.array(ids.astype(np.int32)))],
                        names=["doc_id", "start", "n_tokens", "ids"])

    return (shards.join(starts, ["partition", "shard"])
            .select("start", "doc_ids", "n_tokens", "offsets", "frames", "dictionary_sha256")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids array<int>"))


def document_tokens(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents stored under ``doc_id``; only their frames are decompressed."""
    reader = _Reader(spark, path)
    found = (spark.read.schema(SHARDS).parquet(f"{path}/shards")
             .filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
             .select(F.posexplode("doc_ids").alias("at", "id"), "offsets", "frames",
                     "dictionary_sha256")
             .filter(F.col("id") == doc_id)
             .select(F.expr("substring(frames, int(offsets[at]) + 1, "
                            "int(offsets[at + 1] - offsets[at]))").alias("frame"),
                     "dictionary_sha256").collect())
    return [ids for row in found for ids in reader.ids(
        bytes(row["frame"]), np.array([0, len(row["frame"])]), row["dictionary_sha256"])]


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace the ``ids`` of ``read_tokens`` by ``ids_crc32``, the checksum of the ids as
    little-endian unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_encoder.cache_clear()
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(ids.value_lengths().to_numpy())
            crc = [zlib.crc32(values[end - n:end].tobytes())
                   for end, n in zip(ends, ids.value_lengths().to_numpy())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(crc, type=pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
