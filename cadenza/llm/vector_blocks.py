"""Searching many query vectors against all vectors, block by block.

Both sides are packed into rows that hold thousands of vectors each. Every block of queries
meets every shard of candidates once, each task returns the best of its shard, and the
best of the shards are merged per query. No pair of vectors becomes a row, and no pair of
blocks either: a task reads a shard once and then the blocks of queries one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024

# (query ids, queries, candidate ids, candidates, k) -> (query ids, candidate ids, scores)
Search = Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be searched: an id, and a vector of finite
    doubles. Vectors of another length than most are left out; they compare with none."""
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .filter("vec_id is not null and size(vector) > 0 and forall(vector, "
                    "x -> x is not null and abs(x) < double('infinity'))"))
    usual = (rows.groupBy(F.size("vector").alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    return rows.filter(F.size("vector") == (usual["n"] if usual else 0))


def packed(rows: DataFrame, blocks: int, name: str) -> DataFrame:
    """The vectors in ``blocks`` rows of about equal size, numbered in column ``name``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy().astype("<i8"))
            vectors.append(batch.column(1).flatten().to_numpy().astype("<f8"))
        if ids and sum(map(len, ids)):
            yield pa.RecordBatch.from_pydict({
                name: pa.array([TaskContext.get().partitionId()], type=pa.int32()),
                f"{name}_ids": [np.concatenate(ids).tobytes()],
                f"{name}_vectors": [np.concatenate(vectors).tobytes()]})

    return (rows.repartition(blocks)
            .mapInArrow(pack, f"{name} int, {name}_ids binary, {name}_vectors binary"))


def top_matches(rows: DataFrame, is_query: Column, k: int, search: Search,
                score_type: str = "double") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``rows`` (``vec_id, vector``)
    chosen by ``is_query``, its ``k`` best other rows by ``search``; ties go to the
    smaller id. Fewer than ``k`` candidates give fewer rows."""
    total = rows.count()
    queries = rows.filter(is_query)
    shards = max(1, -(-total // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = ids = vectors = None
        for batch in batches:
            for row in range(batch.num_rows):
                shard, asks, row_ids, row_vectors = (column[row].as_py() for column in batch.columns)
                row_ids = np.frombuffer(row_ids, dtype="<i8")
                row_vectors = np.frombuffer(row_vectors).reshape(len(row_ids), -1)
                if not asks:
                    held, ids, vectors = shard, row_ids, row_vectors
                elif shard == held:
                    found = search(row_ids, row_vectors, ids, vectors, k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found],
                                                     names=["query_id", "vec_id", "score"])

    candidates = packed(rows, shards, "shard").select(
        "shard", F.lit(False).alias("asks"), "shard_ids", "shard_vectors")
    asked = packed(queries, blocks, "block").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.lit(True), "block_ids", "block_vectors")
    met = (candidates.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
           .mapInArrow(match, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]
