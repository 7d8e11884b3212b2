"""Exact top-k search over vectors of whole numbers, with bounds from segment statistics.

A vector is divided into segments, and only the mean and the deviation of each are
compared: the inner product of two segments of n components is at most
n * (mean * mean + deviation * deviation). With the lengths of both vectors that bounds
their distance from below. Candidates are bounded with few long segments first, then with
shorter ones; whoever can still be among the best is measured exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.vector_blocks import best_of, top_matches, usable

SEGMENTS = (4, 16)
# Relative allowance for the rounding of means and deviations.
ROUNDING = 1e-9


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that the inner product of two rows
    of the result bounds the inner product of the vectors from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([part.shape[1] for part in parts])
    return np.hstack([np.column_stack([part.mean(axis=1) for part in parts]) * scale,
                      np.column_stack([part.std(axis=1) for part in parts]) * scale])


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query, its own row left out."""
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    slack = ROUNDING * np.abs(queries).max(initial=1) * np.abs(vectors).max(initial=1) * (
        vectors.shape[1])
    coarsest = levels[0][0] @ levels[0][1].T
    out = []
    for row, query in enumerate(queries):
        left, least = np.flatnonzero(ids != query_ids[row]), -np.inf
        for level, (of_queries, of_vectors) in enumerate(levels):
            if len(left) <= k:
                break
            bound = slack + (of_vectors[left] @ of_queries[row] if level else coarsest[row, left])
            # The exact scores of the k most promising show what the others must reach.
            promising = left[np.argpartition(bound, len(bound) - k)[len(bound) - k:]]
            least = max(least, (vectors[promising] @ query).min())
            left = left[bound >= least]
        exact = vectors[left] @ query
        chosen = best_of(exact, ids[left], k)
        out.append((np.full(len(chosen), query_ids[row]), ids[left][chosen],
                    exact[chosen].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*out))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for
    every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` chooses, each
    component x counting as floor(``scale`` * x).

    Scores are exact up to 2**53. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without an id or with another vector length than
    most; zero vectors do. Ties go to the smaller id. Rows that repeat an id are candidates
    each, but not for a query of that id. An empty table gives no rows. Other columns are
    ignored.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = usable(vectors).withColumn("vector", whole)
    return top_matches(rows, is_query, k, search_shard, score_type="long")
