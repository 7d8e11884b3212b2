"""Vector searches against brute force over small tables made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import segment_search, vantage_trees, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, shard int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    made = rng.normal(size=(600, 12)).astype(np.float32)
    made[50:90] = made[50]  # equal vectors
    made[7] = 0
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(1000, None, 1), (1020, [None] * 12, 1), (1040, [float("nan")] * 12, 1),
           (1060, [float("inf")] * 12, 1), (1080, [1.0], 1), (None, [1.0] * 12, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)


def best(scores: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[int]:
    others = ids != query
    return ids[others][np.lexsort((ids[others], -scores[others]))][:k].tolist()


def found(result) -> dict[int, list[int]]:
    out: dict[int, list[int]] = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_exact_top_k(spark, table, vectors):
    whole = np.floor(vectors.astype(float) * 64)
    got = found(segment_search.exact_top_k(table, F.col("vec_id") % 20 == 0))
    assert got == {q: best(whole @ whole[q], np.arange(600), q, 20) for q in range(0, 600, 20)}
    assert segment_search.exact_top_k(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_blocks_meet_shards_without_pairs_of_them_as_rows(monkeypatch, table, vectors):
    monkeypatch.setattr(vector_blocks, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 7)
    whole = np.floor(vectors.astype(float) * 64)
    result = segment_search.exact_top_k(table, F.col("vec_id") % 20 == 0)
    assert found(result) == {q: best(whole @ whole[q], np.arange(600), q, 20) for q in range(0, 600, 20)}
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()


def test_every_row_as_a_query_gets_its_nearest():
    rng = np.random.default_rng(6)
    rows, ids = rng.normal(size=(700, 6)), np.arange(700)
    query_ids, near, _ = vantage_trees.search_shard(ids, rows, ids, rows, 20, factor=1.0)
    for q in ids:
        assert near[query_ids == q].tolist() == best((rows * rows[q]).sum(axis=1), ids, q, 20)


def test_nearest_neighbours(spark, table, vectors):
    real, ids = vectors.astype(float), np.delete(np.arange(600), 7)
    wanted = {q: best((real[ids] * real[q]).sum(axis=1), ids, q, 20) for q in range(0, 600, 20)}
    query = F.col("vec_id") % 20 == 0
    assert found(vantage_trees.nearest_neighbours(table, query, factor=1.0)) == wanted
    near = found(vantage_trees.nearest_neighbours(table, query))
    assert np.mean([len(set(near[q]) & set(wanted[q])) / 20 for q in wanted]) >= 0.9
    assert vantage_trees.nearest_neighbours(table.limit(0), query).isEmpty()
