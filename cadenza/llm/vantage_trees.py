"""Approximate nearest neighbours by inner product, with one vantage-point tree per shard.

Vectors of a shard get one more component that makes all of them equally long; then the
largest inner product is the smallest distance, and the triangle inequality holds. A
subtree whose distances to its vantage point lie between ``low`` and ``high`` has nothing
nearer to a query at distance d than max(low - d, d - high). It is skipped when that
bound exceeds ``factor`` times the query's k-th distance so far: factor one is exact,
smaller factors skip more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from cadenza.llm.vector_blocks import best_of, top_matches, usable

FACTOR = 0.8
LEAF_ROWS = 128
# Inner products by matrix multiplication differ in the last digits; candidates this near to
# the k-th are measured again, one way for all.
ROUNDING = 1e-9


class VantageTree:
    """A tree over the rows of ``points``; ``children`` of a node are (low, high, node)."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._node(np.arange(len(points)))

    def _node(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF_ROWS:
            return rows, None, ()
        vantage = self.points[rows[len(rows) // 2]]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        halves = np.array_split(order, 2)
        return rows, vantage, tuple(
            (distance[half[0]], distance[half[-1]], self._node(rows[half])) for half in halves)


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int, factor: float = FACTOR
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates found for each query, its own row left out."""
    length = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(length.max() - length)])
    tree = VantageTree(points)
    aims = np.column_stack([queries, np.zeros(len(queries))])
    constant = np.einsum("ij,ij->i", queries, queries) + length.max()
    scores = np.full((len(queries), len(ids)), -np.inf)
    best = np.full((len(queries), k), -np.inf)
    looked = np.zeros((len(queries), len(ids)), dtype=bool)  # by the first row of a leaf

    def look(rows: np.ndarray, active: np.ndarray) -> None:
        active = active[~looked[active, rows[0]]]
        looked[active, rows[0]] = True
        found = queries[active] @ vectors[rows].T
        found[query_ids[active][:, None] == ids[rows][None, :]] = -np.inf
        scores[np.ix_(active, rows)] = found
        best[active] = np.partition(np.hstack([best[active], found]), -k, axis=1)[:, -k:]

    def visit(node: tuple, active: np.ndarray, nearest_only: bool) -> None:
        rows, vantage, children = node
        if not len(active):
            return
        if vantage is None:
            look(rows, active)
            return
        distance = np.linalg.norm(aims[active] - vantage, axis=1)
        bounds = np.stack([np.maximum(low - distance, distance - high)
                           for low, high, _ in children])
        for number, (_, _, child) in enumerate(children):
            if nearest_only:
                chosen = bounds.argmin(axis=0) == number
            else:
                kth = np.sqrt(np.maximum(0, constant[active] - 2 * best[active].min(axis=1)))
                chosen = bounds[number] <= factor * kth + ROUNDING
            visit(child, active[chosen], nearest_only)

    everyone = np.arange(len(queries))
    visit(tree.root, everyone, True)  # the nearest leaf first, for a good k-th distance
    visit(tree.root, everyone, False)

    out = []
    for row in range(len(queries)):
        near = np.flatnonzero(scores[row] >= max(best[row].min() - ROUNDING * max(
            1.0, constant[row]), np.finfo(float).min))
        exact = (vectors[near] * queries[row]).sum(axis=1)
        chosen = best_of(exact, ids[near], k)
        out.append((np.full(len(chosen), query_ids[row]), ids[near][chosen], exact[chosen]))
    return tuple(np.concatenate(column) for column in zip(*out))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       factor: float = FACTOR) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product
    found for every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` chooses.

    Vectors that are null, zero or hold a null or non-finite component take no part, nor do
    rows without an id or with another vector length than most. Equal vectors are ranked by
    id. Rows that repeat an id are candidates each, but not for a query of that id. An empty
    table gives no rows. Other columns are ignored.
    """
    rows = usable(vectors).filter("exists(vector, x -> x <> 0)")

    def search(*block: object) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_shard(*block, factor=factor)

    return top_matches(rows, is_query, k, search)
