"""Predictive models of customer behaviour, trained with Spark ML.

Features come from :func:`cadenza.plans.models.features.customer_history`,
computed only from invoices before a cut-off, so a model never sees the period
it predicts. Every churn score comes from a model that did not learn from the
customer it scores. The spend forecast is judged on a held-out period instead: it
learns from one horizon and is checked on the next.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from cadenza.operators.ranking import rank_within
from cadenza.plans.customers import as_of_date
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.store import Store

CHURN_CUTOFF = dt.datetime(2020, 7, 1)


def _scaled_features(columns: list[str]) -> list:
    return [VectorAssembler(inputCols=columns, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True)]


# Spend features that keep the same meaning at any cut-off: windowed counts and
# rates. Cumulative ones (lifetime spend, tenure) drift upward as history grows,
# so a model trained a horizon ago would see every customer as out of range.
STATIONARY = ("recency_days", "invoices_90d", "invoices_180d", "invoices_365d", "spend_365d",
              "avg_order", "lines_per_invoice", "has_company")


def _horizon_start(end: Column, months: int) -> Column:
    return F.add_months(end.cast("date"), -months).cast("timestamp_ntz")


# Tenure, frequency and spend, as customers are grouped by them.
HABITS = ("tenure_days", "log_invoices", "log_spend", "avg_order", "invoices_365d")


# Similar items kept per item. A customer's candidates grow with what they own, not with the
# catalogue.
SIMILAR = 100
# Items of users that one task finds new ones for, each with a list of similar items.
OWNED_ROWS = 400_000


def _with_packed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item with its similar ones, in ascending order, and their shares as bytes."""
    for batch in batches:
        packed = []
        for similar, shares in zip(batch.column(1), batch.column(2)):
            steps = np.diff(similar.values.to_numpy(), prepend=0)
            # Steps are small: with equal places of all numbers together, most bytes are zero.
            packed.append(zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes()
                                        + shares.values.to_numpy().tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, type=pa.binary())],
                                         names=["item", "offers"])


def _unpacked(offers: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The similar items and shares of one packed list; none for an item without any."""
    data = np.frombuffer(zlib.decompress(offers) if offers else b"", dtype=np.uint8)
    n = len(data) // 16
    steps = np.ascontiguousarray(data[:8 * n].reshape(8, n).T).reshape(-1).view(np.int64)
    return np.cumsum(steps), np.frombuffer(data[8 * n:].tobytes(), dtype=np.float64)


def _best_new(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best items of every user, from rows in the order of users: ``user``, an item they
    own, and the packed list of items similar to it."""
    empty = np.empty(0, dtype=np.int64)
    users, items, scores = empty, empty, np.empty(0)  # of the user whose rows may go on

    def best(users: np.ndarray, items: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        new = np.isfinite(scores)
        users, items, scores = users[new], items[new], scores[new]
        order = np.lexsort((items, -scores, users))
        users, items, scores = users[order], items[order], scores[order]
        rank = np.arange(len(users)) - np.searchsorted(users, users) + 1
        top = rank <= k
        return pa.RecordBatch.from_arrays(
            [pa.array(users[top]), pa.array(rank[top].astype(np.int32)), pa.array(items[top]),
             pa.array(scores[top])], names=["user", "rank", "item", "score"])

    for batch in batches:
        if not batch.num_rows:
            continue
        owners, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        similar, shares = zip(*map(_unpacked, batch.column(2).to_pylist()))
        # What a user owns already never becomes finite again.
        users = np.concatenate([users, np.repeat(owners, list(map(len, similar))), owners])
        items = np.concatenate([items, *similar, own])
        scores = np.concatenate([scores, *shares, np.full(len(own), -np.inf)])
        order = np.lexsort((items, users))
        users, items, scores = users[order], items[order], scores[order]
        first = np.flatnonzero(np.append(True, (np.diff(users) != 0) | (np.diff(items) != 0)))
        users, items, scores = users[first], items[first], np.add.reduceat(scores, first)
        done = np.searchsorted(users, owners[-1])
        yield best(users[:done], items[:done], scores[:done])
        users, items, scores = users[done:], items[done:], scores[done:]
    yield best(users, items, scores)
