"""Document quality from learned subword embeddings.

A document is the mean of the vectors of its words and of the character runs inside
them; a softmax layer over that mean gives the probability of good quality. Words and
runs share one hashed table of vectors. Training is numpy stochastic gradient descent over
a bounded sample of labelled documents; scoring needs one number per table row, since
the difference of the two softmax inputs is linear in the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import IS_BLANK, mix, slices, text_bytes, word_hashes, word_spans

# At most so many labelled documents are trained on: the first by a hash of their id.
TRAINING_DOCUMENTS = 4_000
TABLE_BITS = 18
VECTOR_SIZE = 8
RUN_LENGTHS = (3, 4)
REPEATED_WORD = 0  # the table row of a word that repeats its predecessor
EPOCHS = 5
RATE = 0.5

_CASED_BYTE = mix(np.arange(256, dtype=np.uint64), 1)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and character runs of many texts, and the text of each."""
    starts, ends, owner = word_spans(data, offsets)
    shift = np.uint64(64 - TABLE_BITS)
    words = word_hashes(data, starts, ends, _CASED_BYTE)
    # A word equal to the one before it is a feature of its own, whatever the word.
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    rows = [(words >> shift).astype(np.int32), np.full(len(again), REPEATED_WORD, dtype=np.int32)]
    owners = [owner, owner[again]]
    # Blanks count as the edge of a word: a run may begin or end with one, not span it.
    blank = IS_BLANK[data]
    plain = np.where(blank, np.uint8(32), data).astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for length in RUN_LENGTHS:
        n = len(data) - length + 1
        if n <= 0:
            continue
        packed = plain[:n].copy()
        keep = text[:n] == text[length - 1:]
        for j in range(1, length):
            packed |= plain[j:n + j] << np.uint32(8 * j)
            if j < length - 1:
                keep &= ~blank[j:n + j]
        packed = packed[keep] * np.uint32(2654435761) + np.uint32(length * 40503)
        packed = (packed ^ (packed >> np.uint32(15))) * np.uint32(2246822519)
        rows.append((packed >> np.uint32(32 - TABLE_BITS)).astype(np.int32))
        owners.append(text[:n][keep])
    return np.concatenate(rows), np.concatenate(owners)


@dataclass
class QualityModel:
    """``weights``: what each table row adds to the log-odds, before averaging."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text; without words, that of the labels."""
        data, offsets = text_bytes(texts)
        out = np.empty(len(texts))
        for first, last in slices(offsets):
            part = offsets[first:last + 1] - offsets[first]
            rows, owner = features(data[offsets[first]:offsets[last]], part)
            n = last - first
            total = np.bincount(owner, self.weights[rows], minlength=n)
            out[first:last] = total / np.maximum(1, np.bincount(owner, minlength=n)) + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit the vectors and the softmax layer, one document a step."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << TABLE_BITS, VECTOR_SIZE)).astype(np.float32) / VECTOR_SIZE
    layer = rng.normal(0, 0.5, (2, VECTOR_SIZE)).astype(np.float32)
    share = (sum(labels) + 1) / (len(labels) + 2)
    bias = np.log(np.array([1 - share, share]))
    data, offsets = text_bytes(pa.array(texts, type=pa.string()))
    seen = []
    for first, last in slices(offsets):
        rows, owner = features(data[offsets[first]:offsets[last]],
                               offsets[first:last + 1] - offsets[first])
        ends = np.cumsum(np.bincount(owner, minlength=last - first))
        for of_text in np.split(rows[np.argsort(owner, kind="stable")], ends[:-1]):
            found, count = np.unique(of_text, return_counts=True)
            seen.append((found, (count / max(1, count.sum())).astype(np.float32)))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(seen)):
            rows, share_of = seen[i]
            if not len(rows):
                continue
            mean = share_of @ vectors[rows]
            inputs = layer @ mean + bias
            error = np.exp(inputs - inputs.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # The vectors of a text share its gradient by how often each occurs, scaled so
            # that their mean moves by the learning rate however long the text is.
            change = (error @ layer * (rate / (share_of @ share_of))).astype(np.float32)
            layer -= (rate * np.outer(error, mean)).astype(np.float32)
            vectors[rows] -= share_of[:, None] * change
            bias = bias - 0.01 * rate * error
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32),
                        float(bias[1] - bias[0]))


def held_out(doc_id: F.Column) -> F.Column:
    """The fifth of the documents that no model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from the labelled documents that are not held out, at most
    ``TRAINING_DOCUMENTS`` of them. Null labels and ids are ignored. Without any labelled
    document every text scores one half."""
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))),
                       key=lambda row: (row[0], row[1] or ""))
        model = train([text for _, text, _ in known], [label for *_, label in known])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])],
                                         names=["weights", "bias"])

    # One task learns from the bounded sample, so that only the weights reach the driver.
    found = rows.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if found is None:
        return train([], [])
    return QualityModel(np.frombuffer(found["weights"], dtype=np.float32), found["bias"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``: the probability, from the whole
    text, that it is of good quality. Null and empty texts get the share of good labels,
    repeated rows equal scores, and an empty table no rows. Other columns are not read."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(batch.column(1)))],
                names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs``, whole and unchanged, whose text scores at least ``least``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(good, docs.schema)
