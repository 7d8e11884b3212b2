"""Packing tokenized documents into training sequences of a fixed size.

The number of sequences is the value of a configuration program: a configuration is a
set of piece lengths that fit into one sequence, and each length must be covered as
often as it occurs. The histogram of lengths has at most ``size`` entries however many
documents there are, so the program is solved on the driver; placing the pieces into
the planned sequences is arithmetic on their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import written
from cadenza.llm.tokens import byte_level_encoder

Plan = list[tuple[tuple[int, ...], int]]

# Steps of the multiplicative-weights method, and how hard it corrects uneven coverage.
STEPS = 1500
CORRECTION = 0.02
# Long pieces are priced above their share of a sequence: they have the fewest partners.
LONG_FIRST = 1.05
# Pieces of one length that are ranked together in a task.
RANKED_TOGETHER = 100_000


def dearest_fill(price: np.ndarray, size: int) -> Counter:
    """The multiset of lengths with the highest total price that fits into ``size``: an
    unbounded knapsack, solved for every capacity in turn."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    for room in range(1, size + 1):
        value = price[1:room + 1] + best[room - 1::-1]
        at = room - 1 - int(value[::-1].argmax())  # the longest of equally good ones
        best[room], choice[room] = value[at], at + 1
    fill, room = Counter(), size
    while room > 0 and price[choice[room]] > 0:
        fill[int(choice[room])] += 1
        room -= int(choice[room])
    return fill


def best_fit(left: np.ndarray, size: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that still has room; equal
    sequences are filled together, so the work depends on the histogram only."""
    open_: dict[int, Counter] = defaultdict(Counter)  # by room left: contents and how many
    for length in range(size, 0, -1):
        todo = int(left[length])
        while todo:
            room = next((r for r in range(length, size) if open_.get(r)), size)
            each = min(todo, room // length)
            content, copies = open_[room].popitem() if room < size else ((), todo // each)
            placed = min(copies, todo // each)
            if copies > placed:
                open_[room][content] += copies - placed
            open_[room - each * length][content + (length,) * each] += placed
            todo -= each * placed
    return [(content, n) for group in open_.values() for content, n in group.items()]


def plan_sequences(histogram: dict[int, int], size: int, steps: int = STEPS) -> Plan:
    """Contents of the sequences that hold every piece, with the number of copies of each.

    Every step prices the lengths, a length costing more the further its coverage lags
    behind, takes the dearest configuration at these prices, and uses it in whole copies
    as often as its scarcest length allows. What rounding leaves over is packed best fit,
    longest first.
    """
    wanted = np.zeros(size + 1, dtype=np.int64)
    for length, n in histogram.items():
        wanted[length] = n
    plan: Plan = [((size,), int(wanted[size]))] if wanted[size] else []
    left = wanted.copy()
    left[size] = 0
    share = (np.arange(size + 1) / size) ** LONG_FIRST
    for _ in range(steps):
        if not left.any():
            break
        lag = left / np.maximum(wanted, 1)
        mean = left.sum() / max(1, wanted[:size].sum())
        price = np.where(left > 0, share * np.exp(CORRECTION * (lag - mean)), 0.0)
        fill = dearest_fill(price, size)
        while short := [length for length, n in fill.items() if n > left[length]]:
            price[short] = 0.0
            fill = dearest_fill(price, size)
        if not fill:
            break
        copies = min(int(left[length]) // n for length, n in fill.items())
        plan.append((tuple(fill.elements()), copies))
        for length, n in fill.items():
            left[length] -= n * copies
    return plan + best_fit(left, size)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for batch in batches:
            rows = []
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(map(str_or_none, batch.column(1)))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = len(ids) % size or size
                for piece, end in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, end - (size if piece else first))
                    rows.append((doc_id, piece, start, end - start,
                                 zlib.crc32(ids[start:end].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type=kind) for column, kind in zip(
                    zip(*rows) if rows else [()] * 5,
                    (batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def str_or_none(value: pa.Scalar) -> str | None:
    return value.as_py()


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2
                   ) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``; other columns are ignored) into as few
    sequences of at most ``size`` tokens as the configuration program finds.

    A document is its token ids and ``end_id``. Documents longer than ``size`` are cut
    into full pieces, after a first one that takes the remainder. Returns per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is the end id alone. A repeated row is packed as often as it
    occurs. A null ``doc_id`` stays null. An empty table gives no rows.
    """
    pieces = written(token_pieces(docs, tokenizer, size, end_id), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, size)

    # Where the pieces of each length go: from which rank on, into which sequences.
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranked, sequence = Counter(), 0
    for content, copies in plan:
        offset = 0
        for length in content:
            places[length].append((ranked[length], sequence, offset))
            ranked[length] += copies
            offset += length
        sequence += copies
    lookup = {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
            for length in np.unique(lengths):
                here = lengths == length
                first, first_sequence, offset = lookup[int(length)]
                at = np.searchsorted(first, ranks[here], side="right") - 1
                sequences[here] = first_sequence[at] + ranks[here] - first[at]
                offsets[here] = offset[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences), pa.array(offsets)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    # Ranks among equal lengths: within hashed shares, after the counts of earlier shares.
    shares = max(64, sum(histogram.values()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (Window.partitionBy("length").orderBy("share")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
               .select("length", "share",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranks = (dealt.withColumn("position", F.row_number().over(within))
             .join(earlier, ["length", "share"])
             .select(*pieces.columns,
                     (F.col("earlier") + F.col("position") - 1).cast("long").alias("rank")))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranks.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
