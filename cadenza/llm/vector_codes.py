"""Compressing vectors to short codes: one codebook entry per part of the vector.

Every part of a vector is replaced by the number of the nearest entry in the codebook of its
position. All arithmetic is on whole numbers, so equal tables give equal codes however they
are divided among tasks. Entries are found through a small tree (a geometric near-neighbour
access tree): split points remember how near and how far the entries below every other split
point lie from them, and a vector's distance to one split point rules out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.tables import written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# A component x counts as floor(SCALE * x).
SCALE = 4096
# Largest whole component whose squared distances still add up within 64 bits.
LARGEST = 2 ** 25
# Split points of a tree node; nodes of up to as many entries are not divided.
SPLITS = 4


@dataclass
class Node:
    """Entries ``splits`` (numbers in the codebook), the subtree of each of them, and the least
    and greatest distance from split point i to the entries of subtree j, rounded outwards."""

    splits: np.ndarray
    children: list[Node | None]
    least: np.ndarray
    greatest: np.ndarray


def squared_distances(rows: np.ndarray, entry: np.ndarray) -> np.ndarray:
    difference = rows - entry
    return np.einsum("ij,ij->i", difference, difference)


def root_below(squares: np.ndarray) -> np.ndarray:
    """Whole numbers that are at most the square roots, and less than two below them."""
    return np.maximum(np.floor(np.sqrt(squares.astype(np.float64))).astype(np.int64) - 1, 0)


def root_above(squares: np.ndarray) -> np.ndarray:
    """Whole numbers that are at least the square roots, and less than three above them."""
    return np.ceil(np.sqrt(squares.astype(np.float64))).astype(np.int64) + 1


def build_tree(codebook: np.ndarray, members: np.ndarray | None = None) -> Node | None:
    """The tree over the entries ``members`` of a codebook (default: all)."""
    members = np.arange(len(codebook)) if members is None else members
    if not len(members):
        return None
    # Split points far from each other: each next one is the farthest from those chosen.
    splits = [members[0]]
    nearest = squared_distances(codebook[members], codebook[members[0]])
    while len(splits) < min(SPLITS, len(members)):
        nearest[np.isin(members, splits)] = -1
        splits.append(members[int(np.argmax(nearest))])
        nearest = np.minimum(nearest, squared_distances(codebook[members], codebook[splits[-1]]))
    splits = np.array(splits)
    rest = members[~np.isin(members, splits)]
    to_splits = np.array([squared_distances(codebook[rest], codebook[s]) for s in splits])
    owner = to_splits.argmin(axis=0)
    children, least, greatest = [], [], []
    for j in range(len(splits)):
        below = rest[owner == j]
        children.append(build_tree(codebook, below))
        squares = [squared_distances(codebook[below], codebook[s]) for s in splits]
        least.append([root_below(x).min(initial=LARGEST * LARGEST) for x in squares])
        greatest.append([root_above(x).max(initial=0) for x in squares])
    return Node(splits, children, np.array(least).T, np.array(greatest).T)


def nearest_entries(rows: np.ndarray, codebook: np.ndarray,
                    tree: Node | None) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each row, ties to the lower number.

    A subtree is passed over only if the triangle inequality puts all of it strictly farther
    away than the best entry so far; whoever could tie is compared in whole numbers."""
    best = np.full(len(rows), np.iinfo(np.int64).max)
    entry = np.zeros(len(rows), dtype=np.int64)

    def visit(node: Node | None, asking: np.ndarray) -> None:
        if node is None or not len(asking):
            return
        squares = np.array([squared_distances(rows[asking], codebook[s]) for s in node.splits])
        for number, square in zip(node.splits, squares):
            better = (square < best[asking]) | ((square == best[asking]) & (number < entry[asking]))
            best[asking[better]], entry[asking[better]] = square[better], number
        low, high = root_below(squares), root_above(squares)
        for j, child in enumerate(node.children):
            if child is None:
                continue
            reach = root_above(best[asking])
            beyond = ((low - node.greatest[:, j, None] > reach)
                      | (node.least[:, j, None] - high > reach)).any(axis=0)
            visit(child, asking[~beyond])

    visit(tree, np.arange(len(rows)))
    return entry, best


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: the rows with a usable vector, in whole numbers."""
    label = "label" if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    return (vectors.select("vec_id", label, F.col("embedding").cast("array<double>").alias("e"))
            .filter("size(e) > 0 and forall(e, x -> x is not null and abs(x) < double('infinity'))")
            .select("vec_id", "label",
                    F.transform("e", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if np.any(np.diff(column.offsets.to_numpy()) != width):
        raise ValueError(f"vectors of different lengths; the first one has {width} components")
    out = column.flatten().to_numpy().reshape(-1, width)
    if len(out) and max(-int(out.min()), int(out.max())) >= LARGEST:
        raise ValueError(f"vector components must lie within +-{LARGEST // SCALE}")
    return out


def _assigned(column: pa.Array, codebooks: np.ndarray, trees: list) -> Iterator[tuple]:
    """Per part: its rows, their entries and squared distances."""
    parts, _, width = codebooks.shape
    matrix = _matrix(column, parts * width)
    for part in range(parts):
        rows = matrix[:, part * width:(part + 1) * width]
        yield rows, *nearest_entries(rows, codebooks[part], trees[part])


def _next_codebooks(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay.

    Each task adds its parts up, so what is shuffled and collected is one row per entry."""
    trees = [build_tree(book) for book in codebooks]
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width), dtype=np.int64)
        counts = np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            for part, (vectors, entry, _) in enumerate(_assigned(batch.column(0), codebooks, trees)):
                np.add.at(sums, part * entries + entry, vectors)
                counts += np.bincount(part * entries + entry, minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(used.astype(np.int32)), "rows": pa.array(counts[used]),
            **{f"s{i}": pa.array(sums[used, i]) for i in range(width)}})

    names = [f"s{i}" for i in range(width)]
    totals = (rows.select("vector")
              .mapInArrow(add_up, "entry int, rows long, " + ", ".join(f"{n} long" for n in names))
              .groupBy("entry").agg(F.sum("rows"), *[F.sum(n) for n in names]))
    moved = codebooks.reshape(parts * entries, width).copy()
    for entry, count, *sums in totals.collect():  # at most one row per codebook entry
        moved[entry] = np.array(sums, dtype=np.int64) // count
    return moved.reshape(codebooks.shape)


def train_codebooks(rows: DataFrame) -> np.ndarray:
    """Codebooks of every part position, as an array (part, entry, component). They start as
    the parts of the vectors with the smallest ids and are moved ``ROUNDS`` times."""
    first = (rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES)
             .select("vector").collect())
    if not first:
        return np.zeros((PARTS, 0, 1), dtype=np.int64)
    width, rest = divmod(len(first[0].vector), PARTS)
    if rest:
        raise ValueError(f"vectors of {len(first[0].vector)} components have no {PARTS} equal parts")
    if any(len(row.vector) != width * PARTS for row in first):
        raise ValueError("vectors of different lengths")
    start = np.array([row.vector for row in first], dtype=np.int64)
    codebooks = np.ascontiguousarray(start.reshape(-1, PARTS, width).swapaxes(0, 1))
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(rows, codebooks)
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every row: two hex digits per part, and the squared
    distance between the vector and what its code stands for."""
    trees = [build_tree(book) for book in codebooks]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assigned(batch.column(2), codebooks, trees))
            digits = np.column_stack([entry for _, entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in digits]),
                 pa.array(sum(square for _, _, square in found))],
                names=["vec_id", "label", "code", "error"])

    schema = T.StructType([rows.schema["vec_id"], rows.schema["label"],
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return rows.select("vec_id", "label", "vector").mapInArrow(code, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable row of ``vectors``
    (``vec_id``, ``embedding``, and ``label`` if there is one).

    ``label_error`` is the error summed over all rows with the same label, null being a label.
    Rows whose vector is null, empty or holds a null or non-finite component are left out;
    rows that repeat an id are coded each, and rows without an id come last when codebooks are
    started. Fewer than 16 vectors give as many entries. An empty table gives no rows. Vectors
    of different lengths, of a length that 8 does not divide, or with components beyond
    +-8,192 raise an error. Other columns are ignored.
    """
    rows = written(whole_vectors(vectors), "whole-vectors")
    codebooks = train_codebooks(rows)
    coded = written(encode(rows, codebooks), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, coded["label"].eqNullSafe(totals["of"]))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
