"""Vector codes against plain Python over small tables made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cadenza.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(rows: list[tuple]) -> tuple[dict[int, tuple], str]:
    """(code, error, label error) by id, and the codebooks' digest, with loops over Python ints."""
    kept = [(i, [math.floor(float(np.float32(x)) * 4096) for x in v], label)
            for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(8)]
    books = [list(book) for book in zip(*[cut(v) for _, v, _ in sorted(kept)[:16]])]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i)
                   for i, entry in enumerate(book))

    for _ in range(6):
        groups: dict[tuple, list] = {}
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                groups.setdefault((p, nearest(part, books[p])[1]), []).append(part)
        for (p, i), parts in groups.items():
            books[p][i] = [sum(c) // len(parts) for c in zip(*parts)]
    found = {i: ([nearest(part, books[p]) for p, part in enumerate(cut(v))], label)
             for i, v, label in kept}
    errors: dict = {}
    for near, label in found.values():
        errors[label] = errors.get(label, 0) + sum(d for d, _ in near)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), errors[label])
             for i, (near, label) in found.items()}, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_plain_python(spark, n):
    rng = random.Random(n)
    made = [(i * 3 % 1009, [rng.gauss(i % 5, 0.3) for _ in range(24)], i % 3 or None)
            for i in range(n)]
    made += [(2000 + i, made[i][1], 1) for i in range(4)]  # equal vectors
    made += [(3000, [0.0] * 24, 2)]
    odd = [(4000, None, 1), (4001, [], 1), (4002, [None] * 24, 1),
           (4003, [float("nan")] * 24, 1), (4004, [1.0] * 23 + [float("inf")], 1)]
    table = spark.createDataFrame([(*row, "x", 7) for row in made + odd], SCHEMA).repartition(3)
    wanted, digest = plain_codes(made + odd)
    got = vector_codes.compressed_vectors(table).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == wanted
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_tree_finds_the_nearest_entry_and_passes_over_subtrees(monkeypatch):
    rng = np.random.default_rng(3)
    codebook = rng.integers(-5, 5, (16, 2)) * np.array([1000, 1])
    codebook[9] = codebook[4]
    rows = rng.integers(-6, 6, (3000, 2)) * np.array([1000, 1])
    distances = ((rows[:, None] - codebook[None]) ** 2).sum(axis=2)
    measured = []
    plain = vector_codes.squared_distances

    def counting(some, entry):
        measured.append(len(some))
        return plain(some, entry)

    tree = vector_codes.build_tree(codebook)
    monkeypatch.setattr(vector_codes, "squared_distances", counting)
    entry, square = vector_codes.nearest_entries(rows, codebook, tree)
    assert (entry == distances.argmin(axis=1)).all() and (square == distances.min(axis=1)).all()
    assert sum(measured) < 0.8 * distances.size


def test_repeated_ids_missing_ids_and_no_rows(spark):
    vector = [0.5] * 8
    rows = [(1, vector, None), (1, vector, None), (None, vector, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_codes.compressed_vectors(table)
    assert [r.error for r in got.collect()] == [0, 0, 0]
    assert vector_codes.compressed_vectors(table.limit(0)).isEmpty()
    assert vector_codes.compressed_vectors(table.drop("label")).count() == 3


def test_unequal_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 16)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="lengths"):
        vector_codes.compressed_vectors(table).collect()
