"""Term fingerprints: the lexicon and the edits against plain Python, and what likeness tells."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cadenza.llm import term_fingerprints as T

SCHEMA = "doc_id long, text string, next_id int, prints string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts with copies and odd rows, made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeéñ数", k=rng.randint(2, 6))) for _ in range(3000)]
    weights = [1 / (i + 3) for i in range(3000)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([12, 80, 400, 3000])))
             for _ in range(150)]
    texts += texts[:5] + ["", None, "?!", "unheardof", "two Words", texts[9].upper() + "!"]
    order = rng.sample(range(0, 5000, 7), len(texts))
    return list(zip(order, texts, [1] * len(texts), ["x"] * len(texts)))


@pytest.fixture(scope="module")
def report(spark, rows):
    made = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return {r.doc_id: r for r in T.edit_report(made).collect()}


def test_edits_equal_plain_python(rows, report):
    ordered = sorted(rows, reverse=True)
    assert len(report) == len(rows)
    for (i, text, *_), (_, after, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert report[i].n_chars == len(text)
        assert report[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_lexicon_holds_the_terms_of_the_band(spark, rows, monkeypatch):
    monkeypatch.setattr(T, "LEAST_COMMON", 0.05)
    monkeypatch.setattr(T, "MOST_COMMON", 0.3)
    found = T.lexicon(spark.createDataFrame(rows, SCHEMA))
    split = lambda t: set(re.split(r"[\s!-/:-@\[-`{-~]+", (t or "").lower())) - {""}
    held = Counter(w for _, text, *_ in rows for w in split(text))
    wanted = [w for w, n in held.items() if 0.05 * len(rows) <= n <= 0.3 * len(rows)]
    hashes = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in wanted]
    assert 0 < len(wanted) < len(held)
    assert sorted(found) == sorted(np.array(hashes, dtype=np.uint64).view(np.int64).tolist())


def test_likeness_tells_edited_texts_from_others(rows, report):
    first: dict = {}
    for i, text, *_ in rows:
        assert report[i].fingerprint == report[first.setdefault(text, i)].fingerprint
    long_ones = [report[i] for i, text, *_ in rows if len(text or "") > 300]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in report.values())
    assert np.mean([r.near_edited > r.near_next for r in long_ones]) > 0.9
    assert len({r.fingerprint for r in long_ones}) > 0.9 * len({text for _, text, *_ in rows if len(text or "") > 300})


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f"
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (5, "x")], "doc_id long, text string")
    got = sorted(T.edit_report(table).select("doc_id", "n_chars", "edited_sha256").collect(), key=str)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert [tuple(r) for r in got] == [(1, 11, digest("a b c x")), (1, 11, digest("a b c x")),
                                      (5, 1, digest("x")), (None, 11, digest("a b c "))]
    assert T.edit_report(table.limit(0)).isEmpty()
    alone = T.edit_report(table.filter("doc_id = 5")).first()
    assert alone.near_next == alone.near_edited == 1


def test_likeness_of_equal_and_of_unlike_fingerprints(spark):
    texts = spark.createDataFrame([("a b c", "C, b; a"), ("a b c", "x y"), ("x", "y"), (None, "")],
                                  "one string, other string")
    known = [xxhash.xxh64(w.encode(), seed=42).intdigest() for w in "abc"]
    terms = np.array(known, dtype=np.uint64).view(np.int64).tolist()
    alike = T.likeness(T.fingerprint("one", terms), T.fingerprint("other", terms))
    assert [r[0] for r in texts.select(alike).collect()] == [1, 0, 0, 1]
