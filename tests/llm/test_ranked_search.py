"""Ranked search against its SQL statement and plain Python, on small tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from importlib import resources

import pytest

from cadenza.llm import ranked_search
from tests.oracle import assert_same_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, rank int"
ITEMS = "item_id string, text string, score int"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))


def plain_search(items: dict, docs: list[tuple], k: int) -> dict:
    """{item: [(doc, score), ...]} by scoring every document for every item."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 75 + (25 * c.total() * n_docs) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            scores.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:k] if s]
    return {item: found for item, found in out.items() if found}


def found(result) -> dict:
    out: dict = {}
    for r in result.orderBy("item_id", "rank").collect():
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(out[r.item_id])
    return out


@pytest.mark.parametrize("bundle,block", [(256, 10_000), (3, 30)])
def test_best_documents_equal_plain_scoring(spark, monkeypatch, bundle, block):
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", bundle)
    monkeypatch.setattr(ranked_search, "BLOCK_ROWS", block)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcÄéß数1", k=rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "-", "\n"])
                             for w in rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.choice([3, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)]  # equal texts tie
    docs += [(2000, None), (2001, ""), (2002, " ?! "), (2003, "the " * 70_000), (3, docs[3][1])]
    items = {f"i{i}": text(rng.choice([1, 8, 40])) for i in range(12)}
    items |= {"null": None, "empty": "", "unknown": "zzzz", "long": docs[3][1] * 3}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs] + [(None, "a b", "x", 1)], DOCS)
    questions = spark.createDataFrame([(*i, 1) for i in items.items()] + [(None, "a", 1)], ITEMS)
    got = found(ranked_search.ranked_search(questions, table.repartition(3), k=20))
    assert got == plain_search(items, docs, 20)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], DOCS)
    items = spark.createDataFrame([("i", "a", 1)], ITEMS)
    assert ranked_search.ranked_search(items.limit(0), docs).isEmpty()
    assert ranked_search.ranked_search(items, docs.limit(0)).isEmpty()
    assert ranked_search.ranked_search(items, docs.limit(1)).count() == 1


def test_stored_documents_equal_the_statement(spark, sf001):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    statement = resources.files("cadenza.llm").joinpath("ranked_search.sql").read_text()
    assert_same_rows(ranked_search.ranked_search(read("benchmark"), read("documents")),
                     statement, sf001)
