"""Ranked lexical search: for each of many short texts, the documents that share its terms.

The index is divided by term among a few owners, from rare terms to frequent ones. Items
travel through the owners in bundles: with every block of documents a bundle carries the
scores found so far, each owner adds what its terms contribute, and hands the bundle on.
A document leaves a bundle as soon as the terms still to come can't lift it among the best.
All scores are whole numbers, so the order of the owners never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cadenza.llm.tables import written
from cadenza.llm.words import FOLDED_BYTE, slices, text_bytes, word_hashes

# An owner's terms are in at least one of so many documents; the first one takes all rarer ones.
OWNER_STARTS = (None, 64, 8)
BUNDLE_ITEMS = 256
BLOCK_ROWS = 10_000
# Terms that no item holds are dropped early by a filter of this many bits.
FILTER_BITS = 1 << 20
# Contribution of a term with weight 1: SHARE * tf div (1000 * tf + 12 * m), m at least LEAST_M.
SHARE, LEAST_M = 1_000_000_000, 75

# Digits, letters and everything beyond ASCII belong to terms.
IN_TERM = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                                   *range(0x80, 0x100)])


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a string array: the number of the slice's first text, and the hash and
    text number (from there) of every term. Terms are told apart by 64-bit hashes."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = IN_TERM[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[edges] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        owner = np.searchsorted(edges, starts, side="right") - 1
        yield first, word_hashes(part, starts, ends, FOLDED_BYTE), owner


def counted(keys: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays in ascending order, and how often each occurs."""
    order = np.lexsort((more, keys))
    keys, more = keys[order], more[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])
    at = np.flatnonzero(first)
    return keys[at], more[at], np.diff(np.append(at, len(keys)))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term, times``: the terms of every item and how often it holds them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, owner in terms_of(batch.column(1)):
                owner, terms, times = counted(owner, hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owner)), pa.array(terms), pa.array(times)],
                    names=["item_id", "term", "times"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term long, times long")


def posting_lists(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """The index of ``docs`` in blocks of up to BLOCK_ROWS documents.

    For each block one row per term that passes the filter ``wanted``: ``places`` (numbers of
    the documents in the block) and ``tfs``, as packed arrays. One more row, with a null term,
    has the ``ids`` and the ``lengths`` (terms with repeats) of all documents of the block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, names = 0, ["block", "term", "df", "most", "places", "tfs", "ids", "lengths"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * 4
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                lengths = np.zeros(batch.num_rows, dtype=np.int64)
                found = []
                for first, hashes, owner in terms_of(batch.column(1)):
                    lengths += np.bincount(first + owner, minlength=batch.num_rows)
                    keep = wanted[hashes % np.uint64(FILTER_BITS)]
                    found.append(counted(hashes[keep].view(np.int64), first + owner[keep]))
                terms, places, tfs = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(terms, kind="stable")
                terms, places, tfs = terms[order], places[order].astype("<u2"), tfs[order].astype("<u4")
                at = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
                ends = np.append(at[1:], len(terms))
                block = (TaskContext.get().partitionId() << 32) + number
                number += 1
                ids = batch.column(0).to_numpy().astype("<i8").tobytes()
                rows = [(block, None, int((lengths > 0).sum()), int(lengths.sum()), None, None, ids,
                         lengths.astype("<i8").tobytes())]
                rows += [(block, int(terms[a]), int(b - a), int(tfs[a:b].max()),
                          places[a:b].tobytes(), tfs[a:b].tobytes(), None, None)
                         for a, b in zip(at, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind
                                                  in zip(zip(*rows), types)], names=names)

    return (docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(index, "block long, term long, df long, most long, places binary, "
                               "tfs binary, ids binary, lengths binary"))


def weighted_terms(terms: DataFrame, lists: DataFrame, documents: int) -> DataFrame:
    """``item_id, term, weight, owner, bound``: what a posting counts for an item, the owner of
    the term, and the most that one document can gain from it. Terms without postings go."""
    found = (lists.filter("term is not null").groupBy("term")
             .agg(F.sum("df").cast("double").alias("df"), F.max("most").alias("most")))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") * rarer >= documents).cast("int") for rarer in OWNER_STARTS[1:])
    share = F.expr(f"({SHARE} * most) div (1000 * most + 12 * {LEAST_M})")
    return (terms.join(found, "term").withColumn("weight", weight * F.col("times"))
            .select("item_id", "term", "weight", owner.alias("owner"),
                    (F.col("weight") * share).alias("bound")))


def _bundles(terms: DataFrame, weighted: DataFrame) -> tuple[int, DataFrame, DataFrame]:
    """The number of bundles, ``item_id, bundle, item`` with the items of each bundle numbered
    from 0, and per bundle ``gains``: for every owner and item the most that the owners after
    that one can add to a document."""
    names = terms.select("item_id").distinct()
    number = max(1, -(-names.count() // BUNDLE_ITEMS))
    by_id = Window.partitionBy("bundle").orderBy("item_id")
    items = written(names.withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(number)))
                    .withColumn("item", F.row_number().over(by_id) - 1), "item-bundles")
    later = [F.coalesce(F.sum(F.when(F.col("owner") > s, F.col("bound"))), F.lit(0))
             for s in range(len(OWNER_STARTS))]
    gains = (items.join(weighted, "item_id", "left").groupBy("bundle", "item")
             .agg(*[gain.alias(f"g{s}") for s, gain in enumerate(later)])
             .groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct(
                 "item", *[f"g{s}" for s in range(len(later))]))).alias("all")))
    return number, items, gains.select("bundle", F.array(*[
        F.col(f"all.g{s}") for s in range(len(later))]).alias("gains"))


STATE = pa.schema([("bundle", pa.int64()), ("block", pa.int64()),
                   ("gains", pa.list_(pa.list_(pa.int64()))),
                   *[(name, pa.binary()) for name in ("ids", "lengths", "who", "places", "scores")]])


def add_terms(state: pa.Table, lists: pa.Table, documents: int, length: int, k: int) -> pa.Table:
    """What an owner does with one bundle and one block: add the contributions of its terms,
    then keep the documents that can still be among the ``k`` best of an item."""
    row = state.to_pylist()[0]
    lengths, gains = np.frombuffer(row["lengths"], "<i8"), np.array(row["gains"][0])
    m = LEAST_M + (25 * lengths * documents) // length
    scores = np.zeros((len(gains), len(lengths)), dtype=np.int64)
    if row["scores"]:
        scores[np.frombuffer(row["who"], "<u2"), np.frombuffer(row["places"], "<u2")] = (
            np.frombuffer(row["scores"], "<i8"))
    for term in lists.to_pylist():
        places = np.frombuffer(term["places"], "<u2")
        tfs = np.frombuffer(term["tfs"], "<u4").astype(np.int64)
        share = (SHARE * tfs) // (1000 * tfs + 12 * m[places])
        for item, weight in zip(term["who"], term["weights"]):
            scores[item, places] += weight * share
    keep = scores > 0
    if len(lengths) > k:
        # Whoever is dropped stays below the k-th best of its block whatever is still added;
        # if a later owner meets it again, it starts from 0 and stays below all the more.
        kth = np.partition(scores, len(lengths) - k, axis=1)[:, len(lengths) - k]
        keep &= scores >= (kth - gains)[:, None]
    who, places = np.nonzero(keep)
    row |= {"gains": row["gains"][1:], "who": who.astype("<u2").tobytes(),
            "places": places.astype("<u2").tobytes(), "scores": scores[who, places].tobytes()}
    return pa.Table.from_pylist([row], schema=STATE)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents left in each bundle, as ``bundle, item, doc_id, score``."""
    for batch in batches:
        for row in batch.to_pylist():
            who = np.frombuffer(row["who"], "<u2").astype(np.int32)
            ids = np.frombuffer(row["ids"], "<i8")[np.frombuffer(row["places"], "<u2")]
            yield pa.RecordBatch.from_pydict({
                "bundle": pa.array(np.full(len(who), row["bundle"])), "item": pa.array(who),
                "doc_id": pa.array(ids), "score": pa.array(np.frombuffer(row["scores"], "<i8"))})


def ranked_search(items: DataFrame, docs: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` rows of ``docs`` (``doc_id``, ``text``) that
    score highest for every row of ``items`` (``item_id``, ``text``), equal scores by ``doc_id``.

    Terms are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
    lower-cased. A term of weight w that a document of length-dependent norm m holds tf times
    adds w * (10^9 tf div (1000 tf + 12 m)) for each time the item holds it. Documents with a
    score of 0 are not listed, so an item may have fewer than ``k`` rows, or none.

    A null text has no terms. Documents and items without an id take no part. Repeated rows of
    ``docs`` are documents each; rows of ``items`` that repeat an id form one item with all
    their terms. If either table is empty, there are no rows. Other columns are ignored.
    """
    terms = written(item_terms(items.filter("item_id is not null"))
                    .groupBy("item_id", "term").agg(F.sum("times").alias("times")), "item-terms")
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    bits = terms.select(F.pmod("term", F.lit(FILTER_BITS)).cast("int")).distinct()
    wanted[[bit for bit, in bits.collect()]] = True  # at most FILTER_BITS numbers
    lists = written(posting_lists(docs, wanted), "posting-lists")
    documents, length = lists.filter("term is null").agg(
        F.coalesce(F.sum("df"), F.lit(0)), F.coalesce(F.sum("most"), F.lit(0))).first()

    weighted = written(weighted_terms(terms, lists, documents), "weighted-terms")
    number, numbered, gains = _bundles(terms, weighted)
    state = (lists.filter("term is null")
             .withColumn("bundle", F.explode(F.expr(f"sequence(0L, {number - 1}L)")))
             .join(gains, "bundle")
             .select("bundle", "block", "gains", "ids", "lengths",
                     *[F.lit(None).cast("binary").alias(c) for c in ("who", "places", "scores")]))
    holders = weighted.join(numbered, "item_id").groupBy("owner", "bundle", "term").agg(
        F.collect_list("item").alias("who"), F.collect_list("weight").alias("weights"))
    for owner in range(len(OWNER_STARTS)):
        owned = (lists.join(holders.filter(F.col("owner") == owner), "term")
                 .select("bundle", F.col("block").alias("part"), "places", "tfs", "who", "weights"))
        state = (state.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "part"))
                 .applyInArrow(lambda left, right: add_terms(left, right, documents, max(length, 1), k),
                               from_arrow_schema(STATE)))
    found = (state.mapInArrow(_candidates, "bundle long, item int, doc_id long, score long")
             .join(numbered, ["bundle", "item"]))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
