"""Removing every byte string of a given length that occurs more than once in a corpus.

This is the question a suffix array answers, asked of all positions at once, and it is
answered by refining buckets of positions as suffix sorting by bucket pointers does.

* Each string of ``length`` bytes is first put into the bucket of one short string inside it,
  chosen by content alone (the one with the smallest hash). Equal strings share a bucket.
  A bucket that occurs once in the corpus holds no repeated string and is done with: for
  most text that is the end, at one row per hundred bytes.
* The others send their bytes to the task of their bucket, equal stretches as one row. There
  the positions are sorted by their first 8 bytes, and each bucket is refined by sorting on
  the bucket identifiers 8, then 16, 32 ... bytes further on, which the previous sort updated.

A short string with very many different surroundings, such as a common line, would make
one large bucket. Its strings are divided by several more short strings inside them. Buckets
that stay too large for a task are not gathered: their strings are counted by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.byte_buckets import buckets_of, combined, sliding_minimum
from cadenza.llm.tables import written
from cadenza.llm.words import mix

SHORT = 40  # bytes of the short strings; at most ``length``
# A short string in more texts than this is divided by so many others.
COMMON, DIVISIONS = 1_000, 6
# Buckets with more bytes than this are not sorted in one task.
LARGEST_BUCKET = 4_000_000
# Bytes whose positions are sorted together, and bytes of a text worked on at a time.
SORTED_BYTES, PART_BYTES = 2_000_000, 2_000_000


def parts(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text in overlapping parts, so that every string of ``length`` bytes is in one."""
    for start in range(0, len(text) - length + 1, PART_BYTES):
        yield start, np.frombuffer(text[start:start + PART_BYTES + length - 1], dtype=np.uint8)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The short strings that stand for the strings of ``length`` bytes in a text, and
    whether each occurs twice in it."""
    width, found = length - SHORT + 1, []
    for _, data in parts(text, length):
        short = buckets_of(data, SHORT)
        smallest = sliding_minimum(short, width)
        edge = np.full(width - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
        # A position is an anchor if it is the smallest of some window around it.
        largest = ~sliding_minimum(np.concatenate([edge, ~smallest, edge]), width)
        found.append(short[short == largest])
    values, counts = np.unique(np.concatenate(found), return_counts=True)
    return values.view(np.int64), counts > 1


def stretches(text: bytes, length: int, wanted: np.ndarray, common: np.ndarray
              ) -> Iterator[tuple[int, int, bytes]]:
    """``key, start, bytes``: neighbouring strings of one bucket, for the ``wanted`` anchors."""
    width = length - SHORT + 1
    for offset, data in parts(text, length):
        short = buckets_of(data, SHORT)
        keys = sliding_minimum(short, width)
        keep = np.isin(keys.view(np.int64), wanted)
        divide = np.isin(keys.view(np.int64), common)
        if divide.any():
            finer = keys
            for seed in range(DIVISIONS):
                finer = combined(finer, sliding_minimum(mix(short, 40 + seed), width))
            keys = np.where(divide, finer, keys)
        first = np.flatnonzero((keys != np.roll(keys, 1)) | (keep != np.roll(keep, 1))
                               | (np.arange(len(keys)) == 0))
        last = np.append(first[1:], len(keys))
        for start, end in zip(first[keep[first]], last[keep[first]]):
            yield (int(keys[start].view(np.int64)), offset + int(start),
                   data[start:end + length - 1].tobytes())


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the joined ``texts``, whether a string of ``length`` bytes starts there
    that occurs elsewhere in them, a text counting ``copies`` times."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array(list(map(len, texts)))
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    first = np.zeros(len(data), dtype=np.uint64)
    for j in range(8):
        first = (first << np.uint64(8)) | padded[j:len(data) + j]
    weight = np.repeat(copies, sizes)
    fits = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data)) >= length
    bucket = np.unique(first, return_inverse=True)[1].astype(np.uint64)
    used, depth = np.uint64(len(data)), 8
    # A position alone in its bucket is settled; its identifier still serves the others.
    open_ = np.flatnonzero(np.bincount(bucket.view(np.int64))[bucket.view(np.int64)] > 1)
    while depth < length and len(open_):
        step = min(depth, length - depth)
        later = np.minimum(open_ + step, len(data) - 1)
        pointers = bucket[open_] << np.uint64(32) | bucket[later]
        depth += step
        finer, counts = np.unique(pointers, return_inverse=True, return_counts=True)[1:]
        bucket[open_] = finer.astype(np.uint64) + used
        used += np.uint64(len(counts))
        open_ = open_[counts[finer] > 1]
    # Strings that would reach into the next text end their bucket's life here.
    open_ = open_[fits[open_]]
    ends = np.unique(bucket[open_], return_inverse=True)[1]
    repeated = fits & (weight > 1)
    repeated[open_] |= np.bincount(ends)[ends] > 1
    return repeated


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches sorted by key in, and the repeated parts of each out."""

    def judge(rows: list[tuple[int, bytes, int]]) -> pa.RecordBatch:
        keys, texts, copies = zip(*rows)
        flags = repeated_starts(list(texts), np.array(copies), length)
        ends = np.cumsum(list(map(len, texts)))
        out = []
        for key, text, end in zip(keys, texts, ends):
            starts, stops = ranges(flags[end - len(text):end])
            out += [(key, text, int(a), int(b) + length - 1) for a, b in zip(starts, stops)]
        columns = zip(*out) if out else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(
                columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
            names=["key", "stretch", "first", "last"])

    waiting, size, key = [], 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if size >= SORTED_BYTES and row[0] != key:
                yield judge(waiting)
                waiting, size = [], 0
            key = row[0]
            waiting.append(row)
            size += len(row[1])
    if waiting:
        yield judge(waiting)


def counted(stretches_: DataFrame, length: int) -> DataFrame:
    """``key, mark, first, last``: the repeated parts of distinct stretches (``key``,
    ``stretch``, ``n`` copies), however many stretches a key has."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, mark, stretch, n in zip(*(column.to_pylist() for column in batch.columns)):
                for start, data in parts(stretch, length):
                    found = buckets_of(data, length).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), key)), pa.array(np.full(len(found), mark)),
                         pa.array(np.arange(start, start + len(found))), pa.array(found),
                         pa.array(np.full(len(found), n))],
                        names=["key", "mark", "first", "string", "n"])

    held = stretches_.select("key", F.xxhash64("stretch").alias("mark"), "stretch", "n").mapInArrow(
        strings, "key long, mark long, first long, string long, n long")
    again = held.groupBy("key", "string").agg(F.sum("n").alias("n")).filter("n > 1").drop("n")
    # Strings that start at neighbouring bytes become one part: in a run of them, the start
    # and its place in the order of a stretch grow alike.
    order = F.row_number().over(Window.partitionBy("key", "mark").orderBy("first"))
    return (held.drop("n").join(again, ["key", "string"])
            .select("key", "mark", "first", (F.col("first") - order).alias("run"))
            .groupBy("key", "mark", "run").agg(F.min("first").alias("first"),
                                               (F.max("first") + length).alias("last")).drop("run"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``,
    ``text``): the UTF-8 bytes left once every byte is removed that a string of ``length``
    bytes covers which also starts elsewhere, in the same text or another. ``n_spans`` counts
    the removed runs. ``kept`` is binary, as a cut may fall inside a character.

    Null texts count as empty. Texts shorter than ``length`` are returned whole. A repeated
    row is a text of its own, so both lose all their bytes. An empty table gives no rows.
    Other columns are ignored.
    """
    # Two hashes of 64 bits tell all texts apart. Rows that only gather what may be repeated
    # carry the first alone: a few strings too many are looked at if it is not unique.
    both = ["text_key", "text_mark"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "text_key": F.xxhash64("text"), "text_mark": F.xxhash64(F.lit(1), "text")})
    long_ = texts.filter(F.octet_length("text") >= length)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                values, twice = anchors(text.as_py().encode(), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values), pa.array(np.full(len(values), key)), pa.array(twice)],
                    names=["anchor", "text_key", "twice"])

    marked = long_.select("text_key", "text").mapInArrow(
        mark, "anchor long, text_key long, twice boolean")
    again = (marked.groupBy("anchor").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.max("twice").alias("twice"),
        F.count("*").alias("n")).filter("a <> b or twice")
        .select("anchor", (F.col("n") > COMMON).alias("common"),
                (F.col("twice") | (F.col("n") > COMMON)).alias("often")))
    suspects = (marked.join(again, "anchor").select("text_key", "anchor", "common", "often").distinct()
                .groupBy("text_key").agg(F.collect_list(F.struct("anchor", "common", "often"))
                                         .alias("anchors")))
    held = written(long_.select(*both, "text").join(suspects, "text_key")
                   .dropDuplicates(both), "texts-with-repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, mark, text, found in zip(*batch.columns):
                found = found.values
                wanted, common = found.field(0).to_numpy(), found.field(1).to_numpy(
                    zero_copy_only=False)
                rows = list(stretches(text.as_py().encode(), length, wanted, wanted[common]))
                keys, starts, pieces = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, type=pa.int64()), *(pa.array([name.as_py()] * len(rows), type=pa.int64())
                                                        for name in (key, mark)),
                     pa.array(starts, type=pa.int64()), pa.array(pieces, type=pa.binary())],
                    names=["key", *both, "start", "stretch"])

    layout = "key long, text_key long, text_mark long, start long, stretch binary"
    cuts = held.select(*both, "text", "anchors").mapInArrow(cut, layout)
    # Only short strings in many texts, or often in one, can make a large bucket.
    often = (held.select(*both, "text", F.filter("anchors", lambda a: a["often"]).alias("anchors"))
             .filter(F.size("anchors") > 0).mapInArrow(cut, layout))
    large = written(often.groupBy("key").agg(F.sum(F.octet_length("stretch")).alias("bytes"))
                    .filter(F.col("bytes") > LARGEST_BUCKET).select("key"), "large-buckets")
    any_large = not large.isEmpty()
    sorted_ = cuts.join(large, "key", "left_anti") if any_large else cuts
    judged = (sorted_.groupBy("key", "stretch").agg(F.count("*").alias("n"))
              .repartition("key").sortWithinPartitions("key")
              .mapInArrow(lambda batches: compared(batches, length),
                          "key long, stretch binary, first long, last long")
              .select("key", F.xxhash64("stretch").alias("mark"), "first", "last"))
    if any_large:
        judged = judged.union(counted(often.join(large, "key", "left_semi").groupBy("key", "stretch")
                                      .agg(F.count("*").alias("n")), length))
    removed = (cuts.select("key", F.xxhash64("stretch").alias("mark"), *both, "start")
               .join(judged, ["key", "mark"])
               .groupBy(*both).agg(F.collect_list(F.struct(
                   (F.col("start") + F.col("first")).alias("first"),
                   (F.col("start") + F.col("last")).alias("last"))).alias("removed")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, mark, text, found in zip(*batch.columns):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, found.values.field(0).to_numpy(), 1)
                np.add.at(change, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((key.as_py(), mark.as_py(), int(gone.sum()), len(ranges(gone)[0]),
                            data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*out) if out else ((),) * 5, (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=[*both, "n_removed", "n_spans", "kept"])

    shortened = held.select(*both, "text").join(removed, both).select(
        *both, "text", "removed").mapInArrow(
        remove, "text_key long, text_mark long, n_removed long, n_spans long, kept binary")
    # Texts that occur more than once are removed whole.
    copies = (long_.groupBy(*both).agg(F.count("*").alias("n")).filter("n > 1")
              .select(*both, F.lit(True).alias("copied")))
    changed = shortened.join(copies, both, "full")
    size = F.octet_length("text").cast("long")
    return (texts.join(changed, both, "left")
            .select("doc_id", size.alias("n_bytes"),
                    F.when(F.col("copied"), size).otherwise(F.coalesce("n_removed", F.lit(0)))
                    .cast("long").alias("n_removed"),
                    F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0)))
                    .cast("long").alias("n_spans"),
                    F.when(F.col("copied"), F.lit(b"")).otherwise(
                        F.coalesce("kept", F.col("text").cast("binary"))).alias("kept")))
