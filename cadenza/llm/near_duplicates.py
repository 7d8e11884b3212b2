"""Near-duplicate documents: similarity sketches, banding, and exact comparison.

A document is the set of its word shingles. Its sketch has one coordinate for each of
``SIZE`` bins: in every round each shingle is hashed into one bin, and a bin keeps the
smallest value of the first round that reached it. Later rounds place the shingle j of
round ``SIZE`` + j in bin j for certain, so no bin stays empty. Two sketches agree in a
coordinate with the similarity of their sets as the probability, as closely concentrated
as with independent hash functions, at a cost near the size of the set.

Documents that agree in a whole band of coordinates are compared on their full sets. Equal
sets are one class from the start, and within a bucket every class is compared with the
bucket's first one only. Classes that this leaves apart, though they share a bucket, are
compared inside blocks: by their sketches first, then by how many shingles fall in each cell
of a small histogram. Cells that differ prove a difference of the sets, so this rules out most
pairs just below the threshold and no pair above it. The rest are compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import narrowed, written
from cadenza.llm.words import mix, shingles, slices, text_bytes, word_hashes, word_spans

BANDS = 48
BAND_ROWS = 7
SIZE = BANDS * BAND_ROWS
# A pair this far below the threshold by its sketches is not compared on full sets: more
# than four standard deviations of the estimate.
MARGIN = 0.09
# Cells of the histogram of a set; counts end at 255, which only makes sets look more alike.
CELLS = 512
# Classes of a bucket that meet in one task, per side.
BLOCK = 2_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text. A text with fewer words than a
    shingle has its whole sequence as its only one, a text without words none."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, ends = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, stops, owner = word_spans(part, ends)
        found, owner = shingles(word_hashes(part, starts, stops), owner, words)
        cuts = np.searchsorted(owner, np.arange(last - first + 1))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            ordered = np.sort(found[start:stop])
            yield ordered[np.diff(ordered, prepend=~ordered[:1]) != 0] if len(ordered) else ordered


def sketches(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of every non-empty set as a row of 64-bit values; equal coordinates of two
    rows mean that the same element won the bin."""
    out = np.full(len(sets) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    values = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    low = np.uint64((1 << 52) - 1)
    for turn in range(2 * size):
        hashed = mix(values, 100 + turn)
        bins = (hashed >> np.uint64(52)).astype(np.int64) * size >> 12
        if turn >= size:
            bins = np.full(len(values), turn - size)
        np.minimum.at(out, owner * size + bins, (np.uint64(turn) << np.uint64(52)) | hashed & low)
        open_ = (out.reshape(len(sets), size) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_[owner]
        values, owner = values[left], owner[left]
        if not len(values):
            break
    return out.reshape(len(sets), size)


def histogram(one: np.ndarray) -> bytes:
    """How many elements of a set fall in each cell, one byte a cell."""
    cells = (mix(one, 23) % np.uint64(CELLS)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=CELLS), 255).astype(np.uint8).tobytes()


def could_reach(percent: int, size: int, cells: np.ndarray, sizes: np.ndarray,
                others: np.ndarray) -> np.ndarray:
    """Whether a set of ``size`` elements may be similar enough to each of ``others``: the
    sets differ in at least as many elements as their histograms do."""
    apart_by = np.abs(others.astype(np.int16) - cells).sum(axis=1, dtype=np.int64)
    return 100 * (size + sizes - apart_by) >= percent * (size + sizes + apart_by)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets), ``sketch``
    (one byte a coordinate, then one byte a histogram cell), and one hash per band in
    ``bands``; without words the last three are null."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = mix(np.arange(BAND_ROWS, dtype=np.uint64), 9) | np.uint64(1)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = list(shingle_sets(part.column(1), words))
                full = [s for s in sets if len(s)]
                rows = sketches(full)
                bands = mix((rows.reshape(len(full), BANDS, BAND_ROWS) * scale).sum(
                    axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64), 10)
                found = iter(zip((rows & np.uint64(0xFF)).astype(np.uint8), bands.view(np.int64)))
                digests, short, keys = [], [], []
                for one in sets:
                    digests.append(b"".join(int(mix(one, seed).sum(dtype=np.uint64)).to_bytes(
                        8, "little") for seed in (21, 22)) if len(one) else None)
                    sketch, band = next(found) if len(one) else (None, None)
                    short.append(None if sketch is None else sketch.tobytes() + histogram(one))
                    keys.append(band)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(map(len, sets)), type=pa.int64()),
                     pa.array(digests, type=pa.binary()), pa.array(short, type=pa.binary()),
                     pa.array(keys, type=pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "sketch", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of everything in ``links`` (``a``, ``b``): the smallest id that can
    be reached. Every round takes the smallest label among the neighbours and then that
    label's own label, so long chains shrink fast."""
    both = written(links.select("a", "b").union(links.select("b", "a")).filter("a <> b")
                   .distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a")
                .agg(F.min("component").alias("near")))
        next_ = labels.join(near, F.col("id") == F.col("a")).select(
            "id", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("far"))
        next_ = written(next_.join(jump, "near", "left").select(
            "id", F.least("near", F.coalesce("far", "near")).alias("component"),
            (F.least("near", F.coalesce("far", "near")) < F.col("component")).alias("moved")),
            "labels")
        labels = next_.select("id", "component")
        if next_.filter("moved").isEmpty():
            return labels


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough, by their ``texts`` (``id``,
    ``text``)."""
    texts = narrowed(texts, "id", pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch.column(2), words),
                                  shingle_sets(batch.column(3), words)):
                both = len(one) + len(other)
                shared = both - len(np.union1d(one, other))
                keep.append(shared > 0 and 100 * shared >= percent * (both - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("one")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "one", "other").mapInArrow(similar, "a long, b long"))


def apart(buckets: DataFrame, sketches_: DataFrame, labels: DataFrame, percent: int,
          nearest_only: bool) -> DataFrame:
    """Pairs of classes that share a bucket (``band``, ``doc_id``) but no component and that
    could be similar by their sketches and histograms. In every bucket, the classes outside its most
    common component meet all others, in blocks. With ``nearest_only``, each meets just its
    best in a block."""
    placed = buckets.join(labels, buckets.doc_id == labels.id, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    groups = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = (groups.groupBy("band").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"),
        F.max_by("component", F.struct("n", -F.col("component"))).alias("main"))
        .filter("parts > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    members = (placed.join(mixed.select("band", "main", "blocks"), "band")
               .join(sketches_, "doc_id")
               .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    sides = (members.filter("component <> main").select(
        "band", F.col("own").alias("x"), F.explode(every).alias("y"), F.lit(True).alias("asks"),
        "doc_id", "component", "n_shingles", "sketch")
        .union(members.select("band", F.explode(every).alias("x"), F.col("own").alias("y"),
                              F.lit(False), "doc_id", "component", "n_shingles", "sketch")))

    least = percent / 100 - MARGIN

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, parts = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        rows = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8
                             ).reshape(len(ids), SIZE + CELLS)
        rows, cells = rows[:, :SIZE], rows[:, SIZE:]
        sizes = table.column("n_shingles").to_numpy()
        found = []
        for at in np.flatnonzero(asks):
            others = np.flatnonzero(~asks & (parts != parts[at]))
            same = rows[others] == rows[at]
            alike = same.mean(axis=1)
            near = alike >= least
            near[near] = could_reach(percent, sizes[at], cells[at], sizes[others[near]],
                                     cells[others[near]])
            if nearest_only and near.any():
                near = np.arange(len(alike)) == np.where(near, alike, 0).argmax()
            found += [(min(ids[at], b), max(ids[at], b)) for b in ids[others[near]]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})

    return sides.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``,
    ``text``): documents are linked if 100 * shared >= ``percent`` * all shingles of the two
    sets, and ``component_id`` is the smallest id that links lead to. The document with that
    id is ``kept``.

    Words are divided by blanks and compared without the case of A-Z. Null, empty and blank
    texts have no shingles and are linked with nothing. Rows with a null ``doc_id`` keep a
    null component and are kept. Repeated rows get equal results. An empty table gives no
    rows. Other columns are ignored.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    classes = written(prints.filter("doc_id is not null and digest is not null")
                      .groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    chosen = (prints.join(classes.select("class_id", F.col("digest").alias("of")),
                          (F.col("doc_id") == F.col("class_id")) & (F.col("digest") == F.col("of")))
              .select("doc_id", "bands"))

    # Buckets of one class are dropped at once; few others remain. Each class goes to its buckets
    # once: the first and last class of a bucket are found where its members meet.
    bucket = Window.partitionBy("band")
    buckets = written(chosen.select("doc_id", F.explode("bands").alias("band")).select(
        "band", "doc_id", F.min("doc_id").over(bucket).alias("first"),
        F.max("doc_id").over(bucket).alias("last"))
        .filter("first <> last").drop("last").distinct(), "buckets")
    # Only members of buckets are ever compared: sketches and texts are fetched for them alone.
    members = written(buckets.select("doc_id").distinct()
                      .join(classes, F.col("doc_id") == F.col("class_id"))
                      .select("doc_id", "digest"), "members")
    alike = written(narrowed(prints.drop("bands"), "doc_id", members).join(members, ["doc_id", "digest"])
                    .groupBy("doc_id").agg(F.max_by("n_shingles", "sketch").alias("n_shingles"),
                                           F.max("sketch").alias("sketch")), "sketches")
    # Ids may repeat with other texts; a class is represented by the longest one's content.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    ids = alike.select(F.col("doc_id").alias("id"))
    texts = written(narrowed(texts, "id", ids).join(ids, "id")
                    .groupBy("id").agg(F.max("text").alias("text")), "compared-texts")
    tried = written(buckets.filter("first <> doc_id")
                    .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(),
                    "candidates")
    links = written(confirmed(tried, texts, words, percent), "confirmed")
    for nearest_only in (True, False):
        more = written(apart(buckets, alike, components(links), percent, nearest_only)
                       .join(tried, ["a", "b"], "left_anti"), "candidates")
        tried = tried.union(more)
        links = links.union(written(confirmed(more, texts, words, percent), "confirmed"))

    # Repeated ids with different texts belong together through the id itself.
    same_id = (prints.join(classes, "digest").filter("doc_id <> class_id")
               .groupBy("doc_id").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
               .filter("low <> high").select(F.col("low").alias("a"), F.col("high").alias("b")))
    labels = components(links.union(same_id))
    found = (classes.join(labels, classes.class_id == labels.id, "left")
             .select("digest", F.coalesce("component", "class_id").alias("component")))
    return (prints.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
