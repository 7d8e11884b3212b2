"""Finding passages that documents share with small changes, by collinear chaining.

Seeds are runs of ``SEED`` words, sampled by content so that texts with equal words sample
equal seeds; one that two documents share is enough to compare them. Common phrases link to
whatever document has them first, so runs of ``LONG`` words are sampled as seeds as well. A seed in several documents links each of them to the first that holds it, so
links grow with the occurrences and not with their pairs. The seeds that two documents share
are chained: the best sequence that ascends in both, each seed scoring its words and each
gap costing in proportion to its length. With such costs the best predecessor of a seed is a
prefix maximum, which a Fenwick tree keeps. Chains are then aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.byte_buckets import refined, sliding_minimum
from cadenza.llm.tables import written
from cadenza.llm.words import shingles, slices, text_bytes, word_hashes, word_spans

SEED = 5
# One seed in so many is sampled, by its hash alone: changes around a seed do not matter.
KEPT_OF = 3
# Long seeds: of so many neighbouring ones, that with the smallest hash is sampled.
LONG, LONG_OF = 20, 16
GAP_COST = 0.1  # per word skipped, on either side
# A passage ends where so many more words differ than agree.
END_DROP = 4
# Changes that a passage may hold beyond its outermost seeds: words skipped in either text.
STEPS = [(1, 1), (1, 0), (0, 1), (2, 0), (0, 2)]


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of every text."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part, ends = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, stops, owner = word_spans(part, ends)
        hashes = word_hashes(part, starts, stops)
        yield from np.split(hashes, np.searchsorted(owner, np.arange(1, last - first)))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of the sampled seeds of a text."""
    if len(words) < SEED:
        return words[:0], np.empty(0, dtype=np.int64)
    runs = shingles(words, np.zeros(len(words), dtype=np.int64), SEED)[0]
    at = np.flatnonzero(runs % np.uint64(KEPT_OF) == 0)
    long_ = refined(runs, SEED, LONG)
    if not len(long_):
        return runs[at], at
    edge = np.full(LONG_OF - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    smallest = sliding_minimum(long_, min(LONG_OF, len(long_)))
    largest = ~sliding_minimum(np.concatenate([edge, ~smallest, edge]), LONG_OF)
    long_at = np.flatnonzero(long_ == largest[:len(long_)])
    return np.concatenate([runs[at], long_[long_at]]), np.concatenate([at, long_at])


def thinned(here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared seeds without most of those between others of one unchanged stretch."""
    order = np.lexsort((here, here - there))
    here, there = here[order], there[order]
    near = (np.diff(here - there) == 0) & (np.diff(here) <= 2 * SEED)
    inside = np.append(False, near) & np.append(near, False)
    # One seed in every 2 * SEED words is enough to chain a stretch.
    keep = ~inside | np.append(True, np.diff(here // (2 * SEED)) != 0)
    return here[keep], there[keep]


class PrefixMaximum:
    """A Fenwick tree of (value, item) pairs with the largest over positions below a bound."""

    def __init__(self, size: int):
        self._best = [(float("-inf"), -1)] * (size + 1)

    def put(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self._best):
            if entry > self._best[position]:
                self._best[position] = entry
            position += position & -position

    def below(self, position: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while position:
            best = max(best, self._best[position])
            position &= position - 1
        return best


def chains(here: np.ndarray, there: np.ndarray) -> Iterator[np.ndarray]:
    """The best chains of seeds at word ``here`` of one text and ``there`` of another, each as
    item numbers in order; no seed is in two chains."""
    order = np.lexsort((-there, here))
    ranks = np.unique(there, return_inverse=True)[1]
    tree, score, before = PrefixMaximum(len(there)), {}, {}
    for item in order.tolist():
        a, b = int(here[item]), int(there[item])
        far, last = tree.below(int(ranks[item]))
        gained = far - GAP_COST * (a + b)
        # Overlapping seeds share words and score only the new ones.
        own = float(SEED if last < 0 else min(SEED, a - here[last], b - there[last]))
        score[item], before[item] = (own + gained, last) if gained > 0 and own > 0 else (SEED, -1)
        tree.put(int(ranks[item]), (score[item] + GAP_COST * (a + b), item))
    used = set()
    for item in sorted(score, key=score.get, reverse=True):
        chain = []
        while item >= 0 and item not in used:
            used.add(item)
            chain.append(item)
            item = before[item]
        if chain:
            yield np.array(chain[::-1])


def common_words(one: np.ndarray, other: np.ndarray, most_unlike: int) -> int:
    """Length of the longest common subsequence, or -1 if ``most_unlike`` or more words of the
    longer sequence are not in it. Takes time in proportion to the words."""
    n, longer = min(len(one), len(other)), max(len(one), len(other))
    if longer - n >= most_unlike:
        return -1
    if np.array_equal(one[:n], other[:n]):
        return n
    # Words that are further apart than this cannot both be in a common subsequence so long.
    band = 2 * most_unlike
    lengths = np.zeros(len(other) + 1, dtype=np.int64)
    for at, word in enumerate(one):
        low, high = max(at - band, 0), min(at + band + 1, len(other))
        row = np.where(other[low:high] == word, lengths[low:high] + 1, lengths[low + 1:high + 1])
        row[0] = max(row[0], lengths[low])
        lengths[low + 1:high + 1] = np.maximum.accumulate(row)
        lengths[high + 1:high + 2] = lengths[high]
        if at + 1 - lengths[high] >= most_unlike:
            return -1
    return int(lengths[-1]) if longer - lengths[-1] < most_unlike else -1


def common_start(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    n = min(len(one), len(other))
    for size in (min(n, 16), n):
        unlike = np.flatnonzero(one[:size] != other[:size])
        if len(unlike):
            return int(unlike[0])
    return n


def extended(one: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences run alike from their start, in words of each, and how many
    words agree. Words may be replaced, left out or put in."""
    i = j = agree = value = 0
    best = (0, 0, 0, 0)
    while True:
        same = common_start(one[i:], other[j:])
        i, j, agree, value = i + same, j + same, agree + same, value + same
        if value > best[0]:
            best = (value, i, j, agree)
        # The step after which most words agree; the first, a replaced word, unless another is better.
        a, b = max(STEPS, key=lambda step: common_start(
            one[i + step[0]:i + step[0] + END_DROP], other[j + step[1]:j + step[1] + END_DROP])
            - max(step))
        i, j, value = i + a, j + b, value - max(a, b)
        if best[0] - value >= END_DROP or i >= len(one) or j >= len(other):
            return best[1:]


def alike_runs(sizes: np.ndarray, others: np.ndarray, agree: np.ndarray, least_alike: float
               ) -> Iterator[tuple[int, int]]:
    """First and end of the longest runs of neighbouring pieces that are alike: all pieces if
    they are together, otherwise the longest run that is, and those on either side of it."""
    waiting = [(0, len(sizes))]
    while waiting:
        first, end = waiting.pop()
        if first == end:
            continue
        longer = max(sizes[first:end].sum(), others[first:end].sum())
        if agree[first:end].sum() >= least_alike * longer:
            yield first, end
            continue
        gained = agree[first:end] - least_alike * np.maximum(sizes[first:end], others[first:end])
        total = np.concatenate([[0.0], np.cumsum(gained)])
        # The earliest start from which the total does not fall up to each end.
        start = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-9)
        best = int((np.arange(len(total)) - start).argmax())
        if start[best] < best:
            yield first + int(start[best]), first + best
            waiting += [(first, first + int(start[best])), (first + best, end)]


def aligned(one: np.ndarray, other: np.ndarray, here: np.ndarray, there: np.ndarray,
            least_words: int, least_alike: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The passages of a chain: start and length in both texts, and the share of equal words.

    Where as many words differ as the shortest passage has, one passage ends and another
    begins, so that passages near each other are told apart and none is lost to the words
    between them."""
    between = np.array([common_words(one[a + SEED:next_a + SEED], other[b + SEED:next_b + SEED],
                                     least_words)
                        for a, b, next_a, next_b in zip(here[:-1], there[:-1], here[1:], there[1:])],
                       dtype=np.int64)
    cuts = np.flatnonzero(between < 0) + 1
    for a, b, same in zip(np.split(here, cuts), np.split(there, cuts),
                          np.split(np.append(0, between), cuts)):
        back, match_back, same_back = extended(one[:a[0]][::-1], other[:b[0]][::-1])
        on, match_on, same_on = extended(one[a[-1] + SEED:], other[b[-1] + SEED:])
        # Where each piece begins: the words before the first seed, it, each gap with the seed
        # that ends it, and the words after the last.
        at = np.concatenate([[a[0] - back], a[:1], a + SEED, [a[-1] + SEED + on]])
        match_at = np.concatenate([[b[0] - match_back], b[:1], b + SEED, [b[-1] + SEED + match_on]])
        agree = np.concatenate([[same_back, SEED], same[1:], [same_on]])
        for first, end in alike_runs(np.diff(at), np.diff(match_at), agree, least_alike):
            n, match_n = int(at[end] - at[first]), int(match_at[end] - match_at[first])
            if min(n, match_n) >= least_words:
                yield (int(at[first]), n, int(match_at[first]), match_n,
                       float(agree[first:end].sum() / max(n, match_n)))


def passages(one: np.ndarray, other: np.ndarray, here: list[np.ndarray], there: list[np.ndarray],
             least_words: int, least_alike: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The passages of all chains of two texts, without those that lie inside an earlier one."""
    found: list[tuple[int, int, int, int, float]] = []

    def inside(first: int, end: int, match_first: int, match_end: int) -> bool:
        return any(a <= first and end <= a + n and b <= match_first and match_end <= b + match_n
                   for a, n, b, match_n, _ in found)

    for a, b in zip(here, there):
        if inside(a[0], a[-1] + SEED, b[0], b[-1] + SEED):
            continue
        for passage in aligned(one, other, a, b, least_words, least_alike):
            first, n, match_first, match_n, _ = passage
            if not inside(first, first + n, match_first, match_first + match_n):
                found.append(passage)
                yield passage


def shared_passages(docs: DataFrame, least_words: int = 40, least_alike: float = 0.8) -> DataFrame:
    """``doc_id, first_word, n_words, match_doc_id, match_first_word, match_n_words, alike``: the
    passages of at least ``least_words`` words that a row of ``docs`` (``doc_id``, ``text``)
    shares with an earlier document, with the share of equal words.

    Each passage is compared with the first documents that hold its seeds, so all documents
    with a passage are tied to one of them and not to each other. Passages with ``least_words``
    or more differing words between them are separate rows. Null, empty and short texts
    have no passages, and rows with a null ``doc_id`` take no part. Of rows that repeat an id,
    the longest text in sort order counts. An empty table gives no rows. Other columns are
    ignored.
    """
    docs = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words in zip(batch.column(0).to_pylist(), words_of(batch.column(1))):
                found, at = seeds(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(at), doc_id)),
                     pa.array(at.astype(np.int32))], names=["seed", "doc_id", "at"])

    sampled = docs.mapInArrow(sample, "seed long, doc_id long, at int")
    firsts = (sampled.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                          F.max("doc_id").alias("last"))
              .filter("first.doc_id <> last").select("seed", "first"))
    matches = (sampled.join(firsts, "seed").filter("doc_id <> first.doc_id")
               .groupBy("doc_id", F.col("first.doc_id").alias("match_doc_id"))
               .agg(F.collect_list("at").alias("here"), F.collect_list("first.at").alias("there")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                doc_id, match, here, there = (column[row] for column in batch.columns)
                here, there = thinned(here.values.to_numpy(), there.values.to_numpy())
                found = list(chains(here, there))
                order = np.concatenate(found)
                rows.append((doc_id.as_py(), match.as_py(), here[order], there[order],
                             np.cumsum(list(map(len, found)))))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows) if rows else ((),) * 5, (
                    pa.int64(), pa.int64(), ints, ints, ints))],
                names=["doc_id", "match_doc_id", "here", "there", "ends"])

    linked = written(matches.mapInArrow(
        link, "doc_id long, match_doc_id long, here array<int>, there array<int>, ends array<int>"),
        "chains")
    wanted = linked.select("doc_id").union(linked.select("match_doc_id")).distinct()
    texts = written(docs.join(wanted, "doc_id").groupBy("doc_id").agg(F.max("text").alias("text")),
                    "chained-texts")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, one, other in zip(range(batch.num_rows), words_of(batch.column("text")),
                                       words_of(batch.column("match_text"))):
                doc_id, match = (batch.column(i)[row].as_py() for i in range(2))
                here, there, ends = (batch.column(i)[row].values.to_numpy() for i in range(2, 5))
                rows += [(doc_id, first, n, match, match_first, match_n, alike)
                         for first, n, match_first, match_n, alike in passages(
                             one, other, np.split(here, ends[:-1]), np.split(there, ends[:-1]),
                             least_words, least_alike)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(layout.names, row)) for row in rows], schema=layout)

    layout = pa.schema([(name, pa.int64()) for name in (
        "doc_id", "first_word", "n_words", "match_doc_id", "match_first_word", "match_n_words")]
        + [("alike", pa.float64())])
    matched = texts.select(F.col("doc_id").alias("match_doc_id"), F.col("text").alias("match_text"))
    return (linked.join(texts, "doc_id").join(matched, "match_doc_id")
            .select("doc_id", "match_doc_id", "here", "there", "ends", "text", "match_text")
            .mapInArrow(align, "doc_id long, first_word long, n_words long, match_doc_id long, "
                               "match_first_word long, match_n_words long, alike double"))
