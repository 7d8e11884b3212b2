"""Words and shingles of many texts at once, as numpy arrays over UTF-8 bytes.

Tasks hand in a column of an Arrow batch; every step below is one vectorised pass
over the bytes of a slice of it, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; the arrays derived from them take about 50 times this.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of every 64-bit value (the splitmix64 finaliser)."""
    z = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


# One random 64-bit value per byte, with A-Z sharing the value of a-z.
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
FOLDED_BYTE = mix(_LOWER, 1)
# Words are divided by the blank and the control characters tab to carriage return.
IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a string array and the n + 1 offsets of its
    texts; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``most`` bytes each; one longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    inside = ~IS_BLANK[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray = FOLDED_BYTE) -> np.ndarray:
    """A 64-bit hash of every byte range, each byte counted by its value in ``table``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), out=sums[1:])
    shift = powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * shift, 2)


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and text number of every run of ``size`` words; a text with fewer words
    has its whole sequence as its one shingle."""
    n = len(hashes)
    if not n:
        return hashes, owner
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.diff(np.append(first, n))
    left = np.repeat(first + count, count) - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        there = left > j
        position = np.minimum(np.arange(n) + j, n - 1)
        total += np.where(there, mix(hashes[position], 3 + j), np.uint64(0))
    whole = np.zeros(n, dtype=bool)
    whole[first] = count < size
    keep = (left >= size) | whole
    return mix(total[keep], 11), owner[keep]
