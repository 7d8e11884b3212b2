"""Bucket identifiers of all byte strings of one length, at every position of a text.

Two positions are in one bucket if the same string starts there. Identifiers of short
strings are combined into those of longer ones: the bucket of a string of length 2 q
follows from the buckets of length q at its start and at the offset q.
"""

from __future__ import annotations

import numpy as np

from cadenza.llm.words import mix

_BYTE = mix(np.arange(256, dtype=np.uint64), 31)
_LEFT, _RIGHT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifier of the string whose two (possibly overlapping) parts are given."""
    out = left * _LEFT
    out += right
    out ^= out >> np.uint64(32)
    out *= _RIGHT
    return out


def refined(buckets: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Buckets of length ``wanted`` from those of ``length``, doubling as long as possible."""
    while length < wanted:
        step = min(length, wanted - length)
        if len(buckets) <= step:
            return buckets[:0]
        buckets = combined(buckets[:-step], buckets[step:])
        length += step
    return buckets


def buckets_of(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket of the string of ``length`` bytes at every position where one fits."""
    return refined(_BYTE[data], 1, length)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        if len(values) <= step:
            return values[:0]
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values
