"""Token ids of many texts with the tokenizer files of the ``tokenizers`` library.

Both encoders return exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``
and avoid its cost of several microseconds for each word of a text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Pieces remembered by one worker, about 200 bytes each.
PIECES_KEPT = 700_000
# Pieces encoded at a time; the library's results take far more memory than the ids.
PIECES_AT_ONCE = 5_000
# Characters of text worked on at a time.
SLICE_CHARS = 1_000_000

_BLANK_RUN = re.compile(r" (?=\s|$)")
# How byte-level vocabularies divide a text before merging bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def _load(path: str):
    # One task has one core; the library would otherwise start a thread per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class ByteLevelEncoder:
    """For byte-level vocabularies whose ids follow the order of their merges; these can
    be merged by id, which the ``tiktoken`` library does several times faster."""

    def __init__(self, path: str):
        import tiktoken

        tokenizer = _load(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # Vocabulary files write each byte as a visible character: itself where it is one,
        # and the characters from 256 on, in order, for the others.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(visible))
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=True).items()
                 if token not in special}
        self._special = list(special)
        self._encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN,
                                           mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit integers; null counts as empty."""
        for text in texts:
            text = text or ""
            allowed = {s for s in self._special if s in text}
            ids = (self._encoding.encode(text, allowed_special=allowed) if allowed
                   else self._encoding.encode_ordinary(text))
            yield np.array(ids, dtype="<u4")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(text: str) -> list[str]:
    """The text cut in front of every blank followed by a non-blank character; no token
    of a byte-level or word-level vocabulary reaches across such a cut."""
    parts = text.split(" ")
    if _BLANK_RUN.search(text) is None:
        return parts[:1] + [" " + part for part in parts[1:]]
    out = parts[:1]
    for part in parts[1:]:
        if part and not part[0].isspace():
            out.append(" " + part)
        else:
            out[-1] += " " + part
    return out


class PieceEncoder:
    """For any vocabulary: encodes each distinct piece of the texts once per worker."""

    def __init__(self, path: str):
        self._tokenizer = _load(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {"": b""}

    @property
    def size(self) -> int:
        """Number of ids in the vocabulary."""
        return self._tokenizer.get_vocab_size(with_added_tokens=True)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order, as unsigned 32-bit integers; null counts as empty."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= SLICE_CHARS:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        # A special token's name in a text is found before words are; such texts go whole.
        cut = [[t] if any(s in t.lower() for s in self._special) else pieces(t) for t in texts]
        wanted = set().union(*cut)
        # Not a difference of sets: that would walk through all known pieces each time.
        new = [piece for piece in wanted if piece not in self._known]
        if len(self._known) + len(new) > PIECES_KEPT:
            self._known = {"": b""}
            new = list(wanted - {""})
        for start in range(0, len(new), PIECES_AT_ONCE):
            part = new[start:start + PIECES_AT_ONCE]
            for piece, found in zip(part, self._tokenizer.encode_batch_fast(
                    part, add_special_tokens=False)):
                self._known[piece] = _packed(found.ids)
        for parts in cut:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, parts)), dtype="<u4")


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The worker's encoder for a file, kept from task to task."""
    return ByteLevelEncoder(path)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a file, kept from task to task with the pieces it knows."""
    return PieceEncoder(path)
