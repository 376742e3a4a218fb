"""Words of many texts at once, as NumPy arrays of positions and 64-bit hashes.

Works on the UTF-8 bytes of an Arrow column, so texts never become Python
strings. Words are runs of bytes that are not ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 2 << 20
#: Bytes hashed at once; bounds the temporary arrays also for very long texts.
PIECE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base, and of its inverse."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; spans are in order and don't overlap."""
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, "right")))
        base = starts[first]
        up, down = powers(int(ends[last - 1] - base) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:ends[last - 1]]] * up[:-1], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


@dataclass
class TextGroup:
    """Some texts in a row: rows ``first`` to ``last`` of the column they came from."""

    first: int
    last: int
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text starts, and the end


def text_groups(column: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """The texts of a column in groups; a null text is an empty one."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield TextGroup(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a group of texts: hash and span of each, and how many each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def words_of(group: TextGroup, lower: bool = False, between: np.ndarray = IS_SPACE) -> Words:
    """Words of the group's texts: runs of bytes that ``between`` doesn't mark; with ``lower``, A-Z count as a-z."""
    inside = np.zeros(len(group.data) + 1, bool)
    inside[:-1] = ~between[group.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    # A text's first byte starts a word even where the text before ends with one.
    cut = np.zeros(len(inside), bool)
    cut[group.offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    data = LOWER[group.data] if lower else group.data
    counts = np.diff(np.searchsorted(starts, group.offsets))
    return Words(hash_spans(data, starts, ends), starts, ends, counts)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a text, and the index of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text_of = words.text_of
    first = np.flatnonzero(text_of[:n] == text_of[size - 1:])
    return join_hashes([words.hashes[first + k] for k in range(size)]), first


def join_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Hash of a sequence of words from the words' hashes."""
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out)
