"""Words of Arrow text columns as arrays of positions and 64-bit hashes.

Texts are handled as one UTF-8 buffer, so the cost is a few array operations a
byte and no Python object is made for a word.  A byte table says which bytes
belong to words and lower-cases A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in chunks of about so many bytes, and of so many texts at most.
CHUNK_BYTES, CHUNK_TEXTS = 1 << 21, 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0x100000001B3)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but ASCII white space; letters and digits, with all bytes beyond ASCII.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of some texts in order: the text's index, first byte, end, hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Parts of a text column: rows, their bytes, offsets within these bytes."""
    data, offsets = buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + CHUNK_TEXTS, len(column))
        yield slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    powers = np.full((2, n), np.uint64(1))
    powers[0, 1:], powers[1, 1:] = _PRIME, inverse
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A hash of each span of bytes, after ``fold`` is applied to every byte.

    Spans must be in order and not overlap.  A hash is a polynomial of the span's
    bytes, taken as a difference of running sums, so it doesn't depend on where
    the span stands."""
    hashes = np.empty(len(start), np.uint64)
    values = mix(fold.astype(np.uint64) + _STEP)
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + CHUNK_BYTES, "right")))
        base, stop = start[first], end[last - 1]
        size = int(stop - base)
        powers, inverses = _powers(max(CHUNK_BYTES, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:stop]] * powers[:size], out=sums[1:])
        s, e = start[first:last] - base, end[first:last] - base
        hashes[first:last] = mix((sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64) * _STEP)
        first = last
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE,
               cuts: np.ndarray | None = None, fold: np.ndarray = LOWER) -> Words:
    """Longest runs of member bytes in each text, hashed after lower-casing.

    ``cuts``, a 256 x 256 table of flags, also ends a run between two such bytes."""
    inside = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None and len(data):
        edge[1:-1] |= cuts[data[:-1], data[1:]]
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, hash_spans(data, start, end, fold))


def shingles(words: Words, size: int, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words: text index and hash, sorted by both.

    A text of fewer words, but not none, has its whole sequence as one run."""
    counts = np.bincount(words.text, minlength=n_texts)
    n = len(words.hash)
    hashes = words.hash.copy()
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)  # words from here to the end of the text
    for k in range(1, size):
        step = mix(hashes + np.uint64(k))
        step[:max(n - k, 0)] += words.hash[k:]
        hashes = np.where(left > k, step, hashes)
    first = np.zeros(n, bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    use = (left >= size) | first
    text, hashes = words.text[use], mix(hashes[use])
    bits = np.uint64(64 - CHUNK_TEXTS.bit_length() + 1)  # chunks hold few texts, so the text's index takes few bits
    keys = np.unique((text.astype(np.uint64) << bits) | (hashes >> (np.uint64(64) - bits)))
    return (keys >> bits).astype(np.int64), keys & ((np.uint64(1) << bits) - np.uint64(1))
