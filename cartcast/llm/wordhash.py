"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of bytes other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z. All arithmetic is
on unsigned 64-bit integers that wrap around, so equal words have equal hashes
on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; only a single longer text goes beyond it.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs have unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = [_powers(_BASE, CHUNK_BYTES), _powers(_BASE_INVERSE, CHUNK_BYTES)]


def _up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_tables[0]):
        return _tables[0], _tables[1]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def _hash_chunk(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive texts, and where each text's words begin."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_BLANK[data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    up, down = _up_to(len(data))
    total = _BYTE[data]
    total *= up[: len(data)]
    np.cumsum(total, out=total)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return mix((total[last] - before) * down[first]), np.searchsorted(first, bounds)


def words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, word hashes, word offsets) for runs of texts.

    Nulls count as empty texts. ``offsets`` has one entry more than the run has
    texts: the words of its k-th text are ``hashes[offsets[k]:offsets[k + 1]]``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, index, values = texts.buffers()
    ends = np.frombuffer(index, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, side="right")) - 1)
        stop = min(stop, len(texts))
        hashes, offsets = _hash_chunk(data[ends[at] : ends[stop]], ends[at : stop + 1] - ends[at])
        yield at, hashes, offsets
        at = stop


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text, repeats included.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(n, width)
    out = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k : n - size + 1 + k]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, hashes, offsets in words(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            found = np.sort(shingles(hashes[a:b], width))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
