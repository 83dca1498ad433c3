"""Hashing the words of whole texts, a batch of texts at a time.

Texts arrive as Arrow columns.  All words of a slice of texts are found and
hashed together with NumPy, so that the cost is a few passes over the bytes
and not a Python step for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: white space only, or everything but ASCII digits,
#: letters and the bytes of non-ASCII characters.
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Text bytes hashed at once; one longer text is still hashed whole.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]  # upper-case A-Z count as lower-case
    return values


_BYTE_VALUES = _byte_values()


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``SLICE_BYTES`` of text each, or one long text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    slice_of = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slice_of)) + 1).tolist(), len(sizes)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and, per text, where its words begin among them.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.  A null text
    has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, body = texts.buffers()
    n = len(texts)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    if at[-1] == at[0]:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(body, np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = at[:-1][at[:-1] < at[1:]], at[1:][at[:-1] < at[1:]] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, at)


def hash_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside each text, in order, with bounds.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.diff(bounds)
    here = np.arange(len(hashes))
    end = np.repeat(bounds[1:], counts)
    total = np.zeros(len(hashes), np.uint64)
    for j, factor in enumerate(odd_numbers(width, 7)):
        reach = len(hashes) - j
        if reach > 0:
            total[:reach] += np.where(here[:reach] + j < end[:reach], hashes[j:] * factor, np.uint64(0))
    short = np.repeat(counts < width, counts)
    keep = np.where(short, here == np.repeat(bounds[:-1], counts), here + width <= end)
    sizes = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(sizes)])


def binary_column(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows)])
