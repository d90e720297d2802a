"""Text columns as flat byte arrays, and 64-bit hashes of their words and substrings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose texts hold about ``limit`` bytes; a longer text is a range of its own."""
    ends = np.cumsum(np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(ends):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
        yield start, stop
        start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the ``len + 1`` offsets between them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return body, at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that any bits of the result are usable as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = ODD) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def prefix_hash(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash of scrambled byte values, and the inverse powers that shift a part to the front."""
    symbols = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
    total = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum(symbols[body] * powers(len(body)), out=total[1:])
    return total, powers(len(body) + 1, INVERSE)


def span_hashes(total: np.ndarray, back: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``body[start:end]``: equal strings hash alike wherever they stand."""
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def words(body: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of bytes marked in the 256-entry table ``is_word``.

    Runs end at text boundaries."""
    inside = np.zeros(len(body) + 1, dtype=bool)
    inside[:-1] = is_word[body]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = offsets[:-1][np.diff(offsets) > 0]
    first[cut] = inside[cut]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, starts, starts
    last = inside[:-1].copy()
    last[:-1] &= ~inside[1:-1] | first[1:-1]
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and their text numbers.

    A text of fewer words, but not none, is one shingle."""
    if not len(hashes):
        return hashes, owner
    counts = np.bincount(owner)
    starts = np.cumsum(counts) - counts
    out = np.zeros(len(hashes), dtype=np.uint64)
    place = np.arange(len(hashes)) - starts[owner]
    for i in range(size):
        here = np.zeros(len(hashes), dtype=np.uint64)
        here[: max(0, len(hashes) - i)] = hashes[i:]
        here[place + i >= counts[owner]] = 0
        out = mix(out * ODD + here)
    keep = (place + size <= counts[owner]) | ((place == 0) & (counts[owner] < size))
    return out[keep], owner[keep]


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

#: Letters and digits of ASCII and every byte of a longer character.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
