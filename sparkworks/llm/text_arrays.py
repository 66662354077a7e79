"""Words and their hashes for many texts at once, as NumPy arrays over UTF-8 bytes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.  Texts are taken in
blocks of about a megabyte (a longer text is a block of its own), which bounds
the memory of a task whatever its number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
MAX_ROWS = 1 << 16
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` of consecutive texts; null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + MAX_ROWS, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span, equal for equal bytes."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes, by the index of its first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def window_starts(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Whether the ``size`` words from each word on lie within one text."""
    within = np.ones(max(total - size + 1, 0), bool)
    for k in range(1, size):
        cut = first[1:-1] - k
        within[cut[(cut >= 0) & (cut < len(within))]] = False
    return within


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingle hashes, ``A-Z`` lower-cased.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets)
    words = hash_spans(data, starts, ends)
    windows = hash_windows(words, size)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            keep = np.ones(len(found), bool)
            keep[1:] = found[1:] != found[:-1]
            sets.append(found[keep])
        elif b > a:
            sets.append(hash_windows(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            sets.append(windows[:0])
    return sets
