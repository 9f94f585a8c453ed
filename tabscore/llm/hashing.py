"""Vectorised word and shingle hashes over Arrow text columns.

Words are maximal runs of bytes other than space and 0x09-0x0D, after A-Z are
lower-cased. A word, and likewise a sequence of words, is represented by a
64-bit hash, so two different words are taken for one with a chance of 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
# Words hashed at a time, which bounds the scratch memory of a batch.
WORDS_AT_ONCE = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit integers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
# One random number for each byte at each of 64 places in a word; 0 for spaces.
_PLACES = random_words(64 * 256, 1).reshape(64, 256)
_PLACES[:, list(SPACES)] = 0
_PLACES = _PLACES.ravel()
_FACTORS = random_words(64, 2) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins; null is empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_groups(offsets: np.ndarray, size: int = 1 << 20) -> list[tuple[int, int]]:
    """Ranges of texts of about `size` bytes together, to bound the scratch memory."""
    bounds = [0]
    while bounds[-1] < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[bounds[-1]] + size, side="right")) - 1
        bounds.append(max(end, bounds[-1] + 1))
    return list(zip(bounds, bounds[1:]))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word begins; no word reaches over the bounds in `offsets`."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    return np.flatnonzero(begins)


def hash_words(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> np.ndarray:
    """The hash of each word, given where the words begin; of its lower case if `lower`."""
    out = np.empty(len(starts), dtype=np.uint64)
    for a in range(0, len(starts), WORDS_AT_ONCE):
        begins = starts[a:a + WORDS_AT_ONCE]
        stop = starts[a + WORDS_AT_ONCE] if a + WORDS_AT_ONCE < len(starts) else len(data)
        piece = data[begins[0]:stop]
        piece = _LOWER[piece] if lower else piece
        begins = begins - begins[0]
        lengths = np.diff(begins, append=len(piece))
        place = np.arange(len(piece), dtype=np.int32)
        place -= np.repeat(begins.astype(np.int32), lengths)
        at = place & 63
        at <<= 8
        at |= piece
        values = _PLACES.take(at)
        if lengths.max() > 64:
            values *= 2 * (place >> 6).astype(np.uint64) + np.uint64(1)
        out[a:a + WORDS_AT_ONCE] = np.add.reduceat(values, begins)
    return out


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts = word_starts(data, offsets)
    return hash_words(data, starts), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words of one text, in text order.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    width = min(size, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += words[i:i + n] * _FACTORS[i % 64]
        if i >= 63:
            total = mix(total)
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] - values.dtype.type(1)) != 0]


def distinct_runs(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each run, given where runs begin and end; none is empty.

    Runs of about one length are sorted together, as the rows of a matrix.
    """
    lengths = last - first
    out: list[np.ndarray] = [values[:0]] * len(lengths)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for width in np.unique(widths).tolist():
        same, step = np.flatnonzero(widths == width), max(1, WORDS_AT_ONCE * 4 // width)
        for runs in (same[i:i + step] for i in range(0, len(same), step)):
            inside = np.arange(width) < lengths[runs, None]
            # Places after a run's end hold the largest number, so they stay at the end.
            rows = np.full(inside.shape, np.iinfo(values.dtype).max, dtype=values.dtype)
            rows[inside] = values[(first[runs, None] + np.arange(width))[inside]]
            rows.sort(axis=1)
            inside[:, 1:] &= rows[:, 1:] != rows[:, :-1]
            ends = np.cumsum(inside.sum(axis=1)).tolist()
            found = rows[inside]
            for run, a, b in zip(runs.tolist(), [0, *ends], ends):
                out[run] = found[a:b]
    return out


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, first = word_hashes(column)
    return [distinct(shingle_hashes(words[a:b], size)) for a, b in zip(first, first[1:])]
