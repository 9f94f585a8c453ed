"""Interns the word n-grams of many texts at once, in NumPy.

Texts are laid out as single-spaced words in one byte array, where an n-gram is a start and
a length. Each different n-gram of a block of words gets a slot of an open-addressed table,
found by its xxhash64 value and confirmed by its bytes. A slot keeps what is worked out once
for all occurrences: their number, and the n-gram's crc32 bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
import zlib

SPACE = 32
# Bytes of words: digits, small letters and everything beyond ASCII. Capitals are made small.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else SPACE for b in range(256)], dtype=np.uint8)
# Words whose n-grams share a table.
BLOCK_WORDS = 1 << 16
# Longer n-grams are hashed and compared one by one.
SHORT = 32
# The primes of xxhash64.
PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                 9650029242287828579, 2870177450012600261)]
# Masks for the first 0 to 8 bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def crc_tables() -> np.ndarray:
    """What each pair of bytes adds to a crc32 when 6, 4, 2 or 0 bytes follow it."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0))
    pair = np.arange(1 << 16, dtype=np.uint32)
    tables = []
    for _ in range(4):
        for _ in range(2):
            pair = (pair >> 8) ^ byte[pair & 255]
        tables.append(pair)
    return np.array(tables[::-1])


CRC = crc_tables()


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Slices:
    """Slices of one byte string, given as arrays of starts and sizes."""

    def __init__(self, data: bytes, starts: np.ndarray, sizes: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, sizes
        padded = data + bytes(8)
        # The eight bytes from every position on, as one number.
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()

    def get(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.sizes[i]]

    def hashes(self) -> np.ndarray:
        """xxhash64 of every slice."""
        p1, p2, p3, p4, p5 = PRIMES
        h = self.sizes.astype(np.uint64) + p5
        at, left = self.starts.copy(), np.where(self.sizes < SHORT, self.sizes, 0)
        for width in (8, 8, 8, 4, 1, 1, 1):
            on = np.flatnonzero(left >= width)
            value, x = self.eights.take(at.take(on)) & FIRST_BYTES[width], h.take(on)
            if width == 8:
                x = rotated(x ^ rotated(value * p2, 31) * p1, 27) * p1 + p4
            elif width == 4:
                x = rotated(x ^ value * p1, 23) * p2 + p3
            else:
                x = rotated(x ^ value * p5, 11) * p1
            h[on] = x
            at[on] += width
            left[on] -= width
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        h ^= h >> np.uint64(32)
        for i in np.flatnonzero(self.sizes >= SHORT):
            h[i] = xxhash.xxh64_intdigest(self.get(i))
        return h

    def crcs(self, which: np.ndarray) -> np.ndarray:
        """crc32 of the chosen slices."""
        at, sizes = self.starts[which], np.where(self.sizes[which] < SHORT, self.sizes[which], 0)
        crc = np.full(len(which), 0xFFFFFFFF, dtype=np.uint64)
        # The first step takes what is over a multiple of eight bytes, behind leading zeros.
        width = sizes % 8
        while True:
            on = np.flatnonzero(width)
            if len(on):
                n, old = width.take(on), crc.take(on)
                value = (self.eights.take(at.take(on)) & FIRST_BYTES.take(n)) ^ old
                pairs = (value << (64 - 8 * n).astype(np.uint64)).view(np.uint16).reshape(-1, 4)
                new = CRC[0].take(pairs[:, 0])
                for i in (1, 2, 3):
                    new ^= CRC[i].take(pairs[:, i])
                crc[on] = new ^ np.where(n < 4, old >> (8 * n).astype(np.uint64), 0)
                at[on] += n
                sizes[on] -= n
            if not sizes.any():
                break
            width = np.where(sizes > 0, 8, 0)
        crc ^= np.uint64(0xFFFFFFFF)
        for i in np.flatnonzero(self.sizes[which] >= SHORT):
            crc[i] = zlib.crc32(self.get(which[i]))
        return crc

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether two lists of slices have the same bytes, pair by pair."""
        same = self.sizes[one] == self.sizes[other]
        for at in range(0, SHORT, 8):
            on = np.flatnonzero(same & (self.sizes[one] > at) & (self.sizes[one] < SHORT))
            a, b = self.starts[one[on]] + at, self.starts[other[on]] + at
            mask = FIRST_BYTES[np.minimum(self.sizes[one[on]] - at, 8)]
            same[on] = (self.eights[a] ^ self.eights[b]) & mask == 0
        for i in np.flatnonzero(same & (self.sizes[one] >= SHORT)):
            same[i] = self.get(one[i]) == self.get(other[i])
        return same


@dataclass
class Interned:
    """The n-grams of a block: text and slot of each occurrence; bucket and count of each slot."""

    texts: np.ndarray
    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern_slices(slices: Slices) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every slice, the same for equal ones, and the slice in each slot (or -1)."""
    hashes, n = slices.hashes(), len(slices.starts)
    holders = np.full(1 << max(1, 2 * n - 1).bit_length(), -1, dtype=np.int64)
    slots = (hashes & np.uint64(len(holders) - 1)).astype(np.int64)
    left = np.arange(n)
    while len(left):
        at = slots.take(left)
        free = holders.take(at) < 0
        holders[at[free]] = left[free]
        found = holders.take(at)
        same = found == left
        check = np.flatnonzero(~same & (hashes.take(found) == hashes.take(left)))
        same[check] = slices.equal(found[check], left[check])
        left = left[~same]
        slots[left] = (slots[left] + 1) % len(holders)
    return slots, holders


def word_counts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All words, each followed by one space, and the number of words in each text."""
    data = FOLDED[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)]
    inside = data != SPACE
    after = np.append(False, inside[:-1]) & ~inside
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    before = np.searchsorted(np.flatnonzero(after), ends, side="right")
    return data[inside | after].tobytes(), np.diff(before, prepend=0)


def intern_ngrams(words: bytes, sizes: np.ndarray, longest: int,
                  buckets: int) -> Iterator[Interned]:
    """The runs of 1 to `longest` words of each text, a block of words at a time.

    Takes what `word_counts` gives. An n-gram's bucket is its crc32 modulo `buckets`.
    """
    ends = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == SPACE)
    starts = np.append(0, ends + 1)[:-1]
    texts, last = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.cumsum(sizes), sizes)
    for block in range(0, len(ends), BLOCK_WORDS):
        first = np.arange(block, min(block + BLOCK_WORDS, len(ends)))
        runs = [(first[first + n < last[first]], n) for n in range(longest)]
        begin = np.concatenate([i for i, _ in runs])
        end = np.concatenate([i + n for i, n in runs])
        base = starts[block]
        slices = Slices(words[base:ends[end.max()]], starts[begin] - base, ends[end] - starts[begin])
        slots, holders = intern_slices(slices)
        used = np.flatnonzero(holders >= 0)
        bucket = np.zeros(len(holders), dtype=np.int64)
        bucket[used] = slices.crcs(holders[used]) % np.uint64(buckets)
        yield Interned(texts[begin], slots, bucket, np.bincount(slots, minlength=len(holders)))
