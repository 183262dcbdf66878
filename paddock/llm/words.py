"""Words, lines and windows of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays.  Everything here works on the UTF-8 bytes
of a slice of texts: no Python loop runs per word.  Words are the stretches
without the six ASCII white-space characters, which never occur inside a
multi-byte character.

Hashes are Rabin-Karp polynomials modulo 2**64.  The base is odd, hence
invertible, so the hash of any stretch is a difference of prefix sums times an
inverse power: stretches of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size; each process keeps one table per base."""
    if base not in POWERS or len(POWERS[base][0]) < size:
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(1 << int(size).bit_length(), b, np.uint64)
            p[0] = 1
            tables.append(np.cumprod(p, dtype=np.uint64))
        POWERS[base] = tables[0], tables[1]
    return POWERS[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Mixed hashes of values[starts:ends], any number of stretches of any length."""
    p, inverse = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * p[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A slice of texts: their bytes, and the offsets of each text (one more than texts)."""
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        return Texts(LOWER[self.data], self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut an Arrow string array into runs of whole texts of about `limit` bytes (NULL: empty text)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    raw = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(raw):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words of a slice: the text each belongs to, its byte range, and its hash; `first` is the first word of each text."""
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of `width` words that lies in one text."""
        n = len(self.row) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.row[:n] == self.row[width - 1:])
        return at, stretch_hashes(self.hash, at, at + width, WORD_BASE)


def word_ranges(texts: Texts, word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte and end of every run of the flagged bytes, by default of those that are no white space."""
    word = ~IS_SPACE[texts.data] if word is None else word
    edge = np.zeros(len(word) + 1, bool)
    edge[texts.offsets] = True
    before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
    start = np.flatnonzero(word & ~(before & ~edge[:-1]))
    end = np.flatnonzero(word & ~(after & ~edge[1:])) + 1
    return np.searchsorted(texts.offsets, start, "right") - 1, start, end


def words(texts: Texts, word: np.ndarray | None = None) -> Words:
    """Words of a slice, with their hashes."""
    row, start, end = word_ranges(texts, word)
    return Words(row, start, end, stretch_hashes(texts.data, start, end, BYTE_BASE),
                 np.searchsorted(row, np.arange(len(texts) + 1)))


def stretches(texts: Texts, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of what lies between the breaks (ascending byte positions) of each text, at least one per text."""
    start = np.sort(np.r_[breaks + 1, texts.offsets[:-1]])
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, texts.offsets)) + 1)
    end = np.r_[start[1:] - 1, texts.offsets[-1]]
    last = np.r_[row[1:] != row[:-1], True]
    end[last] = texts.offsets[1:]
    return row, start, end


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Flags of the positions below `size` that any range [start, start + length) covers."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0
