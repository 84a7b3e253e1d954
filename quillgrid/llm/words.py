"""Words of many texts at once, as 64-bit hashes, with numpy over an Arrow batch's own bytes.

A word is a longest run of word bytes; upper and lower case of A-Z count as
equal.  All UTF-8 bytes of 0x80 and above are word bytes in both alphabets
below, so working on bytes finds the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into words in one go; bounds a task's memory.
SLICE_BYTES = 1 << 21

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def byte_table(separators: bytes) -> np.ndarray:
    """One 64-bit value per byte; 0 for separators, the same value for both cases of a letter."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words end at white space only.
SPACED = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Words:
    """The words of the texts of one slice: their hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, table: np.ndarray):
        """``data``: bytes of all texts, a separator after each; ``ends``: where each text's separator stands."""
        values = table[data]
        inside = values != 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        powers = _powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * powers[0][:-1], out=sums[1:])
        self.hashes = mix((sums[self.stops] - sums[self.starts]) * powers[1][self.starts])
        #: ``bounds[i]:bounds[i + 1]`` are the words of text i.
        self.bounds = np.concatenate([[0], np.searchsorted(self.starts, ends)])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]

    def texts(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse, modulo 2**64."""
    both = np.full((2, n), [[_FACTOR], [_INVERSE]], np.uint64)
    both[:, 0] = 1
    return tuple(np.multiply.accumulate(both, axis=1))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (none if there are fewer words)."""
    m = len(words) - n + 1
    if m <= 0:
        return words[:0]
    total = np.zeros(m, np.uint64)
    for k in range(n):
        total = total * np.uint64(_FACTOR) + words[k:k + m]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch that hold about ``limit`` bytes of text each; a longer text has a range of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size + 1
    if start < len(sizes):
        yield start, len(sizes)


def words_of(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """Words of an Arrow string array; a null is an empty text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = " ".join(pc.fill_null(texts, "").to_pylist() + [""]).encode()
    return Words(np.frombuffer(joined, np.uint8), np.cumsum(lengths + 1) - 1, table)


def pieces(texts: pa.Array, table: np.ndarray = SPACED, limit: int = SLICE_BYTES) -> Iterator[tuple[bytes, Words]]:
    """Bytes and words of texts; a single text beyond ``limit`` bytes comes in parts, cut where no word is torn."""
    if len(texts) != 1 or (pc.binary_length(texts)[0].as_py() or 0) <= limit:
        joined = " ".join(pc.fill_null(texts, "").to_pylist() + [""]).encode()
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        yield joined, Words(np.frombuffer(joined, np.uint8), np.cumsum(lengths + 1) - 1, table)
        return
    data = np.frombuffer(texts[0].as_buffer(), np.uint8)
    start = 0
    while start < len(data):
        stop, step = min(start + limit, len(data)), limit
        while stop < len(data) and not len(gaps := np.flatnonzero(table[data[stop - step:stop]] == 0)):
            stop, step = min(stop + limit, len(data)), min(limit, len(data) - stop)
        if stop < len(data):
            stop = stop - step + int(gaps[-1]) + 1
        part = data[start:stop].tobytes() + b" "
        yield part, Words(np.frombuffer(part, np.uint8), np.array([len(part) - 1]), table)
        start = stop


def words_in(text: str, table: np.ndarray = SPACED) -> np.ndarray:
    """Word hashes of a single text."""
    return words_of(pa.array([text], pa.string()), table).hashes


class HashIndex:
    """Finds which hashes of a long array belong to a small set; a table of bits rules out nearly all others first."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        size = 1 << max(16, int(16 * len(self.keys)).bit_length())
        self.mask = np.uint64(size - 1)
        self.sieve = np.zeros(size, bool)
        self.sieve[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of members of the set, and for each its place in ``keys``."""
        at = np.flatnonzero(self.sieve[hashes & self.mask])
        place = np.searchsorted(self.keys, hashes[at])
        place[place == len(self.keys)] = 0
        same = self.keys[place] == hashes[at] if len(self.keys) else np.zeros(0, bool)
        return at[same], place[same]
