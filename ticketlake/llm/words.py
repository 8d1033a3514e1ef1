"""Words and their hashes for whole Arrow batches of text, without per-word Python.

A batch of texts is one UTF-8 buffer with offsets. Words are maximal runs of
bytes other than ASCII white space (space and 0x09-0x0D); every word gets a
64-bit hash from a prefix-sum polynomial, so the work is a handful of NumPy
passes over the buffer whatever the lengths of the texts are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = _POWERS[base] = _powers(base, max(n, 1 << 16))
    return have[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def lowered_bytes(column: pa.Array) -> np.ndarray:
    """The bytes of all texts end to end with A-Z in lower case; spans of ``words`` point into them."""
    return _LOWER[text_bytes(column)[0]]


@dataclass
class Words:
    """Words of a batch in text order."""

    start: np.ndarray  # first byte of each word in the batch buffer
    end: np.ndarray  # one past its last byte
    hash: np.ndarray  # 64-bit hash of its bytes
    first: np.ndarray  # n + 1 offsets: words first[i]:first[i + 1] belong to text i

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[:-1][(offsets[:-1] > 0) & (offsets[:-1] < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and may be empty."""
    out = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):
        # Prefix sums over a bounded stretch keep memory flat for large batches.
        low = int(start[done])
        upto = max(done + 1, int(np.searchsorted(end, low + _CHUNK, "right")))
        high = int(end[upto - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODE[data[low:high]] * powers(_BASE, high - low), out=sums[1:])
        s, e = start[done:upto] - low, end[done:upto] - low
        out[done:upto] = (sums[e] - sums[s]) * powers(_INVERSE, high - low + 1)[s]
        done = upto
    return mix(out ^ (end - start).astype(np.uint64))


def words(column: pa.Array, lower: bool = True) -> Words:
    """Split every text of an Arrow string column into hashed words."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    start, end = _spans(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
    return Words(start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and their n + 1 offsets.

    A text with fewer words gives one shingle made of all its words; a text
    without words gives none.
    """
    counts = np.diff(found.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    at = np.repeat(found.first[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, size), n)
    factors = powers(0xD6E8FEB86659FD93, size + 1)
    total = length.astype(np.uint64)
    for k in range(size):
        inside = k < length
        total = total + np.where(inside, found.hash[np.minimum(at + k, len(found.hash) - 1)], np.uint64(0)) * factors[k]
    return mix(total), offsets
