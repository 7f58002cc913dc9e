"""Hashes of the words of many texts at once, for code that runs inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are found
and hashed on the encoded bytes with numpy, without making a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes hashed in one go; bounds the size of numpy's intermediate arrays.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LOW = np.uint64(0xFFFFFFFF)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class _Powers:
    """Powers of one odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(_BASE)


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """Position-free polynomial hash of ``values[start:end]`` for each start and end."""
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = SEPARATORS[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[0::2], edges[1::2]


def _pieces(data: bytes) -> Iterator[bytes]:
    """Parts of at most about ``CHUNK_BYTES``, cut between words only."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and not SEPARATORS[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of every word of one UTF-8 text, in order."""
    found = []
    for piece in _pieces(data):
        values = np.frombuffer(piece, dtype=np.uint8)
        starts, ends = word_bounds(values)
        found.append(mix(segment_hashes(_BYTE_VALUES[values], starts, ends, _BYTE_POWERS)))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def batched(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group texts so that each group holds about ``CHUNK_BYTES``; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHUNK_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts in one array, and the offset where each text starts.

    The offsets have one more entry than there are texts.
    """
    if len(texts) == 1:
        hashes = word_hashes(texts[0])
        return hashes, np.array([0, len(hashes)])
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = word_bounds(data)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    hashes = mix(segment_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS))
    return hashes, np.searchsorted(starts, text_starts)


_GRAM_POWERS = (_Powers(0xC2B2AE3D27D4EB4F), _Powers(0xA0761D6478BD642F))


def gram_hashes(hashes: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; ``family`` picks one of two hashes."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(hashes) - width + 1)
    return mix(segment_hashes(hashes, starts, starts + width, _GRAM_POWERS[family]))


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Smallest (or, with ``np.maximum``, largest) value of every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values
