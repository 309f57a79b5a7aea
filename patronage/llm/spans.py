"""Words and hashes of spans over the UTF-8 bytes of many texts at once, with numpy.

Texts are laid into one buffer, each followed by a line end. The hash of any span comes from a
prefix sum, so words, runs of words and lines all cost a few array operations a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in buffers of about so many bytes; a longer text has a buffer of its own.
BUFFER_BYTES = 1 << 21

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))

_CODES = np.random.default_rng(20240229).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BUFFER_BYTES + (1 << 16)), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Buffer:
    """Some texts in one array of bytes. ``starts`` and ``ends`` hold each text's own bytes."""

    def __init__(self, texts: list[bytes]):
        self.bytes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.n = len(texts)

    def words(self, blank: np.ndarray = IS_BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words before each text's end, from 0."""
        gap = np.empty(len(self.bytes) + 1, bool)
        gap[0] = True
        np.take(blank, self.bytes, out=gap[1:])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.concatenate([[0], np.searchsorted(starts, self.ends)])

    def hasher(self, codes: np.ndarray = LOWER, which: int = 0):
        """A function from starts and ends to 64-bit hashes of those spans, by the first or the second
        of two independent hashes; bytes of equal code are equal."""
        power, inverse = _powers(len(self.bytes) + 1)
        sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(_CODES[which][codes][self.bytes] * power[:-1], out=sums[1:])
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def in_buffers(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lists of about ``BUFFER_BYTES``; null is empty."""
    texts = [value or b"" for value in texts.cast(pa.binary()).to_pylist()]
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BUFFER_BYTES:
            yield texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield texts[first:]


def buffers(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Buffer]]:
    """Slices of the batch, each with the buffer of its texts."""
    first = 0
    for texts in in_buffers(batch[column]):
        yield batch.slice(first, len(texts)), Buffer(texts)
        first += len(texts)


def word_windows(words: np.ndarray, cuts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, given the words' hashes and each text's bounds in
    them; a text of fewer words, but not none, is one window. Also the number of each window's text."""
    counts = np.diff(cuts)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), windows)
    first = ranges(cuts[:-1], windows)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        there = first + k < cuts[text + 1]
        total = total * np.uint64(_BASE) + np.where(there, words[np.where(there, first + k, 0)], np.uint64(k))
    return mix(total), text


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum() if len(lengths) else 0)
