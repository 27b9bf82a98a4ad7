"""A flat view of many texts at once, so that word statistics are array operations.

Texts arrive as Arrow string columns, whose bytes lie in one buffer. The view
finds the words (runs of bytes other than space and tab to carriage return)
and hashes any substring in constant time from a running polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    _powers[base] = known
    return known[:count]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


class FlatTexts:
    """Bytes, word positions and substring hashes of a run of texts."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
        self.data = LOWER[data] if lower else data
        #: Text i is data[bounds[i]:bounds[i + 1]].
        self.bounds = offsets.astype(np.int64) - int(offsets[0])
        inside = ~IS_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.inside = inside
        #: Word k is data[starts[k]:ends[k]].
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: The words of text i are words[i] to words[i + 1] - 1.
        self.words = np.searchsorted(self.starts, self.bounds)
        self._running = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings data[start:end]; equal bytes hash alike."""
        if self._running is None:
            self._running = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), out=self._running[1:])
        back = powers(_INVERSE, len(self.data) + 1)
        return mix((self._running[ends] - self._running[starts]) * back[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums over the bytes of each text."""
        running = np.concatenate([[0], np.cumsum(flags)])
        return running[self.bounds[1:]] - running[self.bounds[:-1]]

    def per_text_words(self, values: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        running = np.concatenate([[0], np.cumsum(values)])
        return running[self.words[1:]] - running[self.words[:-1]]

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.words))


def runs(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch with about RUN_BYTES of text each, and their texts; a null text is empty."""
    texts = batch.column(column).fill_null("")
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + RUN_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop
