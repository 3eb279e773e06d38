"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, unless other separators are given. Spans of text
are compared by 64-bit hashes, which are worked out a part at a time: apart from
the text itself, a very long one needs memory only for its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is taken apart at once; longer texts come alone.
WORD_SLICE_BYTES = 512 << 10

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_RANDOM = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64, endpoint=False)
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_PART = 256 << 10  # bytes that are hashed together

# The first powers of the base and of its inverse.
_POWERS, _INVERSE = (
    np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(_PART - 1, base, np.uint64)]))
    for base in (_BASE, pow(_BASE, -1, 2**64))
)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.concatenate([np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])]


class Words:
    """Words of an array of texts without nulls.

    ``data``: all bytes, a line feed after each text. ``texts``: where texts
    begin, and the end. ``starts``, ``ends``: byte spans of the words.
    ``first``: index of each text's first word, and the number of words.
    ``separators``: which bytes belong to no word; a line feed must be one.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE):
        closed = pc.binary_join_element_wise(texts.cast(pa.large_string()), *pa.array(["", "\n"], pa.large_string()))
        _, offsets, data = closed.buffers()
        self.texts = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
        self.data = np.frombuffer(data, np.uint8)[self.texts[0] : self.texts[-1]] if len(closed) else np.zeros(0, np.uint8)
        self.texts = self.texts - self.texts[0]
        edges, before = [np.zeros(0, np.int32)], True
        for at in range(0, len(self.data), _PART):
            outside = separators[self.data[at : at + _PART]]
            turns = np.flatnonzero(np.diff(outside, prepend=before)) + at
            edges.append(turns.astype(np.int32 if len(self.data) < 2**31 else np.int64))
            before = outside[-1]
        edges = np.concatenate(edges)
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.texts)
        self._values = _RANDOM[_LOWER] if lower else _RANDOM

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans that follow one another; equal spans have equal hashes."""
        found = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):
            begin = int(starts[i])
            j = i + int(np.searchsorted(ends[i : i + _PART], ends.dtype.type(begin + _PART - 1), side="right"))
            if j > i:
                values = self._values[self.data[begin : ends[j - 1]]]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _POWERS[: len(values)], dtype=np.uint64)])
                low = starts[i:j] - begin
                found[i:j] = (sums[ends[i:j] - begin] - sums[low]) * _INVERSE[low]
                i = j
            else:
                found[i] = self._long_hash(begin, int(ends[i]))
                i += 1
        return mix(found)

    def _long_hash(self, start: int, end: int) -> int:
        total, scale = 0, 1
        for at in range(start, end, _PART):
            values = self._values[self.data[at : min(at + _PART, end)]]
            total += scale * int((values * _POWERS[: len(values)]).sum(dtype=np.uint64))
            scale = scale * pow(_BASE, _PART, 2**64) % 2**64
        return total % 2**64

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of the lines of all texts, without their line feeds."""
        ends = np.concatenate([np.zeros(0, np.int64), *(np.flatnonzero(self.data[at : at + _PART] == 10) + at for at in range(0, len(self.data), _PART))])
        return np.concatenate([np.zeros(min(1, len(ends)), np.int64), ends[:-1] + 1]), ends

    def byte_counts(self) -> np.ndarray:
        """How often each text has each of the 256 bytes."""
        counts = np.zeros((len(self.texts) - 1, 256), np.int64)
        for row, start, end in zip(counts, self.texts[:-1].tolist(), (self.texts[1:] - 1).tolist()):
            for at in range(start, end, _PART):
                row += np.bincount(self.data[at : min(at + _PART, end)], minlength=256)
        return counts

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts) - 1, dtype=np.int32), np.diff(self.first))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found *= np.uint64(_BASE)
        found += hashes[i : i + n]
    return mix(found)
