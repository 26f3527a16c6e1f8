"""Vectorised word hashing over Arrow text columns.

Words are found and hashed with array operations on the column's own bytes, without a
Python object per word. Long columns are worked through in pieces, so memory stays
bounded by the piece size (or one word, if that is longer) besides 24 bytes a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PIECE_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def portions(batches, rows: int = 1000):
    """The same rows in batches of at most ``rows``, so that less is held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that their order says nothing about their origin."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < size:
        size = max(size, PIECE_BYTES + 4096)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


class WordReader:
    """Finds words as runs of bytes that are not separators; optionally folds A-Z."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.values = _VALUES.copy()
        if lower:
            self.values[65:91] = self.values[97:123]

    def read(self, column: pa.Array) -> Words:
        """Hashes and byte positions of all words of a string column; nulls hold none."""
        if column.null_count:
            column = column.fill_null("")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        parts, at, end = [], int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = self._cut(data, at, end, offsets)
            parts.append(self._piece(data, at, stop, offsets))
            at = stop
        hashes, starts, ends = (
            (np.concatenate(x) for x in zip(*parts, strict=True))
            if parts
            else (np.empty(0, t) for t in (np.uint64, np.int64, np.int64))
        )
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)

    def _cut(self, data: np.ndarray, at: int, end: int, offsets: np.ndarray) -> int:
        """Where the piece from ``at`` ends: at a text's end or a separator."""
        stop = at + PIECE_BYTES
        if stop >= end:
            return end
        bound = int(offsets[np.searchsorted(offsets, stop)])
        while stop < bound:
            gaps = np.flatnonzero(~self.is_word[data[stop : min(stop + 4096, bound)]])
            if len(gaps):
                return stop + int(gaps[0])
            stop += 4096
        return bound

    def _piece(self, data, at, stop, offsets):
        part = data[at:stop]
        word = self.is_word[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        lo, hi = np.searchsorted(offsets, [at, stop], side="right")
        joints = offsets[lo:hi] - at
        joints = joints[(joints > 0) & (joints < len(part))]
        first[joints] |= word[joints]
        last[joints - 1] |= word[joints - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(len(part))
        sums = np.cumsum(self.values[part] * up[: len(part)])
        h = sums[ends] - np.where(starts > 0, sums[starts - 1], np.uint64(0))
        return mix(h * down[starts]), starts + at, ends + 1 + at


@dataclass
class Words:
    """All words of a column: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]

    def slice_bytes(self, i: int, start: int, stop: int) -> bytes:
        """The bytes of text ``i`` from word ``start`` to before word ``stop``."""
        at = self.bounds[i]
        return self.data[self.starts[at + start] : self.ends[at + stop - 1]].tobytes()


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; empty if there are fewer."""
    if len(h) < width:
        return np.empty(0, np.uint64)
    out, done, run, size, factor = None, 0, h, 1, _STEP
    count = len(h) - width + 1
    while True:
        if width & size:
            piece = run[done : done + count]
            out = piece if out is None else out * factor + piece
            done += size
        if size * 2 > width:
            return mix(out)
        run = run[:-size] * factor + run[size:]
        size, factor = size * 2, np.uint64(int(factor) ** 2 % (1 << 64))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x
