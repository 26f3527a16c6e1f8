"""A compressed FM-index over word numbers: a wavelet tree of bit vectors with rank."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Rank over a sequence of numbers; one packed bit vector for each binary digit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for digit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> digit) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words))[:-1]]).astype(np.int64)
            zeros = len(bits) - int(bits.sum())
            self.levels.append((digit, words, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow each symbol's digits from position ``at`` to the bottom of the tree."""
        for digit, words, before, zeros in self.levels:
            slot = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[slot] + np.bitwise_count(words[slot] & mask)
            at = np.where((symbol >> digit) & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search for runs of at most ``depth`` words over many passages.

    Suffixes are sorted by their first ``depth`` words only, which is all that a search
    of that length can see. 0 parts the passages; words are numbered from 1.
    """

    def __init__(self, text: np.ndarray, alphabet: int, depth: int):
        order, shorter = self._sort(text, depth)
        self.suffixes = order
        last = text[order - 1]
        self.tree = WaveletTree(last, alphabet)
        counts = np.bincount(text, minlength=alphabet)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        symbols = np.arange(alphabet)
        self.shift = self.first[:-1] - self.tree.descend(symbols, np.zeros(alphabet, np.int64))
        # Where the suffixes begin and end that agree in all but the last word of depth.
        heads = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1]]))
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(text))))
        self.low, self.high = heads[group], np.append(heads, len(text))[group + 1]

    @staticmethod
    def _sort(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        n, size, rank = len(text), 1, text.astype(np.int64)

        def paired(left, by):
            right = np.zeros(n, np.int64)
            right[: n - by] = left[by:] + 1
            return left * (n + 2) + right

        while size * 2 <= depth - 1:
            rank = np.unique(paired(rank, size), return_inverse=True)[1]
            size *= 2
        order = np.argsort(paired(rank, depth - size), kind="stable")
        return order, paired(rank, depth - 1 - size)[order]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a word before each run whose suffix interval is [low, high)."""
        both = self.tree.descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return both[: len(low)] + self.shift[symbol], both[len(low) :] + self.shift[symbol]

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the last word of runs of full depth."""
        return self.low[low], self.high[low]


def earliest_owner(passages: list[np.ndarray], owners: np.ndarray, alphabet: int, depth: int) -> list[np.ndarray]:
    """For every run of ``depth`` words in each passage, the smallest owner of an equal run.

    The passages are indexed and then streamed through the index from their last word
    to their first. The matching statistic, capped at ``depth``, says when a run is long
    enough to report; its suffix interval then gives all places where it stands.
    """
    lengths = np.array([len(p) for p in passages])
    text = np.zeros(int(lengths.sum()) + len(passages), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(owners, lengths + 1)
    for start, p in zip(starts, passages, strict=True):
        text[start : start + len(p)] = p
    index = FMIndex(text, alphabet, depth)
    ranked = owner[index.suffixes]

    found, until = np.full(len(text), -1, np.int64), np.zeros(len(text), np.int64)
    run = np.argsort(-lengths, kind="stable")
    ends, left = (starts + lengths)[run], lengths[run]
    low = np.zeros(len(run), np.int64)
    high = np.full(len(run), len(text))
    for step in range(1, int(lengths.max()) + 1):
        active = int(np.searchsorted(-left, -step, side="right"))
        at = ends[:active] - step
        if step > depth:
            low, high = index.shorten(low[:active])
        low, high = index.extend(text[at], low[:active], high[:active])
        if step >= depth:
            found[at], until[at] = low, high
    hit = found >= 0
    out = np.full(len(text), np.iinfo(np.int64).max)
    if hit.any():
        # Intervals of full runs are equal or apart, so every second cut ends one.
        heads, some = np.unique(found[hit], return_index=True)
        cuts = np.stack([heads, until[hit][some]], axis=1).ravel()
        least = np.minimum.reduceat(np.append(ranked, out[0]), cuts)[::2]
        out[hit] = least[np.searchsorted(heads, found[hit])]
    return [out[s : s + max(0, n - depth + 1)] for s, n in zip(starts, lengths, strict=True)]
