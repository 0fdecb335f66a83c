"""A compressed index of a text of numbers that counts any string by backward search."""

from __future__ import annotations

import numpy as np

from policylens.llm.suffixes import sorted_suffixes


class WaveletTree:
    """Symbols as one bit vector per bit of theirs, so a symbol can be counted in any prefix.

    On each level, symbols with a 0 bit come before those with a 1 bit, in unchanged order.
    """

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            before = np.concatenate(([0], counts[:-1])).astype(np.int32)
            self._levels.append((bit, words, before, len(ones) - np.count_nonzero(ones)))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def places(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end, counted from the symbol's own place on the last level."""
        for bit, words, before, zeros in self._levels:
            word = ends >> 6
            inside = words[word] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            ends = np.where(symbols >> bit & 1, zeros + ones, ends - ones)
        return ends


class FMIndex:
    """Counts strings of up to ``depth`` symbols in a text of numbers from 0 to ``most``.

    ``weights`` says how often each place of the text counts.
    """

    def __init__(self, text: np.ndarray, most: int, depth: int, weights: np.ndarray):
        order, _ = sorted_suffixes(text, depth)
        self._tree = WaveletTree(text[order - 1], max(1, int(most).bit_length()))
        counts = np.bincount(text, minlength=most + 1)
        self._first = np.cumsum(counts) - counts - self._tree.places(np.arange(most + 1), np.zeros(most + 1, np.int64))
        self._counted = np.concatenate(([0], np.cumsum(weights[order])))

    def before(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with the symbol and go on as those from low to high do."""
        found = self._tree.places(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        first = self._first[symbols]
        return first + found[: len(symbols)], first + found[len(symbols) :]

    def match_starts(self, text: np.ndarray, ends: np.ndarray, least: np.ndarray, times: int = 2) -> np.ndarray:
        """Where the longest string of ``text`` up to each end starts that counts ``times`` or more.

        The search goes back symbol by symbol, as far as ``least``; ends are exclusive.
        """
        starts = ends.copy()
        going = np.flatnonzero(ends > least)
        low, high = np.zeros(len(going), np.int64), np.full(len(going), len(self._counted) - 1)
        while len(going):
            low, high = self.before(text[starts[going] - 1], low, high)
            held = self._counted[high] - self._counted[low] >= times
            starts[going[held]] -= 1
            held &= starts[going] > least[going]
            going, low, high = going[held], low[held], high[held]
        return starts
