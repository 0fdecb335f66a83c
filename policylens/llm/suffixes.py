"""Suffixes in order, as far as a given depth."""

from __future__ import annotations

import numpy as np


# Two ranks and a position of so many bits fit in one number, which sorts much faster.
_BITS = 21


def _sorted_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of (first, second), and which pairs differ from the one before."""
    if len(first) < 1 << _BITS and first.max(initial=0) < 1 << _BITS and second.max(initial=0) < 1 << _BITS:
        ordered = np.sort((first << _BITS | second) << _BITS | np.arange(len(first)))
        order, ordered = ordered & (1 << _BITS) - 1, ordered >> _BITS
    else:
        keys = first << 32 | second
        order = np.argsort(keys)
        ordered = keys[order]
    return order, np.concatenate(([True], ordered[1:] != ordered[:-1]))


def sorted_suffixes(text: np.ndarray, depth: int, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the ``depth`` symbols that start there, and which differ from the one before.

    Ranks of short strings give those of strings up to twice as long (prefix doubling).
    ``starts`` limits the result to these positions. ``text`` holds fewer than 2**31
    numbers, all from 0 and below that; what follows its end is smaller than any.
    """

    def shifted(ranks: np.ndarray, by: int) -> np.ndarray:
        later = np.zeros(len(ranks), np.int64)
        later[: max(0, len(ranks) - by)] = ranks[by:]
        return later

    ranks, known = text.astype(np.int64) + 1, 1
    if text.dtype == np.uint8 and depth > 1:
        ranks, known = (ranks << 9) + shifted(ranks, 1), 2
    while 2 * known < depth:
        order, different = _sorted_pairs(ranks, shifted(ranks, known))
        ranks[order] = np.cumsum(different)
        known *= 2
        if different.all():
            break
    later = shifted(ranks, max(0, depth - known))
    if starts is None:
        return _sorted_pairs(ranks, later)
    order, different = _sorted_pairs(ranks[starts], later[starts])
    return starts[order], different
