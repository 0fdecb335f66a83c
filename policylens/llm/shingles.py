"""Word shingles of a text as 64-bit numbers."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
WEIGHT_BITS = 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers scrambled so that every bit depends on all bits."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def powers(count: int) -> np.ndarray:
    """Powers of one odd number, modulo 2**64."""
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(max(0, count - 1), _ODD))), dtype=np.uint64)[:count]


def word_numbers(text: str) -> np.ndarray:
    """A number for each word in order; case and anything but letters and digits don't count."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = _WORD_BYTE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    word = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    values = np.where(inside, _BYTE_VALUES[data] * powers(int(place.max()) + 1)[np.maximum(place, 0)], np.uint64(0))
    return mixed(np.add.reduceat(values, starts))


def shingle_elements(words: np.ndarray) -> np.ndarray:
    """The text's shingles as a sorted set in which repeats are elements of their own.

    Repeats keep the low bits that a shingle's weight goes by, so the share of
    common weight is the weighted Jaccard similarity of the texts. Fewer words than
    a shingle holds make one shingle; no words make none.
    """
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    numbers = words[size - 1 :].copy()
    for back in range(1, size):
        numbers = numbers * _ODD + words[size - 1 - back : len(words) - back]
    numbers = np.sort(mixed(numbers))
    first = np.concatenate(([True], numbers[1:] != numbers[:-1]))
    if not first.all():
        at = np.arange(len(numbers))
        repeat = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
        numbers = np.unique(numbers ^ (repeat * _ODD << np.uint64(WEIGHT_BITS)))
    return numbers


def weight_slots(elements: np.ndarray) -> np.ndarray:
    """Where the elements' weights stand in a table of 2**WEIGHT_BITS."""
    return (elements & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64)
