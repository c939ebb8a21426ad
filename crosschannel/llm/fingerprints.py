"""Hashes of many byte strings at once, by prefix sums of a polynomial modulo 2**64."""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
#: Marks of the ASCII white space that separates words: space and \t \n \v \f \r.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@functools.lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    def cumulative(factor: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return cumulative(base), cumulative(pow(base, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the result (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes any spans of one byte array; equal strings get equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        room = 1 << max(16, int(len(data)).bit_length())
        up, self._down = _powers(room, base)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def rolling(self, width: int) -> np.ndarray:
        """The hash of each `width` bytes in a row, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of concatenated texts, and each text's first word's number.

    A word is a run of bytes marked in `is_word`; it never crosses from one text to the next. The
    words of text i are those from firsts[i] up to firsts[i + 1].
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)
