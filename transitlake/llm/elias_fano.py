"""Elias-Fano lists: sorted numbers in little more than the bits that tell them apart.

Each number's low bits are packed side by side; its high part is a one in a bit
string, after as many zeros as the part's value. All methods work on whole
arrays and read only what they need, so the lists can be memory-mapped files."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

U = np.uint64


def _merged(words: np.ndarray, at: np.ndarray, bits: np.ndarray) -> None:
    """Or `bits` into `words` at the sorted places `at`."""
    if len(at):
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        words[at[first]] |= np.bitwise_or.reduceat(bits, first)


def _place_in_word(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the one with `rank` ones before it, in each 64-bit word."""
    place, left = np.zeros(len(words), np.int64), rank.copy()
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(words >> place.astype(U) & U((1 << width) - 1)).astype(np.int64)
        further = left >= below
        left -= np.where(further, below, 0)
        place += np.where(further, width, 0)
    return place


@dataclass
class EliasFano:
    """`ones` and `zeros` count the bits of either kind before each word of `high`."""
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        """The list for sorted `values`, all below `universe`."""
        n = len(values)
        width = max(0, (max(universe, 1) // max(n, 1)).bit_length() - 1)
        low = np.zeros(n * width // 64 + 2, U)
        if width and n:
            start = np.arange(n, dtype=np.int64) * width
            word, shift, part = start >> 6, (start & 63).astype(U), values & U((1 << width) - 1)
            _merged(low, word, part << shift)
            _merged(low, word + 1, part >> U(1) >> (U(63) - shift))
        bits = np.zeros((n + (universe >> width) + 1 + 63) // 64 * 64, np.uint8)
        bits[(values >> U(width)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view(U)
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)))
        return cls(width, low, high, ones, np.arange(len(ones)) * 64 - ones)

    def _low_part(self, i: np.ndarray) -> np.ndarray:
        start = i * self.low_bits
        word, shift = start >> 6, (start & 63).astype(U)
        return (self.low[word] >> shift | self.low[word + 1] << U(1) << (U(63) - shift)) & U((1 << self.low_bits) - 1)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """The place of the zero with k zeros before it."""
        word = np.searchsorted(self.zeros, k, "right") - 1
        return word * 64 + _place_in_word(~self.high[word], k - self.zeros[word])

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places `i`."""
        word = np.searchsorted(self.ones, i, "right") - 1
        part = word * 64 + _place_in_word(self.high[word], i - self.ones[word]) - i
        return part.astype(U) << U(self.low_bits) | self._low_part(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number not below each of `values` within its run of equal high parts, or -1
        where the value isn't in the list. Equal values side by side are looked up once."""
        new = np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))
        if not new.all():
            return self.find(values[new])[np.cumsum(new) - 1]
        part = (values >> U(self.low_bits)).astype(np.int64)
        first = np.where(part > 0, self._zero(np.maximum(part - 1, 0)) - part + 1, 0)
        end = self._zero(part) - part
        last = end.copy()
        wanted = values & U((1 << self.low_bits) - 1)
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) >> 1
            below = self._low_part(middle) < wanted[open_]
            first[open_] = np.where(below, middle + 1, first[open_])
            last[open_] = np.where(below, last[open_], middle)
        inside = np.flatnonzero(first < end)
        out = np.full(len(values), -1, np.int64)
        hit = inside[self._low_part(first[inside]) == wanted[inside]]
        out[hit] = first[hit]
        return out
