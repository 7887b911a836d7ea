"""Hashes of all words of a text at once, without a Python object for each word."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

U = np.uint64
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.array([bool(SPACE.match(bytes([i]))) for i in range(256)])
BASE = 0x9E3779B97F4A7C15      # odd, so it has an inverse
PIECE = 1 << 20


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to n - 1, and their inverses, modulo 2 to the 64."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate(([U(1)], np.full(n - 1, b, U))), dtype=U) for b in (BASE, pow(BASE, -1, 1 << 64)))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of BASE and of its inverse."""
    return _powers(max(2 * PIECE, 1 << n.bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ values >> U(32)) * U(0xD6E8FEB86659FD93)
    return values ^ values >> U(29)


def _piece(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], ~IS_SPACE[letters], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(text))
    sums = np.concatenate(([U(0)], np.cumsum((letters + U(1)) * up[:len(letters)], dtype=U)))
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the start of each word, a word being a run without ASCII white space.

    Long texts are worked on in pieces of about a megabyte that end at white space."""
    hashes, starts, at = [np.empty(0, U)], [np.empty(0, np.int64)], 0
    while at < len(text):
        space = SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        found, where = _piece(text[at:end])
        hashes.append(found)
        starts.append(where + at)
        at = end
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` words, from the words' hashes."""
    runs = max(0, len(words) - width + 1)
    return mixed(sum((words[i:i + runs] * powers(width)[0][i] for i in range(width)), np.zeros(runs, U)))
