"""Sets of word shingles as sorted 64-bit hashes, computed on whole texts with NumPy."""

from __future__ import annotations

import re

import numpy as np

# Lower-cases A-Z; words are runs of bytes other than space, tab, LF, VT, FF and CR.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
GAP = re.compile(rb"[ \t-\r]")
IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

PIECE = 1 << 18  # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15
U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP = _powers(BASE, PIECE)
DOWN = _powers(pow(BASE, -1, 1 << 64), PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all of its bits."""
    for _ in range(2):
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _hash_piece(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_GAP[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + U(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: bytes, lower: bool = True) -> np.ndarray:
    """One hash per word of ``text``, in order; memory besides the result is bounded."""
    text, found, at = text.translate(LOWER) if lower else text, [], 0
    while at < len(text):
        cut = len(text)
        if cut - at > PIECE:
            gap = GAP.search(text, at + PIECE // 2)
            cut = gap.start() if gap else cut
        data = np.frombuffer(text, np.uint8, cut - at, at)
        if len(data) > PIECE:  # a single word may be longer than a piece
            size = len(data)
            found.append(_hash_piece(data, _powers(BASE, size),
                                     _powers(pow(BASE, -1, 1 << 64), size)))
        else:
            found.append(_hash_piece(data, UP, DOWN))
        at = cut
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` words, in order, from the hashes of at least so many words."""
    size = len(words) - width + 1
    total = words[:size] * UP[1]
    for i in range(1, width):
        total += words[i : i + size] * UP[i + 1]
    return mix(total + U(width))


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words; a shorter text is one run of its words."""
    words = word_hashes(text or b"")
    return distinct(run_hashes(words, min(width, len(words)))) if len(words) else words
