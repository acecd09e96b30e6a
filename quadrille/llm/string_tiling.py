"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) on arrays of word hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An odd base is invertible modulo 2^64; the inverse makes a window's hash independent of its position.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A match of ``length`` words, starting at ``pattern_start`` in the pattern and ``text_start`` in the text."""

    pattern_start: int
    text_start: int
    length: int


class RollingHash:
    """Computes the Karp-Rabin hashes of a sequence's sliding windows, in one pass for any window length."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), _BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._to_origin = np.cumprod(np.full(len(words), _INVERSE, np.uint64))

    def windows(self, length: int) -> np.ndarray:
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._to_origin[: len(window_sums)]


class _Side:
    """The pattern or text sequence, with a mask marking the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hash = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked words."""
        marked_counts = np.concatenate(([0], np.cumsum(self.marked)))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hash.windows(length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. Tiles are marked longest first, so any overlapping
        tile must cover one of the window's endpoints."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _have_match(pattern: _Side, text: _Side, length: int) -> bool:
    return not set(pattern.free_windows(length)[1].tolist()).isdisjoint(
        text.free_windows(length)[1].tolist()
    )


def _longest_match(pattern: _Side, text: _Side, low: int, high: int) -> int:
    """Binary search for the longest unmarked match length up to ``high``, given a match of length ``low``."""
    length = high
    while low < high:
        low, high = (
            (length, high) if _have_match(pattern, text, length) else (low, length - 1)
        )
        length = (low + high + 1) // 2
    return low


def _mark_matches(pattern: _Side, text: _Side, length: int) -> Iterator[Tile]:
    starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        *(column[::-1].tolist() for column in text.free_windows(length))
    ):
        starts_by_hash.setdefault(window_hash, []).append(start)
    for start, window_hash in zip(
        *(column.tolist() for column in pattern.free_windows(length))
    ):
        candidates = (
            starts_by_hash.get(window_hash, [])
            if pattern.is_free(start, length)
            else []
        )
        while candidates and not text.is_free(candidates[-1], length):
            candidates.pop()
        for text_start in reversed(candidates):
            pattern_span = slice(start, start + length)
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.words[pattern_span], text.words[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                yield Tile(start, text_start, length)
                break


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Return matches of at least ``min_match`` words that do not overlap in either sequence, longest first.

    Ties are broken by earliest position in the pattern, then by earliest position in the text.
    """
    sequences = (_Side(pattern), _Side(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_match and _have_match(*sequences, min_match):
        length = _longest_match(*sequences, min_match, max_length)
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles
