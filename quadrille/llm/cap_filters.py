"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

Each filter is a direction. A unit vector passes it if their inner product reaches a fixed threshold,
the cap height. Similar vectors often collide in a filter, while unrelated ones rarely do. The directions
are the codewords of a product code: the dimensions are split into blocks, and a codeword concatenates
one entry from each block's small codebook. The few codewords that match a vector can therefore be
enumerated from the per-entry scores, without scanning the millions of others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are padded, since their blocks would be too narrow to distinguish vectors.
_MIN_WIDTH = 48
_MAX_ENTRIES = 256
# Expected number of matching codewords per vector and code. Codewords in a code share entries and
# tend to miss together, so many codes with short lists give better recall than a few with long lists.
_LIST_LENGTH = 0.5
# Expected number of other vectors that pass a vector's filter by chance.
_RANDOM_COLLISION_RATE = 1 / 128
_TRIAL_PAIRS, _TRIAL_CODES = 1024, 32


def _cap_height(width: int, area_fraction: float) -> float:
    """Return the height above which the given fraction of the unit sphere's surface lies."""
    heights = np.linspace(1, -1, 200_001)
    areas = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(heights[np.searchsorted(areas, area_fraction * areas[-1])])


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` product codes, each with ``entries ** blocks`` codewords."""

    width: int
    blocks: int
    entries: int
    height: float
    codes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        width: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build filters that keep random collisions among ``num_vectors`` vectors rare, with enough codes
        that a pair with cosine similarity exactly ``threshold`` collides with probability ``recall``.

        The collision probability depends only on the angle, so it is estimated from random pairs.
        """
        area_fraction = _RANDOM_COLLISION_RATE / max(num_vectors, 100)
        blocks = math.ceil(math.log(_LIST_LENGTH / area_fraction, _MAX_ENTRIES))
        width = blocks * math.ceil(max(width, _MIN_WIDTH) / blocks)
        entries = math.ceil((_LIST_LENGTH / area_fraction) ** (1 / blocks))
        trial = cls(
            width,
            blocks,
            entries,
            _cap_height(width, area_fraction),
            _TRIAL_CODES,
            seed,
        )

        planes = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(_TRIAL_PAIRS, width, 2))
        ).Q
        left, orthogonal = planes[..., 0], planes[..., 1]
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collisions = 0
        for (left_rows, left_codewords, _), (right_rows, right_codewords, _) in zip(
            trial._lists(left), trial._lists(right)
        ):
            shared = np.intersect1d(
                left_codewords * _TRIAL_PAIRS + left_rows,
                right_codewords * _TRIAL_PAIRS + right_rows,
            )
            collisions += len(np.unique(shared % _TRIAL_PAIRS))
        # Subtract one standard error so that an optimistic estimate does not result in too few codes.
        recall_per_code = max(collisions - math.sqrt(collisions), 1) / (
            _TRIAL_PAIRS * _TRIAL_CODES
        )
        return replace(
            trial, codes=math.ceil(math.log(1 - recall) / math.log(1 - recall_per_code))
        )

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a random rotation (sign flips and Hartley transforms) to spread each vector across all blocks."""
        for signs in np.random.default_rng(self.seed).choice(
            [-1.0, 1.0], (3, self.width)
        ):
            spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
            unit_vectors = spectrum.real - spectrum.imag
        return unit_vectors

    def code(self, code_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's dimensions and codebook, scaled so that every codeword has unit norm."""
        rng = np.random.default_rng([self.seed, code_idx + 1])
        codebooks = rng.standard_normal(
            (self.blocks, self.entries, self.width // self.blocks), np.float32
        )
        codebooks /= np.linalg.norm(codebooks, axis=2, keepdims=True) * math.sqrt(
            self.blocks
        )
        return rng.permutation(self.width).reshape(self.blocks, -1), codebooks

    def _lists(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """List-decode the vectors against each code. A codeword prefix is extended only if the best entries
        of the remaining blocks can still reach the cap height, so every extended prefix yields a match.
        """
        columns = np.ascontiguousarray(self.rotated(unit_vectors).T, np.float32)
        scores = np.empty((self.blocks, self.entries, len(unit_vectors)), np.float32)
        for code_idx in range(self.codes):
            dimensions, codebooks = self.code(code_idx)
            max_scores = np.matmul(codebooks, columns[dimensions], out=scores).max(
                axis=1
            )
            margin = max_scores.sum(axis=0) - self.height
            rows = np.flatnonzero(margin >= 0)
            margin = margin[rows]
            codewords = np.full(len(rows), code_idx)
            for block in range(self.blocks):
                slack = scores[block][:, rows] - max_scores[block, rows] + margin
                entry, prefix = np.nonzero(slack >= 0)
                rows = rows[prefix]
                margin = slack[entry, prefix]
                codewords = codewords[prefix] * self.entries + entry
            yield rows, codewords, margin

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs where the vector passes the filter, sorted by row, then nearest filter."""
        rows, filters, margins = map(np.concatenate, zip(*self._lists(unit_vectors)))
        order = np.lexsort((-margins, rows))
        return rows[order], filters[order]
