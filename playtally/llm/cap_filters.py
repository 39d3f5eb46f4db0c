"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap *height*.
Similar vectors tend to pass the same filters. A code's directions are all concatenations of one codeword
per block. There are millions, but list decoding finds those a vector passes without scanning the rest.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

BLOCKS = 3
_MIN_DIMENSION = 64
_PASSED_PER_CODE = 2
_TRIAL_PAIRS = 4000
_DECODE_CELLS = 1 << 18


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` independently rotated product codes, each with ``words`` codewords per block."""

    dimension: int
    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def plan(
        cls,
        dimension: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_size: float,
        seed: int,
    ) -> "CapFilters":
        """Build filters so that two vectors with cosine similarity ``threshold`` collide with probability ``recall``.

        Each cap is sized to contain ``bucket_size`` of ``num_vectors`` uniformly distributed vectors. The
        number of codes needed for the target recall is estimated from random pairs. Each code is randomly
        rotated, so the estimate holds for any data. Low-dimensional vectors are zero-padded.
        """
        dimension = max(dimension, _MIN_DIMENSION)
        num_codewords = math.ceil(
            (_PASSED_PER_CODE * max(num_vectors, 100) / bucket_size) ** (1 / BLOCKS)
        )
        trial = cls(
            dimension,
            num_codewords,
            _compute_cap_height(dimension, _PASSED_PER_CODE / num_codewords**BLOCKS),
            1,
            seed,
        )
        left_keys, right_keys = (
            rows * trial.size + filters
            for rows, filters in map(
                trial.decode,
                _sample_pairs_at_cosine(
                    threshold, dimension, np.random.default_rng(seed)
                ),
            )
        )
        num_collisions = len(
            np.unique(np.intersect1d(left_keys, right_keys) // trial.size)
        )
        if num_collisions < 10:
            raise ValueError(
                f"a cosine of {threshold} is too low to tell neighbours from strangers by filters"
            )
        collision_prob = (num_collisions - math.sqrt(num_collisions)) / _TRIAL_PAIRS
        return replace(trial, codes=math.ceil(math.log(1 - recall, 1 - collision_prob)))

    @property
    def size(self) -> int:
        """The number of filters."""
        return self.codes * self.words**BLOCKS

    @cached_property
    def directions(self) -> np.ndarray:
        """Codewords indexed by (code, block, word, coordinate). Summing one per block gives a unit direction."""
        rng = np.random.default_rng([self.seed, 1])
        directions = np.empty(
            (self.codes, BLOCKS, self.words, self.dimension), np.float32
        )
        for code in directions:
            rotation, _ = np.linalg.qr(
                rng.normal(size=(self.dimension, self.dimension))
            )
            for block, basis in zip(code, np.array_split(rotation, BLOCKS)):
                block[:] = (
                    _l2_normalize(rng.normal(size=(self.words, len(basis))))
                    @ basis
                    / math.sqrt(BLOCKS)
                )
        return directions

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every filter that each vector passes, as parallel arrays of row indices and filter ids."""
        rows = []
        filters = []
        chunk_size = max(_DECODE_CELLS // self.words, 1)
        for start in range(0, len(unit_vectors), chunk_size):
            chunk = unit_vectors[start : start + chunk_size].astype(np.float32)
            for code, codewords in enumerate(
                self.directions[..., : unit_vectors.shape[1]]
            ):
                chunk_rows, chunk_filters = self._list_decode(
                    chunk @ codewords.swapaxes(1, 2), code
                )
                rows.append(chunk_rows + start)
                filters.append(chunk_filters)
        return np.concatenate(rows), np.concatenate(filters)

    def _list_decode(
        self, scores: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend candidates block by block, pruning those whose best possible score is below the cap height."""
        max_scores = scores.max(axis=2)
        rows = np.arange(scores.shape[1])
        filters = np.full(len(rows), code)
        slack = max_scores.sum(axis=0) - self.height
        for block in range(BLOCKS):
            next_slack = (
                scores[block, rows] + (slack - max_scores[block, rows])[:, None]
            )
            candidates, words = np.nonzero(next_slack >= 0)
            rows = rows[candidates]
            filters = filters[candidates] * self.words + words
            slack = next_slack[candidates, words]
        return rows, filters


def _compute_cap_height(dimension: int, area_fraction: float) -> float:
    """Return the height of the cap that covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, noise = _l2_normalize(rng.normal(size=(2, _TRIAL_PAIRS, dimension)))
    orthogonal = _l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
