"""Maximal-scoring segments of a score sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``, or -1 if there is none.
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for the best segment and, recursively, the best on either side of it.

    Uses the single-pass algorithm from Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal
    Scoring Subsequences" (1999).
    """
    candidates: list[_CandidateSegment] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
        candidates.append(
            _CandidateSegment(start, position + 1, total_before, total, lower_idx)
        )
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class Gumbel:
    """The extreme value distribution of segment scores, from Karlin and Altschul (1990).

    A random sequence of length ``n`` has on average ``density * n * exp(-decay * s)`` segments scoring above ``s``.
    """

    decay: float
    density: float

    def p_values(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability that a random sequence of each length has a segment scoring at least as high."""
        return -np.expm1(-self.density * lengths * np.exp(-self.decay * scores))

    def calibrated(
        self,
        scores: np.ndarray,
        lengths: np.ndarray,
        is_positive: np.ndarray,
        counts: np.ndarray,
    ) -> Gumbel:
        """Grid-search nearby parameters to best separate positive from random segments, weighted by ``counts``."""

        def loss(candidate: Gumbel) -> float:
            p_values = candidate.p_values(scores, lengths).clip(1e-3, 1 - 1e-3)
            penalty = (
                2 * np.log(candidate.decay / self.decay) ** 2
                + np.log(candidate.density / self.density) ** 2 / 8
            )
            return penalty - counts @ np.log(
                np.where(is_positive, 1 - p_values, p_values)
            )

        decays = self.decay * np.geomspace(0.25, 4, 17)
        densities = self.density * np.geomspace(1e-4, 1e4, 37)
        return min(
            (
                Gumbel(float(decay), float(density))
                for decay in decays
                for density in densities
            ),
            key=loss,
        )
