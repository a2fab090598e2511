"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog".

Each set element draws one exponentially distributed value per register. A register stores the
minimum, quantized on a decreasing logarithmic scale. The sketch of a union is therefore the
register-wise maximum, and two sets' registers collide with probability at least their Jaccard
similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from cartlake.llm.arrays import GOLDEN_RATIO_64, mix

# Adjacent quantization levels differ by a factor of BASE. With this RATE, 16-bit registers support
# sets of up to 10 ** 18 elements.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

ESTIMATE_STEPS = 12


def compute_sketches(
    hashes: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit element hashes.

    Each element generates ascending points with exponential gaps, each assigned to a random
    register. It stops once it exceeds all its set's minima, so in large sets one usually suffices.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(hashes))
    n_draws = 0
    while hashes.size:
        draw_indices = np.arange(
            n_draws, n_draws := n_draws + n_draws // 2 + 1, dtype=np.uint64
        )
        random_bits = mix(hashes + GOLDEN_RATIO_64 * draw_indices[:, None])
        uniform = ((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        flat_indices = set_indices * n_registers + (
            (random_bits & 0xFFFF).view(np.int64) * n_registers >> 16
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        hashes = hashes[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
    levels = 1 - np.log(minima / (RATE * n_registers)) / math.log(BASE)
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def required_band_count(
    threshold: float, registers_per_band: int, false_negative_rate: float
) -> int:
    """Return the LSH band count needed to meet ``false_negative_rate`` at similarity ``threshold``."""
    if threshold == 1:
        return 1
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(threshold**registers_per_band))
    )


@dataclass(frozen=True)
class Comparison:
    """Pairwise register counts and relative set sizes used to estimate Jaccard similarity."""

    n_registers: int
    n_greater: np.ndarray
    n_less: np.ndarray
    first_share: np.ndarray

    @classmethod
    def of(
        cls,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> "Comparison":
        """Compare one set against several others using their sketches and sizes."""
        n_greater = (sketch > other_sketches).sum(axis=1)
        n_less = (sketch < other_sketches).sum(axis=1)
        return cls(len(sketch), n_greater, n_less, size / (size + other_sizes))

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of the greater/less/equal register counts at ``similarity``."""
        first_share = self.first_share
        second_share = 1 - self.first_share
        p_greater = _exceedance_probability(first_share - second_share * similarity)
        p_less = _exceedance_probability(second_share - first_share * similarity)
        n_equal = self.n_registers - self.n_greater - self.n_less
        return (
            self.n_greater * np.log(p_greater)
            + self.n_less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )

    def estimate(self) -> np.ndarray:
        """Estimate similarity by maximizing the unimodal likelihood with a two-pass grid search."""
        smaller_share = np.minimum(self.first_share, 1 - self.first_share)
        max_similarity = smaller_share / (1 - smaller_share)
        low = np.zeros_like(max_similarity)
        high = max_similarity
        for _ in range(2):
            step = (high - low) / ESTIMATE_STEPS
            grid = low + step * np.arange(ESTIMATE_STEPS + 1)[:, None]
            best = low + step * self.log_likelihood(grid).argmax(axis=0)
            low = np.maximum(best - step, 0)
            high = np.minimum(best + step, max_similarity)
        return best

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects a similarity of ``threshold`` or more."""
        estimate = self.estimate()
        log_likelihood_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            threshold
        )
        return (estimate >= threshold) | (
            log_likelihood_ratio < -math.log(false_negative_rate)
        )


def _exceedance_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(-np.maximum(exclusive_share, 1e-15) * (1 - 1 / BASE)) / math.log(
        BASE
    )
