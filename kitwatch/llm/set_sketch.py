"""SetSketch (Ertl 2021): registers that store a set's minimum hash values on a logarithmic scale.

Register ``i`` of a set is ``floor(1 - log(x, BASE))``, clipped to 16 bits, where ``x`` is the
smallest of the exponentially distributed values that hash function ``i`` assigns to its elements.
The sketch of a union is the register-wise maximum, and the probability of a register collision
between two sets is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from kitwatch.llm import arrays

REGISTER_DTYPE = np.dtype("<u2")
# Logarithm base of the registers and rate of the exponential distribution. With these values, sets
# of up to 2**32 elements are never clipped, and disjoint sets collide in 1 of 8,000 registers.
BASE = 1.0005
RATE = 25.0


def build_sketches(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per segment of 64-bit ``elements``. Empty sets get all zeros."""
    multipliers = arrays.mix64(np.arange(num_registers)).astype(np.uint32) | np.uint32(
        1
    )
    keys = arrays.mix64(elements).astype(np.uint32) | np.uint32(1)
    non_empty = bounds[1:] > bounds[:-1]
    starts = bounds[:-1][non_empty]
    hashed = np.empty_like(keys)
    minima = np.empty((num_registers, len(starts)), np.uint32)
    for multiplier, register_minima in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=hashed), starts, out=register_minima
        )
    exponential = -np.log1p(minima.T / -(2.0**32)) / RATE
    sketches = np.zeros((len(non_empty), num_registers), REGISTER_DTYPE)
    sketches[non_empty] = np.clip(
        1 - np.log(exponential) / np.log(BASE), 0, np.iinfo(REGISTER_DTYPE).max
    )
    return sketches


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointEstimator:
    """Jaccard similarity estimator for pairs of sketches whose set cardinalities are known.

    Uses the number of equal registers as well as the number in which each sketch is greater.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ) -> None:
        self._greater = (first > second).sum(axis=-1)
        self._less = (first < second).sum(axis=-1)
        self._equal = first.shape[-1] - self._greater - self._less
        self._u = first_size / (first_size + second_size)
        self._v = 1 - self._u

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate, using the closed form for a base near 1."""
        u, v = self._u, self._v
        a = u * u * (self._equal + self._less)
        b = v * v * (self._equal + self._greater)
        root = np.sqrt((a - b) ** 2 + 4 * self._greater * self._less * (u * v) ** 2)
        return (a + b - root) / (2 * (self._equal + self._greater + self._less) * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_greater = _greater_register_probability(self._u - self._v * similarity)
        p_less = _greater_register_probability(self._v - self._u * similarity)
        outcomes = (
            (self._greater, p_greater),
            (self._less, p_less),
            (self._equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def may_reach(self, threshold: float, max_log_ratio: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rejects a similarity of ``threshold`` or more."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio <= max_log_ratio)


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given its exclusive share of the union."""
    return -np.log1p(np.maximum(exclusive_fraction, 0) * (1 - BASE) / BASE) / np.log(
        BASE
    )
