"""Rolling hashes for overlapping windows of a long sequence, in constant time per window."""

from __future__ import annotations

import numpy as np

# Two odd 64-bit numbers with well-mixed bits.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

_POWER_TABLES: dict[int, np.ndarray] = {}


class RollingHashes:
    """Polynomial hashes of windows of ``codes``, using prefix sums. The high bits are best mixed."""

    def __init__(self, codes: np.ndarray, multiplier: int = MULTIPLIERS[0]):
        powers, self._inverse_powers = _get_power_tables(multiplier, len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.multiply(codes, powers[1:], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return signed 64-bit window hashes; equal windows hash the same at any position."""
        shifted = self._sums[starts + lengths] - self._sums[starts]
        return (shifted * self._inverse_powers[starts]).view(np.int64)


def _get_power_tables(multiplier: int, n: int) -> np.ndarray:
    """Return the first ``n`` powers of a multiplier and its modular inverse, cached for reuse."""
    if multiplier not in _POWER_TABLES or _POWER_TABLES[multiplier].shape[1] < n:
        factors = np.uint64([[multiplier], [pow(multiplier, -1, 2**64)]]).repeat(
            n, axis=1
        )
        _POWER_TABLES[multiplier] = np.cumulative_prod(
            factors, axis=1, include_initial=True
        )
    return _POWER_TABLES[multiplier][:, :n]
