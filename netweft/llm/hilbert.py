"""Map vectors to keys on several shifted Hilbert curves, each with its own random projection."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_AXES = 15
_BITS_PER_AXIS = 4
_MAX_SHIFT = 0.5


class HilbertCurves(NamedTuple):
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
        """Fit random projections, scaling each axis to unit variance on the normalized `sample`."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        axes = np.linalg.qr(
            rng.normal(size=(n_curves, dimension, min(_NUM_AXES, dimension)))
        ).Q
        stddevs = np.array([(sample @ curve_axes).std(axis=0) for curve_axes in axes])
        shifts = rng.uniform(0, _MAX_SHIFT, stddevs.shape)
        return cls(
            sample.mean(axis=0), axes / np.maximum(stddevs, 1e-9)[:, None], shifts
        )

    def keys(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the Hilbert keys of `unit_vectors` for each curve."""
        centred = unit_vectors - self.centre
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF so that grid cells are roughly equally populated.
            cdf = 0.5 + 0.5 * np.tanh(0.85 * (centred @ projection))
            cells = (cdf + shift) / (1 + _MAX_SHIFT) * 2**_BITS_PER_AXIS
            yield compute_hilbert_keys(
                cells.astype(np.int64).clip(0, 2**_BITS_PER_AXIS - 1), _BITS_PER_AXIS
            )


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in [0, 2**bits).

    Based on Skilling, "Programming the Hilbert curve" (2004). Keys must fit in 63 bits.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - level_bit))
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * level_bit
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
