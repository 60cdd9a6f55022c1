"""Small NumPy helpers for the work inside tasks."""

from __future__ import annotations

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_uint64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers."""
    mixed = numbers * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and wherever any column differs from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def find_run_lengths(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows begins, and its length."""
    bounds = np.concatenate([run_start_mask(*columns), [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start, as many numbers counting on from it as its length says, end to end."""
    before = lengths.cumsum() - lengths
    offsets = (starts - before * step).repeat(lengths)
    return offsets + np.arange(0, len(offsets) * step, step)


def find_sorted(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of `wanted` occur in the sorted array `known`, and the positions of those that do."""
    positions = np.searchsorted(known, wanted)
    found = positions < len(known)
    found[found] = known[positions[found]] == wanted[found]
    return found, positions[found]
