"""Hilbert keys of randomly projected and shifted vectors, for maximum inner product search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES, BITS = 21, 3
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes)
    flip = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        flip ^= np.where(axes[-1] & mask, mask - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flip:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    """Divide vectors by ``radius`` and append a component that gives them unit norm.

    With one radius for all rows and each query divided by its own norm, maximum inner product
    search reduces to nearest neighbour search (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / np.reshape(radius, (-1, 1))
    extra_component = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
    return np.nan_to_num(np.column_stack([scaled, extra_component]), posinf=0, neginf=0)


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own random projection and shifted grid."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Fit curves with grids centred on the sample mean and scaled by its standard deviation."""
        rng = np.random.default_rng(seed)
        centre = points.mean(axis=0)
        dimensions = points.shape[1]
        bases = np.linalg.qr(
            rng.standard_normal((num_curves, max(dimensions, AXES), AXES))
        ).Q
        bases = bases[:, :dimensions]
        std_devs = np.maximum(
            ((points - centre) @ bases).std(axis=(1, 2), keepdims=True), 1e-9
        )
        return cls(
            centre, bases / std_devs, rng.uniform(0, MAX_SHIFT, (num_curves, 1, AXES))
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per point and one column per curve."""
        # Approximate the normal CDF so that points are distributed evenly across grid cells.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * ((points - self.centre) @ self.projections)
        )
        cells = ((quantiles + self.shifts) / (1 + MAX_SHIFT) * (1 << BITS)).astype(
            np.int64
        )
        return np.column_stack([hilbert_keys(grid, BITS) for grid in cells])
