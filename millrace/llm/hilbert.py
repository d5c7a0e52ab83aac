"""Order unit vectors along multiple randomly projected and shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves", 2001.
Nearby points can be far apart on one curve, but are rarely far apart on all of them.
"""

import numpy as np

NUM_AXES = 8
BITS_PER_AXIS = 16
# Sort key layout: the Hilbert index followed by an 8-byte id.
KEY_DTYPE = np.dtype(f"S{NUM_AXES * BITS_PER_AXIS // 8 + 8}")
# Maximum curve shift, as a fraction of the grid's side length.
MAX_SHIFT = 0.2


class ShiftedCurves:
    def __init__(self, dimensions: int, n_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        # Use orthogonal projections, where dimensionality allows, so the curves' errors are independent.
        width = min(dimensions, n_curves * NUM_AXES)
        bases = [
            np.linalg.qr(rng.normal(size=(dimensions, width)))[0]
            for _ in range(0, n_curves * NUM_AXES, width)
        ]
        self._directions = np.hstack(bases)[:, : n_curves * NUM_AXES] * np.sqrt(
            dimensions
        )
        self._shifts = rng.uniform(0, MAX_SHIFT, n_curves * NUM_AXES)
        self.n_curves = n_curves

    def keys(self, unit_vectors: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
        """Return each vector's sort key on one curve. Keys compare as bytes, with ids breaking ties within a cell."""
        axes = slice(curve * NUM_AXES, (curve + 1) * NUM_AXES)
        # Projections are roughly standard normal; tanh maps them to a roughly uniform distribution.
        coords = (1 + np.tanh(0.85 * (unit_vectors @ self._directions[:, axes]))) / 2
        cells = (
            (coords * (1 - MAX_SHIFT) + self._shifts[axes]) * ((1 << BITS_PER_AXIS) - 1)
        ).astype(np.uint16)
        id_bytes = ids.astype(">i8").view(np.uint8).reshape(-1, 8)
        return (
            np.hstack([hilbert_index(cells, BITS_PER_AXIS), id_bytes])
            .view(KEY_DTYPE)
            .ravel()
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell as big-endian bytes.

    Vectorized version of the transform in Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = np.array(cells.T, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the bits level by level gives the Gray-coded index.
    gray_bits = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_bits), axis=0).T
    )
