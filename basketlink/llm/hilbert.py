"""Places of points along a Hilbert curve, which keeps near points near."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``points`` on the curve that fills its cube.

    Coordinates are integers of ``bits`` bits; all bits of a row together must fit
    into 63. Points whose places follow each other differ by one in one coordinate.
    """
    axes = [column.copy() for column in np.asarray(points, np.int64).T]
    # From the coarsest cubes to the finest: turn each so that the curve enters where the last left.
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for axis in axes:
            far = (axis >> level & 1).astype(bool)
            swapped = np.where(far, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(far, finer, swapped)
            axis ^= swapped
    # The corners of a cube are visited in the order of a Gray code.
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> level & 1
    return keys
