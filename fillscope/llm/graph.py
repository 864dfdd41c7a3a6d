"""Connected components of a small graph held by one task."""

from __future__ import annotations

import numpy as np


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` joined by edges ``a[i] - b[i]``, the smallest node reachable."""
    roots = np.arange(size)
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = low[apart], high[apart]
        np.minimum.at(roots, b, a)
        while True:
            further = roots[roots]
            if (further == roots).all():
                break
            roots = further
