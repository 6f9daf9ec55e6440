"""Linear algebra helpers shared by the classifiers."""

import numpy as np


def nystrom_map(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps kernel values against the landmarks to explicit features.

    Dot products of those features approximate the kernel (Williams and Seeger, "Using the Nystrom
    method to speed up kernel machines", 2001). Components with near-zero eigenvalues are dropped,
    so duplicate landmarks are allowed.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_tolerance = eigenvalues > 1e-5 * eigenvalues.max(initial=0)
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique`` by sorting, which is several times faster than hashing integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
