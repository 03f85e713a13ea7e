"""Partition the unit sphere with spherical k-means and find the cells to probe for each vector."""

import numpy as np
import pyarrow as pa

from assaylake.llm.words import lengths_to_offsets, concat_ranges

ROWS_PER_CHUNK = 256

# Tolerance that widens the probe margin enough to cover any rounding error.
_EPSILON = 1e-7


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack finite vectors as the rows of a zero-padded matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and keeps its squared
    norm from overflowing or underflowing.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(lengths)] = (
        vectors.flatten()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, k: int, iterations: int = 10) -> np.ndarray:
    """Fit up to ``k`` unit centroids. ``points`` must be unit vectors in random order."""
    centroids = points[:k].copy()
    chunks = np.array_split(points, len(points) // ROWS_PER_CHUNK + 1)
    for _ in range(iterations):
        nearest = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        is_nonzero = np.linalg.norm(sums, axis=1) > _EPSILON
        centroids[is_nonzero] = l2_normalise(sums[is_nonzero])
    return centroids


def assign_cells(
    vectors: pa.Array, n_cells: np.ndarray, centroids: np.ndarray, margin: float
) -> pa.ListArray:
    """Return each vector's primary cell among its first ``n_cells``, then the others to probe.

    A vector probes a cell if it is within ``margin`` of the hyperplane between that cell and its
    primary (nearest) cell. Two vectors at most ``2 * margin`` apart with different primary cells
    lie on opposite sides of such a hyperplane, so at least one probes the other's primary cell.
    """
    points = l2_normalise(to_matrix(vectors))
    n_dims = min(points.shape[1], centroids.shape[1])
    scores = points[:, :n_dims] @ centroids[:, :n_dims].T
    scores[np.arange(len(centroids)) >= n_cells[:, None]] = -np.inf
    primary_cells = scores.argmax(axis=1)
    centroid_distances = np.sqrt(
        (2 - 2 * centroids[primary_cells] @ centroids.T).clip(0)
    )
    rows, cells = np.nonzero(
        scores.max(axis=1, keepdims=True) - scores
        <= margin * centroid_distances + _EPSILON
    )
    primary_first = np.lexsort([cells != primary_cells[rows], rows])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(points)))
    return pa.ListArray.from_arrays(offsets, cells[primary_first].astype(np.int32))
