"""Score upper bounds used to prune item clusters during exact vector search.

Each cluster is bounded by a cone around an axis. By the triangle inequality, the angle between a query and any item in
the cluster is at least the query's angle to the axis minus the cone's half-angle. The cosine of that minimum angle,
multiplied by the two vector norms, is an upper bound on the dot product.
"""

import math
from typing import NamedTuple

import numpy as np

from shelfrank.functions.arrays import scatter_add_rows, chunk_slices, normalize_rows

# Bucket width for grouping items by cosine similarity to their axis, so that outliers widen only their own cone.
RING_WIDTH = 0.2

_KMEANS_ITERATIONS = 3
_SAMPLES_PER_AXIS = 24
_SCORES_PER_BATCH = 2**20


def rounding_margin(dimensions: int) -> float:
    """Return an upper bound on cosine error from single-precision arithmetic or output rounding."""
    return (dimensions + 16) * 2.0**-22


def should_cluster(n_queries: int, n_items: int) -> bool:
    """Return whether clustering is worthwhile. For n items, it costs about as much as scoring 3 sqrt(n) queries."""
    return n_queries >= 8 * math.sqrt(n_items)


class Cones(NamedTuple):
    """Bounding cones, each with an index into the unit ``axes``, a minimum cosine to that axis and a maximum norm."""

    axes: np.ndarray
    axis_of: np.ndarray
    min_cosines: np.ndarray
    longest: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine to the axis and an upper bound on item cosines for each (unit query, cone) pair."""
        margin = rounding_margin(self.axes.shape[1])
        cosines = np.minimum(queries @ self.axes.T + margin, 1)
        axis_cos, axis_sin = (
            x.take(self.axis_of, axis=1)
            for x in (cosines, np.sqrt(1 - np.square(cosines)))
        )
        half_angle_cos = np.maximum(self.min_cosines - margin, -1)
        boundary_cos = axis_cos * half_angle_cos + axis_sin * np.sqrt(
            1 - np.square(half_angle_cos)
        )
        return axis_cos, np.where(axis_cos >= half_angle_cos, 1, boundary_cos) + margin


def fit_cone_axes(vectors: np.ndarray) -> np.ndarray:
    """Fit 2 sqrt(n) cone axes by running spherical k-means on a sample of the n vectors.

    A poor fit only widens the cones; it does not affect correctness.
    """
    n_axes = min(2 * math.isqrt(len(vectors)), len(vectors))
    rng = np.random.default_rng(0)
    sample_idx = rng.permutation(len(vectors))[: n_axes * _SAMPLES_PER_AXIS]
    sample = np.concatenate(
        [
            normalize_rows(vectors[sample_idx[batch]]).astype(np.float32)
            for batch in chunk_slices(len(sample_idx), n_axes)
        ]
    )
    axes = sample[:n_axes]
    for remaining_iterations in reversed(range(_KMEANS_ITERATIONS)):
        (nearest, cosines), sums = find_nearest_axes(sample, axes), np.zeros_like(axes)
        scatter_add_rows(sums, nearest, sample)
        if remaining_iterations:
            # Reseed the smallest clusters with vectors that are far from every axis.
            smallest_clusters = np.argsort(np.bincount(nearest, minlength=n_axes))[
                : n_axes // 8
            ]
            sums[smallest_clusters] = sample[
                np.argsort(cosines)[: 4 * len(smallest_clusters) : 4]
            ]
        axes = normalize_rows(sums).astype(sample.dtype)
    return axes


def find_nearest_axes(
    unit_vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest axis and its cosine similarity to that axis."""
    batches = chunk_slices(len(unit_vectors), max(_SCORES_PER_BATCH // len(axes), 1))
    nearest = np.concatenate(
        [(unit_vectors[batch] @ axes.T).argmax(axis=1) for batch in batches]
    )
    return nearest, np.einsum("ij,ij->i", unit_vectors, axes[nearest])
