"""Geometry for a similarity join based on subspace partitioning and the pigeonhole principle.

Unit vectors with cosine similarity of at least t have a squared distance of at most `2 - 2 t`. If their coordinates
are split into m blocks, at least one block contributes no more than 1/m of that bound. A random rotation first
spreads the variance across the blocks, so that unrelated vectors are rarely that close in any block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from gableflow.llm.batches import expand_ranges

# Rotated coordinates are quantized to multiples of 1 / SCALE, so every task computes the same block distances.
SCALE = 2**14
_ROTATION_SEED = 7
_LEAF_SIZE = 64


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Subspaces:
    dims: int
    block_width: int
    min_cosine: float

    @property
    def blocks(self) -> int:
        return math.ceil(self.dims / self.block_width)

    @property
    def budget(self) -> float:
        """The per-block squared distance threshold, including a margin for worst-case rounding error."""
        return (
            SCALE * math.sqrt((2 - 2 * self.min_cosine) / self.blocks)
            + math.sqrt(self.block_width)
            + 1
        ) ** 2

    def rotation(self) -> np.ndarray:
        """Return a deterministic, distance-preserving matrix that maps vectors into a whole number of blocks."""
        gaussian = np.random.default_rng(_ROTATION_SEED).standard_normal(
            (self.blocks * self.block_width, self.dims)
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T

    def cells(
        self, points: np.ndarray, grid_bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to a grid of `2 ** grid_bits` equiprobable cells.

        Returns (point index, cell id, is home cell) arrays. Each point is assigned to its home cell, the one that
        contains it, and replicated to lower-numbered cells within `budget`. Two nearby points therefore share
        exactly one cell that is the home cell of at least one of them.
        """
        coord_dist = NormalDist(0, SCALE / math.sqrt(self.blocks * self.block_width))
        point_idx = np.arange(len(points))
        remaining_budget = np.full(len(points), self.budget)
        cell, home_cell = np.zeros((2, len(points)), np.int64)
        for axis in range(min(grid_bits, self.block_width)):
            n_bins = 2 ** len(range(axis, grid_bits, self.block_width))
            quantiles = np.rint(
                [coord_dist.inv_cdf(i / n_bins) for i in range(1, n_bins)]
            )
            edges = np.concatenate([[-np.inf], quantiles, [np.inf]])
            values = points[point_idx, axis]
            radius = np.sqrt(np.maximum(remaining_budget, 0))
            source_idx, bin_idx = expand_ranges(
                np.searchsorted(quantiles, values - radius),
                np.searchsorted(quantiles, values + radius) + 1,
            )
            delta = values[source_idx] - np.clip(
                values[source_idx], edges[bin_idx], edges[bin_idx + 1]
            )
            point_idx = point_idx[source_idx]
            cell = cell[source_idx] * n_bins + bin_idx
            remaining_budget = remaining_budget[source_idx] - delta**2
            home_cell = home_cell * n_bins + np.searchsorted(quantiles, points[:, axis])
        mask = cell <= home_cell[point_idx]
        return point_idx[mask], cell[mask], (cell == home_cell[point_idx])[mask]

    def range_join(
        self, points: np.ndarray, query_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query index, neighbour index) arrays for the pairs of points within `budget` in one block.

        Query points are split as in a k-d tree, and each node prunes the candidates too far from its bounding box.
        """
        points = points.astype(np.float64)
        sq_norms = np.einsum("ij,ij->i", points, points)
        stack = [(query_indices, np.arange(len(points)))] if len(query_indices) else []
        while stack:
            queries, candidates = stack.pop()
            box_min = points[queries].min(axis=0)
            box_max = points[queries].max(axis=0)
            deltas = points[candidates] - np.clip(points[candidates], box_min, box_max)
            candidates = candidates[
                np.einsum("ij,ij->i", deltas, deltas) <= self.budget
            ]
            if len(queries) > _LEAF_SIZE:
                sorted_queries = queries[
                    np.argsort(points[queries, np.argmax(box_max - box_min)])
                ]
                stack += [
                    (half, candidates) for half in np.array_split(sorted_queries, 2)
                ]
            else:
                sq_distances = (
                    sq_norms[queries, None]
                    + sq_norms[candidates]
                    - 2 * points[queries] @ points[candidates].T
                )
                left, right = np.nonzero(sq_distances <= self.budget)
                yield queries[left], candidates[right]
