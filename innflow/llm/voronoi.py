"""Voronoi partitioning and distance bounds for the nearest-neighbour join.

The inner product is not a metric, so vectors are first mapped onto the unit sphere. Data vectors
are divided by the maximum norm and padded to unit length with an extra coordinate; queries are
normalized to unit length. A query's nearest neighbours on the sphere are then exactly the vectors
with the highest inner products.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from innflow.llm.words import enumerate_groups

# Margin added to distance bounds, well above the floating-point error of a distance.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphericalSpace:
    dimensions: int
    greatest_norm: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert the vectors to matrix rows, zero-padding short ones."""
        values = vectors.flatten().to_numpy()
        rows = np.zeros((len(vectors), self.dimensions), values.dtype)
        rows[enumerate_groups(vectors.value_lengths().to_numpy())] = values
        return rows

    def points(self, rows: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """Map rows onto the sphere. A zero query ties with every vector and maps to the origin."""
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        if as_queries:
            return np.hstack(
                [rows / np.where(norms > 0, norms, 1), np.zeros_like(norms)]
            )
        scale = self.greatest_norm or 1
        return np.hstack(
            [rows / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))]
        )

    def with_pivots(
        self, sample: np.ndarray, num_pivots: int, num_iterations: int = 4
    ) -> Self:
        """Return a copy with k-means pivots, initialized from the first ``num_pivots`` rows."""
        points = self.points(sample)
        pivots = points[:num_pivots]
        for _ in range(num_iterations):
            cells = pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.array(
                [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        return replace(self, pivots=pivots)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


class RoutingTable(NamedTuple):
    """The group and the search radius around the pivot for each cell that contains queries."""

    cells: np.ndarray
    groups: np.ndarray
    reach: np.ndarray


def plan_routes(
    pivots: np.ndarray,
    query_cells: pa.Table,
    representatives: pa.Table,
    k: int,
    group_queries: int,
) -> RoutingTable:
    """Compute each query cell's search radius and group neighbouring cells together.

    ``representatives`` are the data rows nearest to each pivot. By the triangle inequality, a query
    in cell i is at most ``radius[i] + |pivot i - pivot j| + distance`` from a representative of
    cell j. The ``k + 1``-th smallest of these values bounds the distance to the query's neighbours
    (``k + 1`` because the query's own row may be a representative). The neighbours therefore lie
    within that bound plus ``radius[i]`` of pivot i.
    """
    cells, sizes, radii = (
        query_cells[name].to_numpy() for name in ("cell", "size", "radius")
    )
    _, unique_indices = np.unique(
        representatives["vec_id"].to_numpy(), return_index=True
    )
    rep_cells, rep_distances = (
        representatives[name].to_numpy()[unique_indices]
        for name in ("cell", "distance")
    )
    pivot_distances = pairwise_distances(pivots[cells], pivots)
    padding = np.full(k + 1, np.inf)
    bounds = [
        np.partition(np.append(row[rep_cells] + rep_distances, padding), k)[k]
        for row in pivot_distances
    ]

    tour, unvisited = [0], set(range(1, len(cells)))
    while unvisited:
        tour.append(min(unvisited, key=pivot_distances[tour[-1], cells].__getitem__))
        unvisited.remove(tour[-1])
    query_offsets = np.cumsum(sizes[tour]) - sizes[tour]
    _, groups = np.unique(query_offsets // group_queries, return_inverse=True)
    return RoutingTable(
        cells[tour], groups, (2 * radii + bounds + DISTANCE_TOLERANCE)[tour]
    )
