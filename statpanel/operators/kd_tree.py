"""A k-d tree for balanced spatial partitioning and nearest-neighbour search within one task."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Sentinel label for a leaf cell or subtree that contains points from more than one group.
MIXED_LABEL = np.iinfo(np.int64).min

# Approximate number of points per search bucket, and number of queries processed per chunk.
POINTS_PER_BUCKET = 256
_QUERIES_PER_CHUNK = 8192


class Points(NamedTuple):
    """Points with ``vectors`` for computing distances and ``places`` as partitioning coordinates."""

    vectors: np.ndarray
    places: np.ndarray
    groups: np.ndarray

    def take(self, rows: np.ndarray) -> "Points":
        """Select points by index or boolean mask."""
        return Points(*(field[rows] for field in self))


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in heap order: node ``i`` splits ``axes[i]`` at ``cuts[i]``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree with ``depth`` levels of median splits along the axis of greatest spread."""
        axes = np.zeros(2**depth, dtype=int)
        thresholds = np.zeros(2**depth)
        node_points = {1: points}
        for node in range(1, 2**depth):
            subset = node_points.pop(node)
            if len(subset):
                axes[node] = np.abs(subset - subset.mean(axis=0)).sum(axis=0).argmax()
                thresholds[node] = np.median(subset[:, axes[node]])
            is_right = subset[:, axes[node]] > thresholds[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(depth, axes, thresholds)

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell that contains each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axes[node]] > self.cuts[node])
        return node - 2**self.depth

    def branch_owners(self, cell_labels: dict[int, int]) -> np.ndarray:
        """Label each node with the group shared by all its leaf cells, or ``MIXED_LABEL``."""
        labels = np.full(2 ** (self.depth + 1), MIXED_LABEL)
        for cell, group in cell_labels.items():
            labels[2**self.depth + cell] = group
        for node in reversed(range(1, 2**self.depth)):
            labels[node] = (
                labels[2 * node]
                if labels[2 * node] == labels[2 * node + 1]
                else MIXED_LABEL
            )
        return labels

    def other_cells_within(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        groups: np.ndarray | None = None,
        node_labels: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every cell closer than its radius, excluding its own cell.

        ``node_labels`` from ``branch_owners`` prunes subtrees containing only the point's group.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        sq_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            offset = points[rows, self.axes[node]] - self.cuts[node]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), self.axes[node]] = offset**2
            crosses_split = far_sq_offsets.sum(axis=1) < radii[rows] ** 2
            near_child = 2 * node + (offset > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
            if node_labels is not None:
                keep_mask = node_labels[node] != groups[rows]
                rows = rows[keep_mask]
                node = node[keep_mask]
                sq_offsets = sq_offsets[keep_mask]
        cells = node - 2**self.depth
        is_other_cell = cells != self.cell_of(points)[rows]
        return rows[is_other_cell], cells[is_other_cell]


def search(
    queries: Points,
    points: Points,
    radii: np.ndarray,
    radius_factors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest neighbours in other groups.

    Distances are sorted ascending and padded with infinity. Each query searches its own bucket,
    then those within ``min(radius, current k-th distance)`` multiplied by its radius factor.
    """
    tree = KdTree.grow(
        points.places, (len(points.places) // POINTS_PER_BUCKET // 2).bit_length()
    )
    members = _group_by_label(
        np.arange(len(points.places)), tree.cell_of(points.places)
    )
    best_distances = np.full((len(radii), k), np.inf)
    best_indices = np.zeros((len(radii), k), dtype=int)

    def search_buckets(query_rows: np.ndarray, buckets: np.ndarray) -> None:
        for bucket, rows in _group_by_label(query_rows, buckets).items():
            if bucket in members:
                distances, indices = _k_nearest_in_bucket(
                    queries.take(rows), points.take(members[bucket]), k
                )
                distances = np.hstack([best_distances[rows], distances])
                indices = np.hstack([best_indices[rows], members[bucket][indices]])
                top_k = np.argsort(distances, axis=1)[:, :k]
                best_distances[rows] = np.take_along_axis(distances, top_k, axis=1)
                best_indices[rows] = np.take_along_axis(indices, top_k, axis=1)

    bucket_ids = tree.cell_of(queries.places)
    order = np.argsort(bucket_ids)
    for chunk in np.split(
        order, range(_QUERIES_PER_CHUNK, len(bucket_ids), _QUERIES_PER_CHUNK)
    ):
        search_buckets(chunk, bucket_ids[chunk])
        search_radii = (
            np.minimum(radii[chunk], best_distances[chunk, -1]) * radius_factors[chunk]
        )
        rows, buckets = tree.other_cells_within(queries.places[chunk], search_radii)
        search_buckets(chunk[rows], buckets)
    return best_distances, best_indices


def _k_nearest_in_bucket(
    queries: Points, points: Points, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank a bucket's points by a matrix product, then compute exact distances for the top ``k``."""
    origin = points.vectors[0]
    shifted = points.vectors - origin
    scores = (queries.vectors - origin) @ (-2 * shifted.T) + (shifted**2).sum(axis=1)
    same_group = queries.groups[:, None] == points.groups
    scores[same_group] = np.inf
    indices = np.argpartition(scores, min(k, len(shifted)) - 1, axis=1)[:, :k]
    distances = np.linalg.norm(
        queries.vectors[:, None] - points.vectors[indices], axis=2
    )
    distances[np.take_along_axis(same_group, indices, axis=1)] = np.inf
    return distances, indices


def _group_by_label(items: np.ndarray, labels: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(zip(unique_labels, np.split(items[order], starts)[1:], strict=True))
