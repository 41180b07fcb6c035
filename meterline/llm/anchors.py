"""A ball tree over one task's integer points, used to find their nearest centroids (codebook entries).

Based on Moore, "The anchors hierarchy: using the triangle inequality to survive high dimensional data" (UAI 2000).
The tree is built middle-out: points are assigned to a few anchors, the anchors are merged bottom-up into larger
balls, and each anchor's points are partitioned recursively in the same way.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Square roots are rounded, so prune a centroid only if it exceeds the bound by more than this factor. Ties are kept.
_TOLERANCE_FACTOR = 1 + 1e-9

# Either an array of point indexes or a pair of nested groups.
Group = np.ndarray | tuple


class BallTree(NamedTuple):
    """An array-backed ball tree. Node `b` covers `counts[b]` consecutive `points`, starting at `starts[b]`.

    `sums[b]` caches their sum, and they lie within `radii[b]` of their floored mean. The node's children are `b + 1`
    and `seconds[b]`, which is 0 for a leaf. Point `i` corresponds to input row `order[i]`.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    seconds: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int) -> "BallTree":
        """Build a tree from one or more points. A leaf exceeds `leaf_size` only if all its points are equal."""
        exact_points = points.astype(_select_exact_dtype(points))
        order, starts, ends, right_children = _build_ball_tree(exact_points, leaf_size)
        prefix_sums = np.cumsum(
            np.vstack([np.zeros_like(points[:1]), points[order]]),
            axis=0,
            dtype=np.int64,
        )
        counts = ends - starts
        sums = prefix_sums[ends] - prefix_sums[starts]
        ordered = exact_points[order]
        pivots = (sums // counts[:, None]).astype(exact_points.dtype)
        squared_radii = [
            _squared_norms(ordered[a:b] - pivot).max()
            for a, b, pivot in zip(starts, ends, pivots)
        ]
        return cls(
            points[order],
            order.astype(np.int32),
            starts,
            counts,
            sums,
            np.sqrt(squared_radii),
            right_children,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def settle(self, centroids: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
        """Yield nodes that cover all points, each with one shared nearest-centroid index or one index per point.

        A node inherits its parent's candidates and prunes those that cannot be nearest to any of its points. If only
        one remains, the subtree is skipped. Ties go to the lowest centroid index.
        """
        dtype = _select_exact_dtype(self.points, centroids)
        pivots = (self.sums // self.counts[:, None]).astype(dtype)
        unique_indexes = np.sort(np.unique(centroids, axis=0, return_index=True)[1])
        stack = [(0, unique_indexes, centroids[unique_indexes].astype(dtype))]
        while stack:
            node, candidates, vectors = stack.pop()
            distances = np.sqrt(_squared_norms(vectors - pivots[node]))
            within_bound = (
                distances
                <= (distances.min() + 2 * self.radii[node]) * _TOLERANCE_FACTOR
            )
            if not within_bound.all():
                candidates = candidates[within_bound]
                vectors = vectors[within_bound]
            if len(candidates) == 1:
                yield node, int(candidates[0])
            elif right_child := self.seconds[node]:
                stack += [
                    (right_child, candidates, vectors),
                    (node + 1, candidates, vectors),
                ]
            else:
                scores = self.points[self.span(node)].astype(dtype) @ (-2 * vectors.T)
                scores += _squared_norms(vectors)
                yield node, candidates[scores.argmin(axis=1)]

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points nearest each centroid. Single-centroid nodes use cached totals."""
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        point_labels = np.full(len(self.points), -1)
        for node, nearest in self.settle(centroids):
            if isinstance(nearest, int):
                counts[nearest] += self.counts[node]
                sums[nearest] += self.sums[node]
            else:
                point_labels[self.span(node)] = nearest
        has_label = point_labels >= 0
        np.add.at(
            sums, point_labels[has_label], self.points[has_label].astype(np.int64)
        )
        return (
            counts + np.bincount(point_labels[has_label], minlength=len(centroids)),
            sums,
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each input row."""
        labels = np.empty(len(self.points), np.int64)
        for node, nearest in self.settle(centroids):
            labels[self.span(node)] = nearest
        inverse_order = np.argsort(self.order)
        return (
            labels[inverse_order],
            _squared_norms(self.points - centroids.astype(np.int64)[labels])[
                inverse_order
            ],
        )

    def span(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.counts[node])


def _build_ball_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, ...]:
    """Return the point permutation and each node's start, end and right child, with nodes in preorder."""
    leaves = []
    starts = []
    ends = []
    right_children = []
    stack: list[tuple[Group, int | None]] = [(np.arange(len(points)), None)]
    offset = 0
    while stack:
        group, parent_to_link = stack.pop()
        if parent_to_link is not None:
            right_children[parent_to_link] = len(starts)
        if isinstance(group, np.ndarray) and len(group) > leaf_size:
            group = _build_anchor_hierarchy(
                points[group], group, math.ceil(math.sqrt(len(group) / leaf_size))
            )
        starts.append(offset)
        if isinstance(group, tuple):
            stack += [(group[1], len(right_children)), (group[0], None)]
        else:
            leaves.append(group)
            offset += len(group)
        ends.append(offset)
        right_children.append(0)
    for node in reversed(np.flatnonzero(right_children)):
        ends[node] = ends[right_children[node]]
    return (
        np.concatenate(leaves),
        np.array(starts),
        np.array(ends),
        np.array(right_children),
    )


def _build_anchor_hierarchy(
    points: np.ndarray, indexes: np.ndarray, anchor_count: int
) -> Group:
    """Assign points to anchors, then repeatedly merge the two groups with the smallest enclosing ball."""
    anchors, labels, sq_dists = _select_anchors(points, anchor_count)
    masks = [labels == label for label in range(len(anchors))]
    groups: list[Group] = [indexes[mask] for mask in masks]
    centres = points[anchors].astype(np.float64)
    radii = np.sqrt([sq_dists[mask].max() for mask in masks])
    while len(groups) > 2:
        distances = np.sqrt(_squared_norms(centres[:, None] - centres))
        merged_radii = np.maximum(
            (distances + np.add.outer(radii, radii)) / 2, np.maximum.outer(radii, radii)
        )
        np.fill_diagonal(merged_radii, np.inf)
        left, right = sorted(divmod(merged_radii.argmin(), len(groups)))
        step = (merged_radii[left, right] - radii[left]) / (distances[left, right] or 1)
        centres[left] += step * (centres[right] - centres[left])
        radii[left] = merged_radii[left, right]
        groups[left] = (groups[left], groups.pop(right))
        centres = np.delete(centres, right, axis=0)
        radii = np.delete(radii, right)
    return tuple(groups) if len(groups) == 2 else groups[0]


def _select_anchors(
    points: np.ndarray, max_anchors: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return up to `max_anchors` anchors, plus each point's nearest-anchor index and squared distance.

    Uses farthest-first traversal. A point can be reassigned only if its distance to its current anchor exceeds half
    the distance between that anchor and the new one, so all other points are skipped.
    """
    anchors = [0]
    labels = np.zeros(len(points), np.intp)
    sq_dists = _squared_norms(points - points[0])
    while len(anchors) < max_anchors and sq_dists[farthest := sq_dists.argmax()] > 0:
        anchor_sq_dists = _squared_norms(points[anchors] - points[farthest])
        candidates = np.flatnonzero(sq_dists > (anchor_sq_dists / 4)[labels])
        new_sq_dists = _squared_norms(points[candidates] - points[farthest])
        is_nearer = new_sq_dists < sq_dists[candidates]
        labels[candidates[is_nearer]], sq_dists[candidates[is_nearer]] = (
            len(anchors),
            new_sq_dists[is_nearer],
        )
        anchors.append(farthest)
    return anchors, labels, sq_dists


def _select_exact_dtype(*arrays: np.ndarray) -> type:
    """Return float64, which multiplies much faster, if it represents all squared distances exactly, else int64."""
    max_abs = max(int(np.abs(array).max(initial=0)) for array in arrays)
    return np.float64 if arrays[0].shape[1] * (2 * max_abs) ** 2 < 2**53 else np.int64


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
