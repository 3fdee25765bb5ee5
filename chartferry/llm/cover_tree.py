"""Per-block cover trees and dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006) and is built top-down. The search and its
bound follow Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

SCALE_STEP = 1.3
"""Ratio of a node's radius to the covering radius used to form its children."""
ROUNDING_TOLERANCE = 1e-9
"""Relative margin added to bounds so that rounding error never prunes a top-k result."""

_CENTRES_PER_ROUND = 64


@dataclass(slots=True)
class Node:
    """A bounding ball for the tree's vectors in the ``rows`` slice, centred on the first one."""

    rows: slice
    centre: np.ndarray
    norm: float
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree over one or more vectors, reordered so that each node's rows are contiguous.

    Nodes with at most ``leaf_size`` rows are leaves, and very small siblings share a leaf:
    scoring them in one matrix product is cheaper than checking a bound for each.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
    ) -> None:
        self.ids = ids.copy()
        self.vectors = vectors.copy()
        self.root = self._node(0, len(ids))
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.rows.stop - node.rows.start > leaf_size:
                self._split(node, leaf_size)
                stack += node.children

    def _node(self, start: int, stop: int) -> Node:
        points = self.vectors[start:stop].astype(float)
        radius = np.linalg.norm(points - points[0], axis=1).max()
        return Node(
            slice(start, stop), points[0].copy(), np.linalg.norm(points[0]), radius
        )

    def _split(self, node: Node, leaf_size: int) -> None:
        offsets = self.vectors[node.rows].astype(float) - node.centre
        if node.radius:
            groups = list(
                _merge_small_groups(
                    _group_by_radius(offsets / node.radius, 1 / SCALE_STEP), leaf_size
                )
            )
        else:
            groups = np.array_split(np.arange(len(offsets)), 2)
        order = np.concatenate(groups)
        self.ids[node.rows] = self.ids[node.rows][order]
        self.vectors[node.rows] = self.vectors[node.rows][order]
        bounds = node.rows.start + np.cumsum([0, *map(len, groups)])
        node.children = [
            self._node(start, stop) for start, stop in zip(bounds, bounds[1:])
        ]


class DualTreeSearch:
    """Top-``k`` inner product search of a data tree for every vector in a query tree.

    Args:
        min_scores: Minimum score to accept for each row of the query tree, such as its ``k``-th
            best score from another block.

    Attributes:
        scores, ids: One row per row of the query tree, sorted by descending score with ties broken
            by the smaller id. Unfilled slots have a score of negative infinity.
        scored_pairs: Number of inner products computed; all other pairs were pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        skip_same_id: bool,
        min_scores: np.ndarray | float = -np.inf,
    ) -> None:
        self._queries = queries
        self._data = data
        self._skip_same_id = skip_same_id
        self._floors = np.full(len(queries.ids), min_scores, queries.vectors.dtype)
        self.scores = np.full((len(queries.ids), k), -np.inf, queries.vectors.dtype)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0
        stack = [(queries.root, data.root)]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(self, query: Node, data: Node) -> list[tuple[Node, Node]]:
        """Prune or score a node pair, or expand the non-leaf node with the larger radius.

        Data children are returned in ascending score order so that the best is popped first.
        """
        if _inner_product_upper_bound(query, data) < self._floors[query.rows].min():
            return []
        if data.children and (data.radius >= query.radius or not query.children):
            children = sorted(
                data.children, key=lambda child: query.centre @ child.centre
            )
            return [(query, child) for child in children]
        if not query.children:
            self._score_leaves(query.rows, data.rows)
        return [(child, data) for child in query.children]

    def _score_leaves(self, query_rows: slice, data_rows: slice) -> None:
        top_scores = self.scores[query_rows]
        top_ids = self.ids[query_rows]
        ids = self._data.ids[data_rows]
        products = self._queries.vectors[query_rows] @ self._data.vectors[data_rows].T
        self.scored_pairs += products.size
        is_candidate = products >= self._floors[query_rows, None]
        if self._skip_same_id:
            is_candidate &= self._queries.ids[query_rows, None] != ids
        rows, columns = np.nonzero(is_candidate)
        if not rows.size:
            return
        updated_rows = np.flatnonzero(is_candidate.any(axis=1))
        k = top_scores.shape[1]
        query_indices = np.concatenate((updated_rows.repeat(k), rows))
        scores = np.concatenate(
            (top_scores[updated_rows].ravel(), products[rows, columns])
        )
        candidate_ids = np.concatenate((top_ids[updated_rows].ravel(), ids[columns]))
        order = np.lexsort((candidate_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_rows)[:, None] + np.arange(k)
        ]
        top_scores[updated_rows], top_ids[updated_rows] = (
            scores[top_k],
            candidate_ids[top_k],
        )
        self._floors[query_rows] = np.maximum(
            self._floors[query_rows], top_scores[:, -1]
        )


def _inner_product_upper_bound(a: Node, b: Node) -> float:
    """Return an upper bound on the inner product of any vector in ``a`` with any in ``b``."""
    spread = a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
    return (
        a.centre @ b.centre + spread + ROUNDING_TOLERANCE * (a.norm * b.norm + spread)
    )


def _group_by_radius(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Greedily cluster points, yielding the row indices of each group.

    Each point is within ``radius`` of its group's centre (the first row), and centres are more
    than ``radius`` apart.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    remaining = np.arange(len(points))
    while remaining.size:
        centres = remaining[:_CENTRES_PER_ROUND]
        products = points[centres] @ points[remaining].T
        within_radius = (
            sq_norms[centres, None] + sq_norms[remaining] - 2 * products <= radius**2
        )
        is_unassigned = np.ones(len(remaining), bool)
        for centre, is_covered in enumerate(within_radius):
            if is_unassigned[centre]:
                yield remaining[is_covered & is_unassigned]
                is_unassigned &= ~is_covered
        remaining = remaining[is_unassigned]


def _merge_small_groups(
    groups: Iterator[np.ndarray], leaf_size: int
) -> Iterator[np.ndarray]:
    small_groups = []
    for group in groups:
        if len(group) > leaf_size // 8:
            yield group
        else:
            small_groups.append(group)
    if small_groups:
        rows = np.concatenate(small_groups)
        yield from np.array_split(rows, -(-len(rows) // leaf_size))
