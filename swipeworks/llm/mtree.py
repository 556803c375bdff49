"""An M-tree for maximum inner product search (MIPS) over one shard of integer vectors.

Each vector is augmented with one extra component so that all have the same norm. A higher inner
product then means a shorter Euclidean distance, so the triangle inequality applies. Each entry of
an internal page stores the covering `radius` of its subtree, and every entry stores its
`parent_distance` to its page's routing entry (Ciaccia, Patella and Zezula, "M-tree", 1997).

Scores are exact integers. Distances are only used for pruning, with a margin for rounding error.
"""

import heapq
from collections import deque
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_ROUNDING_MARGIN = 1e-5


class Page(NamedTuple):
    """A tree node in columnar form. `target` holds vector ids in a leaf, otherwise page numbers."""

    is_leaf: bool
    target: np.ndarray
    vector: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray


class Tree(NamedTuple):
    """The tree's pages, root first, and the common norm (`length`) of the augmented vectors."""

    pages: list[Page]
    length: float


def build(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> Tree:
    """Bulk-load a tree top-down by sampling pivots and assigning each vector to the nearest one."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    max_squared_norm = max(squared_norms.max(), 1)
    points = np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
    rng = np.random.default_rng(0)

    pages = []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        members, parent_dists = queue.popleft()
        if len(members) <= page_size:
            pages.append(
                Page(
                    True, ids[members], vectors[members], 0 * parent_dists, parent_dists
                )
            )
            continue
        first_child = len(pages) + len(queue) + 1
        pivots = []
        radii = []
        for pivot, cluster in _cluster_points(points[members], page_size, rng):
            dists = np.linalg.norm(
                points[members[cluster]] - points[members[pivot]], axis=1
            )
            queue.append((members[cluster], dists))
            pivots.append(pivot)
            radii.append(dists.max())
        children = first_child + np.arange(len(pivots))
        pivot_vectors = vectors[members[pivots]]
        pages.append(
            Page(False, children, pivot_vectors, np.array(radii), parent_dists[pivots])
        )
    return Tree(pages, float(np.sqrt(max_squared_norm)))


def _cluster_points(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    fan_out = min(page_size, 2 * len(points) // page_size)
    pivots = rng.choice(len(points), fan_out, replace=False)
    nearest = (points @ points[pivots].T).argmax(axis=1)
    if np.bincount(nearest).max() <= 0.9 * len(points):
        return [(pivots[n], np.flatnonzero(nearest == n)) for n in np.unique(nearest)]
    # Duplicate vectors cannot be separated by distance, so fall back to an even split.
    order = np.argsort(points @ points[pivots[0]], kind="stable")
    return [(part[0], part) for part in np.array_split(order, fan_out)]


class BestFirstSearch:
    """A best-first search for a batch of queries that share page visits.

    After construction, `scores` and `ids` hold each query's top `k` results, with `scores` padded
    with `NO_SCORE` if there are fewer. `computed` is the number of inner products evaluated.
    """

    def __init__(self, tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree = tree
        self._own_ids = query_ids
        self._queries = queries
        self._lengths = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
        if self._lengths.max() * tree.length >= 2**62:
            raise OverflowError(
                "the inner products of these vectors may not fit into 64 bits"
            )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.computed = 0
        self._reach = np.full(len(queries), np.inf)
        self._waiting, self._arrival = [], count()

        self._enqueue(0, 0.0, np.arange(len(queries)), np.zeros(len(queries)))
        while self._waiting:
            *_, page, radius, query_idx, parent_dists = heapq.heappop(self._waiting)
            in_range = parent_dists - radius <= self._reach[query_idx]
            if in_range.any():
                self._visit(
                    tree.pages[page], query_idx[in_range], parent_dists[in_range]
                )

    def _enqueue(
        self, page: int, radius: float, query_idx: np.ndarray, dists: np.ndarray
    ) -> None:
        if len(query_idx):
            priority = (dists.min() - radius, next(self._arrival))
            heapq.heappush(self._waiting, (*priority, page, radius, query_idx, dists))

    def _visit(
        self, page: Page, query_idx: np.ndarray, parent_dists: np.ndarray
    ) -> None:
        lower_bounds = (
            np.abs(parent_dists[:, None] - page.parent_distance) - page.radius
        )
        unpruned = lower_bounds <= self._reach[query_idx, None]
        query_idx = query_idx[unpruned.any(axis=1)]
        entries = np.flatnonzero(unpruned.any(axis=0))
        if not len(entries):
            return
        scores = self._queries[query_idx] @ page.vector[entries].T
        self.computed += scores.size
        if page.is_leaf:
            self._offer(query_idx, page.target[entries], scores)
            return

        dists = self._distances(query_idx, scores)
        in_range = dists - page.radius[entries] <= self._reach[query_idx, None]
        nearest = dists.argmin(axis=1)
        for column, entry in enumerate(entries):
            # Visit each query's nearest subtree first, since it shrinks the search radius the most.
            for query_mask in (nearest == column, nearest != column):
                rows = query_mask & in_range[:, column]
                child = page.target[entry]
                radius = page.radius[entry]
                self._enqueue(child, radius, query_idx[rows], dists[rows, column])

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self._own_ids[query_idx, None] == ids] = NO_SCORE
        may_improve = (scores >= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[may_improve]
        scores = scores[may_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)

        full_idx = query_idx[self.scores[query_idx, -1] != NO_SCORE]
        margin = _ROUNDING_MARGIN * self._tree.length
        self._reach[full_idx] = (
            self._distances(full_idx, self.scores[full_idx, -1:])[:, 0] + margin
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert scores to Euclidean distances, scaling queries to the augmented vectors' norm."""
        cosines = scores / (self._lengths[query_idx, None] * self._tree.length)
        return self._tree.length * np.sqrt(np.maximum(2 - 2 * cosines, 0))
