"""A ball tree over one shard of integer vectors, for batched maximum inner product search.

The score of any vector in a ball is at most `query . centre + |query| * radius` (Ram and Gray, "Maximum Inner-Product
Search using Cone Trees"). Each query prunes the nodes whose upper bound cannot improve on its current kth match.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

from lastro.llm.arrays import concat_ranges, run_start_mask

NO_SCORE, NO_ID = -(2**63), 2**63 - 1
# Bounds are widened by this fraction of the maximum possible score, which far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree. Node n has children 2n + 1 and 2n + 2, and covers the row range `spans[n]`."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
        """Build a tree by splitting each node at the median along the line through an approximate farthest pair."""
        depth = ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        balls = []
        for node in range(2 ** (depth + 1) - 1):
            start, end = spans[node]
            points = vectors[order[start:end]].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            balls.append((centre, distances.max(), ids[order[start:end]].min()))
            if node < 2**depth - 1:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(points @ (right_pivot - left_pivot), kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        min_dtype = np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0)))
        return cls(
            ids[order],
            vectors[order].astype(min_dtype),
            np.array(spans),
            *map(np.array, zip(*balls)),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


class TopKSearch:
    """Searches one tree for each query's top `k` matches that outrank its (score, id) threshold from other trees."""

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._tree = tree
        self._own_ids = query_ids
        self._queries = queries
        self._bar = thresholds
        self._floats = queries.astype(float)
        self._norms = np.linalg.norm(self._floats, axis=1)
        self._longest = np.linalg.norm(tree.centres[0]) + tree.radii[0]
        self._scores, self._ids = (
            np.repeat(column[:, None], k, axis=1) for column in thresholds.T
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, matched id and score of each match."""
        all_queries = np.arange(len(self._queries))
        first_leaf = len(self._tree.spans) // 2

        # Seed each query's pruning threshold by greedily following the higher upper bound down to one leaf.
        seed_nodes = np.zeros(len(all_queries), np.int64)
        while seed_nodes[0] < first_leaf:
            left = 2 * seed_nodes + 1
            seed_nodes = left + (
                self._bounds(all_queries, left + 1) > self._bounds(all_queries, left)
            )
        for leaf in np.unique(seed_nodes):
            self._scan(np.flatnonzero(seed_nodes == leaf), leaf)

        heap = [(0.0, 0, all_queries, self._bounds(all_queries, 0))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            kth_score = self._scores[active, -1]
            wins_ties = self._tree.first_ids[node] < self._ids[active, -1]
            active = active[
                ((bounds > kth_score) | ((bounds == kth_score) & wins_ties))
                & (seed_nodes[active] != node)
            ]
            if len(active) and node >= first_leaf:
                self._scan(active, node)
            elif len(active):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(active, child)
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))

        is_new = _ranks_higher(
            self._scores, self._ids, self._bar[:, :1], self._bar[:, 1:]
        )
        return (
            self._own_ids[is_new.nonzero()[0]],
            self._ids[is_new],
            self._scores[is_new],
        )

    def _bounds(self, active: np.ndarray, nodes: int | np.ndarray) -> np.ndarray:
        padded_radii = self._tree.radii[nodes] + _ROUNDING_TOLERANCE * self._longest
        centre_scores = np.einsum(
            "...d,...d->...", self._floats[active], self._tree.centres[nodes]
        )
        return np.floor(centre_scores + self._norms[active] * padded_radii)

    def _scan(self, active: np.ndarray, leaf: int) -> None:
        rows = slice(*self._tree.spans[leaf])
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        if (
            self._norms[active].max() * self._longest < 2**52
        ):  # float64 is exact in this range, and much faster.
            scores = (self._floats[active] @ vectors.T.astype(float)).astype(np.int64)
        else:
            scores = self._queries[active] @ vectors.T.astype(np.int64)
        is_better = _ranks_higher(
            scores, ids, self._scores[active, -1:], self._ids[active, -1:]
        )
        row_idx, col_idx = (is_better & (ids != self._own_ids[active, None])).nonzero()

        updated = active[np.unique(row_idx)]
        k = self._scores.shape[1]
        query_idx = np.concatenate([np.repeat(updated, k), active[row_idx]])
        candidate_scores = np.concatenate(
            [self._scores[updated].ravel(), scores[row_idx, col_idx]]
        )
        candidate_ids = np.concatenate([self._ids[updated].ravel(), ids[col_idx]])
        order = np.lexsort((candidate_ids, ~candidate_scores, query_idx))
        top_k = order[
            concat_ranges(
                np.flatnonzero(run_start_mask(query_idx[order])),
                np.full(len(updated), k),
            )
        ].reshape(-1, k)
        self._scores[updated], self._ids[updated] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
