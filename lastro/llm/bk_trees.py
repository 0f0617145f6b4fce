"""BK-trees over 64-bit fingerprints, with construction and search vectorized per tree level.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a probe at distance d from
a node can only match in subtrees whose edge distance is between d - radius and d + radius.

A shard is a forest with one tree per key, stored in a single array in breadth-first order: first the roots, sorted by
key, then each node's children contiguously, sorted by distance. Bit d - 1 of `edges` marks a child at distance d.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lastro.llm.arrays import lengths_to_offsets, concat_ranges

NODE_DTYPE = np.dtype([("key", "<i8"), ("fingerprint", "<u8"), ("edges", "<u8")])
# _LOW_BIT_MASKS[d] selects the edges of distance d or less.
_LOW_BIT_MASKS = np.array([2**distance - 1 for distance in range(65)], np.uint64)
_VISITS_PER_STEP = 2**14


def build_forest(keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build one BK-tree of unsigned `fingerprints` per distinct key."""
    forest, size = np.zeros(len(keys), NODE_DTYPE), 0
    slots = keys
    while len(slots):
        # The first fingerprint in each empty slot becomes its node; the rest descend into that node's subtree.
        _, first_idx, parents = np.unique(slots, return_index=True, return_inverse=True)
        level = forest[size : size + len(first_idx)]
        level["key"], level["fingerprint"] = keys[first_idx], fingerprints[first_idx]
        distances = np.bitwise_count(fingerprints ^ level["fingerprint"][parents])
        keys, fingerprints, parents, distances = (
            a[distances > 0] for a in (keys, fingerprints, parents, distances)
        )
        np.bitwise_or.at(
            level["edges"],
            parents,
            _LOW_BIT_MASKS[distances] ^ _LOW_BIT_MASKS[distances - 1],
        )
        slots = parents * 65 + distances
        size = size + len(first_idx)
    return forest[:size]


def search_forest(
    forest: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) indices with the same key and a Hamming distance of at most `radius`."""
    fingerprints = forest["fingerprint"].copy()
    edges = forest["edges"].copy()
    probe_fingerprints = probes["fingerprint"].copy()
    first_child = lengths_to_offsets(np.bitwise_count(edges))
    num_roots = len(forest) - first_child[-1]
    first_child += num_roots
    lower_masks, upper_masks = (
        _LOW_BIT_MASKS[np.clip(np.arange(65) + shift, 0, 64)]
        for shift in (-radius - 1, radius)
    )

    root = np.searchsorted(forest["key"][:num_roots], probes["key"]).clip(
        max=num_roots - 1
    )
    has_tree = forest["key"][root] == probes["key"]
    stack = [(np.flatnonzero(has_tree), root[has_tree])]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _VISITS_PER_STEP:
            stack.append((probe[_VISITS_PER_STEP:], node[_VISITS_PER_STEP:]))
            probe = probe[:_VISITS_PER_STEP]
            node = node[:_VISITS_PER_STEP]
        distance = np.bitwise_count(
            probe_fingerprints[probe] ^ fingerprints[node]
        ).astype(np.intp)
        yield probe[distance <= radius], node[distance <= radius]

        num_skipped = np.bitwise_count(edges[node] & lower_masks[distance])
        fanout = np.bitwise_count(edges[node] & upper_masks[distance]) - num_skipped
        if len(active := np.flatnonzero(fanout)):
            stack.append(
                (
                    probe[active].repeat(fanout[active]),
                    concat_ranges(
                        first_child[node[active]] + num_skipped[active], fanout[active]
                    ),
                )
            )
