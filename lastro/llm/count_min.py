"""A distributed count-min sketch that scales with the corpus because no machine holds all of it.

Each data block builds a local sparse sketch and sends each slice to the task that owns it (see `relays`). That task
sums the sketches and responds with one bit per counter the block incremented, set if the total is at least two.
An item is estimated to be a duplicate if all its bits are set. Collisions only increase counters, so there are no
false negatives. A block sends each counter once, regardless of how often the item occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lastro.llm.arrays import lengths_to_offsets, from_blobs, splitmix64_mix, to_blobs
from lastro.llm.relays import unpack_response_bits, build_responses, build_requests

# Counter positions are delta-encoded. The high bits of the deltas are mostly zero and compress well.
SKETCH_SCHEMA = "block int, owner int, low binary, high binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with `depth` rows of `width` counters, flattened and partitioned into slices of `slice_width`."""

    depth: int
    width: int
    slice_width: int

    def of_block(self, block: int, hashes: np.ndarray, span: int = 1) -> pa.Table:
        """Build one block's sketch, with one row per non-empty group of `span` slices. Counts saturate at two."""
        return self._posts(
            block, *np.unique(self._counters(hashes), return_counts=True), span
        )

    def merge(self, requests: pa.Table) -> pa.Table:
        """Sum the blocks' counts for one slice and respond with whether each counter is at least two."""
        positions, counts, sizes = self._read(requests, 1)
        counters = np.zeros(self.slice_width, counts.dtype)
        np.add.at(counters, positions, counts)
        return build_responses(requests, counters[positions] > 1, sizes)

    def pass_on(self, requests: pa.Table, span: int, next_span: int) -> pa.Table:
        """Sum the sketches received by a relay into sparse requests for the next level."""
        relay, (positions, counts, _) = requests["owner"][0].as_py(), self._read(
            requests, span
        )
        unique_positions, inverse = np.unique(positions, return_inverse=True)
        first_counter = (relay - relay % span) * self.slice_width
        return self._posts(
            relay,
            first_counter + unique_positions,
            np.bincount(inverse, counts),
            next_span,
        )

    def pass_back(
        self, requests: pa.Table, responses: pa.Table, span: int, next_span: int
    ) -> pa.Table:
        """Propagate the responses received by a relay back to the requesting blocks."""
        positions, _, sizes = self._read(requests, span)
        unique_positions, inverse = np.unique(positions, return_inverse=True)
        return build_responses(
            requests,
            unpack_response_bits(responses, len(unique_positions))[inverse],
            sizes,
        )

    def estimated_repeated(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the block's items whose estimated count in the merged sketch is at least two."""
        rows = [np.unique(row, return_inverse=True) for row in self._counters(hashes)]
        offsets = lengths_to_offsets([len(counters) for counters, _ in rows])
        is_repeated = unpack_response_bits(responses, offsets[-1])
        return np.logical_and.reduce(
            [
                is_repeated[offset:][inverse]
                for offset, (_, inverse) in zip(offsets, rows)
            ]
        )

    def _counters(self, hashes: np.ndarray) -> np.ndarray:
        counters = np.empty((self.depth, len(hashes)), np.int64)
        for row in range(self.depth):
            hashes = splitmix64_mix(hashes)
            counters[row] = hashes % np.uint64(self.width) + np.uint64(row * self.width)
        return counters

    def _posts(
        self, block: int, counters: np.ndarray, counts: np.ndarray, span: int
    ) -> pa.Table:
        spans, positions = np.divmod(counters, span * self.slice_width)
        target_spans, sizes = np.unique(spans, return_counts=True)
        deltas = np.diff(positions, prepend=0)
        offsets = lengths_to_offsets(sizes)[:-1]
        deltas[offsets] = positions[offsets]
        encoded = 2 * deltas + (counts > 1)
        low = encoded.astype(np.uint16)
        high = (encoded >> 16).astype(self._high_type(span))
        return build_requests(
            block,
            target_spans,
            span,
            low=to_blobs(low, sizes),
            high=to_blobs(high, sizes),
        )

    def _read(
        self, requests: pa.Table, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode requests into span-relative counter positions, counts, and the number of counters per row."""
        low, sizes = from_blobs(requests["low"], np.uint16)
        high, _ = from_blobs(requests["high"], self._high_type(span))
        prefix_sums = lengths_to_offsets((high.astype(np.int64) << 16 | low) >> 1)
        return (
            prefix_sums[1:]
            - np.repeat(prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes),
            (1 + (low & 1)).astype(np.uint32),
            sizes,
        )

    def _high_type(self, span: int) -> np.dtype:
        return np.min_scalar_type(2 * span * self.slice_width >> 16)
