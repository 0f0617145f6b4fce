"""Exact duplicate detection: an item is a duplicate if it also occurs in a document with a smaller id.

Each block sends one claim per distinct item, consisting of its 128-bit digest and its minimum document id in the block.
Relays and owners (see `relays`) group the claims by digest, keep the minimum id, and flag the others as duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lastro.llm.arrays import from_blobs, to_blobs
from lastro.llm.relays import unpack_response_bits, build_responses, build_requests

CLAIM_SCHEMA = "block int, owner int, digests binary, first_ids binary"
MAX_DOC_ID = 2**63 - 1


class DigestOccurrences:
    """Item occurrences, given as digest bytes and document ids, grouped by exact digest."""

    def __init__(
        self, digests: np.ndarray, ids: np.ndarray, owner_count: int, span: int
    ):
        self._ids, self._span = ids, span
        self._digests, self._groups, self._first_ids = _group_by_digest(digests, ids)
        self._wanted = (self._digests[:, 0] % np.uint64(owner_count)).astype(
            np.int64
        ) // span
        self._order = np.argsort(self._wanted, kind="stable")

    def posted_by(self, block: int) -> pa.Table:
        """Build requests with each distinct digest and its minimum document id, one row per span of owners."""
        (target_spans, sizes), order = (
            np.unique(self._wanted, return_counts=True),
            self._order,
        )
        digests = to_blobs(self._digests[order], 2 * sizes)
        first_ids = to_blobs(self._first_ids[order], sizes)
        return build_requests(
            block, target_spans, self._span, digests=digests, first_ids=first_ids
        )

    def beaten(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the occurrences whose item also appears in a document with a smaller id, in any block."""
        is_remote_duplicate = np.empty(len(self._order), bool)
        is_remote_duplicate[self._order] = unpack_response_bits(
            responses, len(self._order)
        )
        return is_remote_duplicate[self._groups] | (
            self._first_ids[self._groups] < self._ids
        )


@dataclass(frozen=True)
class FirstOccurrenceResolver:
    """Resolves the first occurrence of each digest, with digests partitioned across `owner_count` owners."""

    owner_count: int

    def merge(self, requests: pa.Table) -> pa.Table:
        """Respond to each block with which of its claims are duplicates."""
        ids, sizes = from_blobs(requests["first_ids"], np.int64)
        _, groups, first_ids = _group_by_digest(
            from_blobs(requests["digests"], np.uint8)[0], ids
        )
        return build_responses(requests, first_ids[groups] < ids, sizes)

    def pass_on(self, requests: pa.Table, span: int, next_span: int) -> pa.Table:
        """Deduplicate the claims received by a relay, forwarding the minimum document id per digest."""
        return self._claims(requests.sort_by("block"), next_span).posted_by(
            requests["owner"][0].as_py()
        )

    def pass_back(
        self, requests: pa.Table, responses: pa.Table, span: int, next_span: int
    ) -> pa.Table:
        """Respond to a relay's blocks with the duplicates detected at this relay or at a later level."""
        requests = requests.sort_by("block")
        sizes = from_blobs(requests["first_ids"], np.int64)[1]
        return build_responses(
            requests, self._claims(requests, next_span).beaten(responses), sizes
        )

    def _claims(self, requests: pa.Table, span: int) -> DigestOccurrences:
        digests = from_blobs(requests["digests"], np.uint8)[0]
        ids = from_blobs(requests["first_ids"], np.int64)[0]
        return DigestOccurrences(digests, ids, self.owner_count, span)


def _group_by_digest(
    digests: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct digests as uint64 pairs, each entry's group index, and the minimum id per group."""
    encoded = pa.Array.from_buffers(
        pa.binary(16), len(ids), [None, pa.py_buffer(digests)]
    ).dictionary_encode()
    groups = encoded.indices.to_numpy()
    num_groups = len(encoded.dictionary)
    first_ids = np.full(num_groups, MAX_DOC_ID)
    np.minimum.at(first_ids, groups, ids)
    return (
        np.frombuffer(
            encoded.dictionary.buffers()[1] or b"", "<u8", 2 * num_groups
        ).reshape(-1, 2),
        groups,
        first_ids,
    )
