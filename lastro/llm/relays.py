"""Request/response routing between data blocks and the owners of their keys, with one response bit per query.

A block sends one request row per owner. With millions of blocks and owners, each row would hold a single key, and a
hot key present in every block would overload its owner. Above `fan_out` blocks, requests therefore go through relays.
A relay serves a `span` of consecutive owners for a subset of the blocks: it merges their requests and forwards the
result as if it were a block itself. Responses follow the same route back.

This limits each node's fan-in and fan-out to `fan_out`, and its load to about one block's worth of keys.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lastro.llm.arrays import lengths_to_offsets, from_blobs, concat_ranges, to_blobs
from lastro.llm.frames import repartition_by_index

_RESPONSE_SCHEMA = "block int, owner int, questions long, bits binary"


class RequestAggregator(Protocol):
    """Interface for handling incoming requests at owners and relays."""

    def merge(self, requests: pa.Table) -> pa.Table:
        """Merge the requests received by an owner and return its responses."""

    def pass_on(self, requests: pa.Table, span: int, next_span: int) -> pa.Table:
        """Merge the requests received by a relay into requests for the next hop."""

    def pass_back(
        self, requests: pa.Table, responses: pa.Table, span: int, next_span: int
    ) -> pa.Table:
        """Answer the requests received by a relay using the `responses` from the next hop."""


@dataclass(frozen=True)
class RelayRouter:
    """Routes requests from `count` blocks to the same number of owners."""

    count: int
    fan_out: int

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError(f"The fan-out must be two or more: {self.fan_out}")

    @property
    def spans(self) -> list[int]:
        """The number of owners a receiver serves at each hop, using the fewest hops and a balanced fan-out."""
        num_hops = next(
            num_hops
            for num_hops in itertools.count(1)
            if self.fan_out**num_hops >= self.count
        )
        hop_fan_out = next(
            factor for factor in itertools.count(1) if factor**num_hops >= self.count
        )
        return [
            hop_fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))
        ]

    def by(self, index_col: str, df: DataFrame) -> GroupedData:
        """Repartition and group `df` by `index_col`, either `block` or `owner`."""
        # toDF assigns new column IDs, which avoids ambiguity when a DataFrame is cogrouped with one derived from it.
        return (
            repartition_by_index(df, index_col, self.count)
            .toDF(*df.columns)
            .groupBy(index_col)
        )

    def answered(
        self, requests: DataFrame, aggregator: RequestAggregator, hop: int = 0
    ) -> DataFrame:
        """Route the requests from `hop` to their owners and return the responses."""
        spans = self.spans[hop : hop + 2]

        def merge_requests(rows: pa.Table) -> pa.Table:
            return aggregator.merge(rows)

        def forward_requests(rows: pa.Table) -> pa.Table:
            return aggregator.pass_on(rows, *spans)

        def relay_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            return aggregator.pass_back(rows, responses, *spans)

        if len(spans) == 1:
            return self.by("owner", requests).applyInArrow(
                merge_requests, _RESPONSE_SCHEMA
            )
        next_responses = self.answered(
            self.by("owner", requests).applyInArrow(forward_requests, requests.schema),
            aggregator,
            hop + 1,
        )
        return (
            self.by("owner", requests)
            .cogroup(self.by("block", next_responses))
            .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
        )


def build_requests(
    block: int, span_indices: np.ndarray, span: int, **columns: pa.Array
) -> pa.Table:
    """Build one request row per owner span in `span_indices`, addressed to the receiver serving it for `block`."""
    receivers = (span_indices * span + block % span).astype(np.int32)
    return pa.table(
        {
            "block": np.full(len(span_indices), block, np.int32),
            "owner": receivers,
            **columns,
        }
    )


def build_responses(
    requests: pa.Table, bits: np.ndarray, query_counts: np.ndarray
) -> pa.Table:
    """Build one response row per request, splitting `bits` by `query_counts` and packing each slice into bytes."""
    byte_counts = -(-query_counts // 8)
    padded = np.zeros(8 * byte_counts.sum(), bool)
    padded[concat_ranges(8 * lengths_to_offsets(byte_counts)[:-1], query_counts)] = bits
    columns = {
        "questions": query_counts,
        "bits": to_blobs(np.packbits(padded), byte_counts),
    }
    return pa.table({"block": requests["block"], "owner": requests["owner"], **columns})


def unpack_response_bits(responses: pa.Table, expected_count: int) -> np.ndarray:
    """Unpack the response bits for one block, in query order."""
    responses = responses.sort_by("owner")
    (packed, byte_counts), query_counts = (
        from_blobs(responses["bits"], np.uint8),
        responses["questions"].to_numpy(),
    )
    if query_counts.sum() != expected_count:
        raise RuntimeError(
            "A block held other rows in an earlier pass. Write an unstable input to a table first."
        )
    return np.unpackbits(packed).view(bool)[
        concat_ranges(8 * lengths_to_offsets(byte_counts)[:-1], query_counts)
    ]
