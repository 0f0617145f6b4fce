"""Cost-balanced packing of documents into training sequences.

Attention is masked at document boundaries, so a sequence's cost is the sum of its pieces' costs: linear in length for
the dense layers, quadratic for attention. Greedily assigning the longest document to the lowest-cost sequence with
enough capacity balances these costs, which reduces the time devices spend waiting for stragglers in a training step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    spark_partition_id,
    struct,
)

from lastro.llm.arrays import lengths_to_offsets, to_blobs
from lastro.llm.frames import (
    release_memory_between_batches,
    count_partitions,
    broadcast_model,
)
from lastro.llm.subwords import TextEncoder

_PIECE_FIELDS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 2**33


@dataclass(frozen=True)
class Packer:
    """Greedy, cost-balanced bin packing of documents into fixed-capacity sequences.

    `attention_parity` is the length at which attention costs as much as the dense layers, about twelve times the
    model's hidden size. `slack` is the fraction of padding allowed so that fewer documents have to be split. Documents
    are balanced in pools of about `pool_tokens` tokens, which bounds memory usage per task.
    """

    capacity: int = 2048
    attention_parity: float = 12288
    slack: float = 0.005
    pool_tokens: int = 2**20

    def cost(self, length: int) -> float:
        """Estimate the compute cost of a piece, in units of the dense-layer cost of one token."""
        return length + length * length / self.attention_parity

    def assign(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Assign documents of the given lengths to sequences. Return (sequence, offset, document, start, length) per piece.

        A document is split only if it fits in no sequence: it fills the emptiest one and the remainder is requeued.
        """
        pending_docs = [
            (-length, doc_index, 0) for doc_index, length in enumerate(lengths)
        ]
        heapq.heapify(pending_docs)
        num_sequences = max(
            count_partitions(sum(lengths), self.capacity),
            int(sum(lengths) * (1 + self.slack) / self.capacity),
        )
        # Lengths are non-increasing, so a sequence with room for the current document also has room for any later one.
        usage_heap = [
            (0, 0.0, sequence_index) for sequence_index in range(num_sequences)
        ]
        cost_heap = []
        pieces = []
        while pending_docs:
            negated_length, doc_index, start = heapq.heappop(pending_docs)
            remaining_length = -negated_length
            while usage_heap and usage_heap[0][0] + remaining_length <= self.capacity:
                used_tokens, cost, sequence_index = heapq.heappop(usage_heap)
                heapq.heappush(cost_heap, (cost, used_tokens, sequence_index))
            if cost_heap:
                cost, used_tokens, sequence_index = heapq.heappop(cost_heap)
            else:
                used_tokens, cost, sequence_index = heapq.heappop(usage_heap)
            length = min(remaining_length, self.capacity - used_tokens)
            pieces.append((sequence_index, used_tokens, doc_index, start, length))
            heapq.heappush(
                usage_heap,
                (used_tokens + length, cost + self.cost(length), sequence_index),
            )
            if length < remaining_length:
                heapq.heappush(
                    pending_docs, (length - remaining_length, doc_index, start + length)
                )
        return sorted(pieces)


def pack_documents(
    docs_df: DataFrame, encoder: TextEncoder, end_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack the tokens into sequences. Return one row per piece.

    Each piece has its `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `sequence_id` and
    `offset` in that sequence, its `ids` as little-endian unsigned 32-bit integers, and their checksum `ids_crc32`.
    Sequence ids are unique but not consecutive.

    Each task packs its own partition, which avoids a shuffle and any resulting skew. Rows are sorted first so that task
    retries are deterministic. A null or empty text is encoded as just `end_id`, and long texts span several sequences.
    Ties in length are broken by `doc_id`, and ties in cost go to the first sequence. Every row is treated as a separate
    document, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    broadcast_encoder = broadcast_model(docs_df.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for partition_id, doc_ids, tokens, doc_lengths in _iter_token_pools(
            release_memory_between_batches(batches),
            broadcast_encoder.value,
            end_id,
            packer.pool_tokens,
        ):
            sequence_indices, offsets, doc_indices, piece_starts, piece_lengths = (
                np.array(packer.assign(doc_lengths.tolist())).T
            )
            pool_offsets = lengths_to_offsets(doc_lengths)[doc_indices] + piece_starts
            ids = np.concatenate(
                [
                    tokens[start:end]
                    for start, end in zip(pool_offsets, pool_offsets + piece_lengths)
                ]
            )
            piece_columns = (
                piece_starts,
                piece_lengths,
                doc_lengths[doc_indices],
                partition_id * _SEQUENCES_PER_TASK
                + next_sequence_id
                + sequence_indices,
                offsets,
            )
            columns = [
                doc_ids.take(doc_indices),
                *piece_columns,
                to_blobs(ids, piece_lengths),
            ]
            yield pa.record_batch(columns, names=["doc_id", *_PIECE_FIELDS, "ids"])
            next_sequence_id += sequence_indices[-1] + 1

    sorted_df = docs_df.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    schema = f"doc_id {sorted_df.dtypes[0][1]}, {' long, '.join(_PIECE_FIELDS)} long, ids binary"
    pieces_df = sorted_df.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (partition id, doc ids, tokens, document lengths) for each pool of about `pool_tokens` tokens."""
    while True:
        buffer, buffered_tokens = [], 0
        for batch in batches:
            ids, lengths = encoder(batch["text"])
            buffer.append(
                (
                    batch["doc_id"],
                    np.insert(
                        ids.astype("<u4"), lengths_to_offsets(lengths)[1:], end_id
                    ),
                    lengths + 1,
                )
            )
            buffered_tokens += len(ids) + len(lengths)
            if buffered_tokens >= pool_tokens:
                break
        if buffered_tokens == 0:
            return
        doc_ids, tokens, lengths = zip(*buffer)
        yield batch["task"][0].as_py(), pa.concat_arrays(doc_ids), np.concatenate(
            tokens
        ), np.concatenate(lengths)


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and `piece_lengths` for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )
