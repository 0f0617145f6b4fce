"""Incremental dictionary encoding, with word IDs that are stable across batches.

Arrow's `dictionary_encode` and `index_in` rebuild their hash table on every call, which would rehash the whole
vocabulary each time. Here the cost of a call scales with its input, regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from lastro.llm.arrays import lengths_to_offsets, from_blobs, splitmix64_mix

KEY_BYTES = 16
# Number of words processed at a time, chosen so that their arrays fit in the CPU cache.
_CACHED_WORDS = 2**15
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class WordSpans(NamedTuple):
    """Words represented as ascending start and end offsets into a UTF-8 buffer."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordSpans:
        """Build spans from a string array, treating each string as one word."""
        data, lengths = from_blobs(words, np.uint8)
        offsets = lengths_to_offsets(lengths)
        return cls(data, offsets[:-1], offsets[1:])

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Copy the words at `indices`, which must be ascending, into a string array."""
        offsets = np.append(
            np.stack([self.starts[indices], self.ends[indices]], axis=1), len(self.data)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Hash each word deterministically into one of `num_buckets` buckets."""
        hashes = np.concatenate(
            [
                splitmix64_mix(keys[:, 0] ^ splitmix64_mix(keys[:, 1]))
                for keys in self.keys()
            ]
        )
        return (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))

    def keys(self) -> Iterator[np.ndarray]:
        """Yield batches of keys, two uint64 values per word: its bytes, or its digest if it exceeds `KEY_BYTES`."""
        # XOR with 0x20 so that the zero padding of short words represents spaces, which words never contain.
        flipped = np.concatenate(
            [self.data ^ 0x20, np.zeros(KEY_BYTES, np.uint8)]
        ).tobytes()
        sliding_windows = np.ndarray(
            len(self.data) + 1, f"V{KEY_BYTES}", flipped, strides=1
        )
        masks = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
        for offset in range(0, max(len(self.starts), 1), _CACHED_WORDS):
            starts, ends = (
                self.starts[offset : offset + _CACHED_WORDS],
                self.ends[offset : offset + _CACHED_WORDS],
            )
            keys = sliding_windows[starts].view(np.uint64).reshape(-1, 2)
            lengths = ends - starts
            keys &= masks.take(lengths, axis=0, mode="clip")
            oversized = np.flatnonzero(lengths > KEY_BYTES)
            words = (
                flipped[start:end]
                for start, end in zip(
                    starts[oversized].tolist(), ends[oversized].tolist()
                )
            )
            keys[oversized] = np.frombuffer(
                b"".join(map(xxh3_128_digest, words)), np.uint64
            ).reshape(-1, 2)
            yield keys


class WordIndex:
    """Open-addressing hash table that assigns word IDs from 0 in first-seen order. Its load factor is at most 0.5."""

    def __init__(self):
        self._size = 0
        self._keys = np.zeros((1, 2), np.uint64)
        self._slots = np.full(2, -1, np.int32)

    def __len__(self) -> int:
        return self._size

    def find(self, words: WordSpans) -> np.ndarray:
        """Return the ID of each word, or -1 if it is not in the index."""
        return np.concatenate(
            [self._probe(keys, claim=False)[1] for keys in words.keys()]
        )

    def add(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Insert the words and return their IDs and the position of each new word's first occurrence."""
        ids, is_first = zip(*map(self._add, words.keys()))
        return np.concatenate(ids), np.flatnonzero(np.concatenate(is_first))

    def keep(self, mask: np.ndarray) -> None:
        """Keep only the words whose IDs are selected by `mask`, and renumber them consecutively."""
        self._rebuild(self._keys[: self._size][mask], len(self._keys))

    def _rebuild(self, keys: np.ndarray, capacity: int) -> None:
        self._size, self._keys, self._slots = (
            0,
            np.zeros((capacity, 2), np.uint64),
            np.full(2 * capacity, -1, np.int32),
        )
        for start in range(0, len(keys), _CACHED_WORDS):
            self._add(keys[start : start + _CACHED_WORDS])

    def _add(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insert keys under temporary IDs. Keys that claim a slot are new and then get consecutive final IDs."""
        start, end = self._size, self._size + len(keys)
        if end > len(self._keys):
            self._rebuild(self._keys[:start], 1 << end.bit_length())
        self._keys[start:end] = keys
        slots, ids = self._probe(keys, claim=True)
        temp_ids = np.arange(start, end, dtype=np.int32)
        unseen = np.flatnonzero(ids >= start)
        inserted = np.flatnonzero(is_first := ids == temp_ids)
        self._size += len(inserted)
        self._keys[start : self._size], self._slots[slots[inserted]] = (
            keys.take(inserted, axis=0),
            temp_ids[: len(inserted)],
        )
        ids[unseen] = self._slots.take(slots[unseen])
        return ids, is_first

    def _probe(self, keys: np.ndarray, claim: bool) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot and ID by quadratic probing.

        A missing key stops at an empty slot, and occupies it if `claim` is set.
        """
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0]
        hashes += keys[:, 1] * _HASH_MULTIPLIERS[1]
        hashes >>= 65 - len(self._slots).bit_length()
        slots, step = hashes.view(np.int64), 0
        ids, pending = self._visit(keys, slots, np.arange(len(keys)) if claim else None)
        while len(pending):
            step += 1
            slots[pending] = next_slots = (slots[pending] + step) & (
                len(self._slots) - 1
            )
            ids[pending], collisions = self._visit(
                keys.take(pending, axis=0), next_slots, pending if claim else None
            )
            pending = pending[collisions]
        return slots, ids

    def _visit(
        self, keys: np.ndarray, slots: np.ndarray, claims: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs in `slots` and the indices of colliding keys. The first claim on an empty slot wins."""
        ids = self._slots.take(slots)
        if claims is not None:
            free = np.flatnonzero(ids < 0)[::-1]
            claimed_slots = slots[free]
            self._slots.put(claimed_slots, self._size + claims[free])
            ids[free] = self._slots.take(claimed_slots)
        is_mismatch = (self._keys.take(ids, axis=0) != keys).view(np.uint16).ravel() > 0
        return ids, np.flatnonzero(is_mismatch & (ids >= 0))
