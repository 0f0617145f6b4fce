"""Cross-document passage deduplication with a count-min sketch prefilter.

Documents are partitioned into blocks once, and the output of that shuffle is read three times:

1. Each block builds a sketch of its word windows, and the sketches are merged (`count_min`).
2. Each block sends every candidate duplicate window once, with the first document that contains it. Candidates are
   grouped exactly, and each block is told which occur in an earlier document in another block (`first_holders`).
3. Each block removes the words covered by its duplicate occurrences.

A unique window costs a few bytes of shuffle. A window that occurs everywhere costs one entry per block. In a large
corpus those entries are merged at intermediate hops (`relays`), so no task receives more than `fan_out` of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lastro.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from lastro.llm.count_min import SKETCH_SCHEMA, CountMinSketch
from lastro.llm.first_holders import (
    CLAIM_SCHEMA,
    MAX_DOC_ID,
    DigestOccurrences,
    FirstOccurrenceResolver,
)
from lastro.llm.frames import (
    pack_row,
    repartition_by_index,
    count_partitions,
    configure_session,
    unpack_row,
)
from lastro.llm.relays import RelayRouter
from lastro.llm.words import dictionary_encode_words, is_space, join_words_with_offsets
from lastro.session import get_shuffle_partitions

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# These only size the sketch and the tasks. They do not affect the result.
_BYTES_PER_WORD = 6
_MIN_BLOCK_BYTES = 2**20


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    depth: int = 2,
    counters_per_window: float = 8,
    block_bytes: int = 4 * 2**20,
    fan_out: int = 2**14,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original input. Returns every row with the cleaned `text`, plus `n_words`,
    `n_removed` and `removed_spans` (half-open ranges of removed word positions). Whitespace around retained words is
    preserved, and texts with nothing to remove, including null and empty ones, are unchanged.

    Repeats within a document are kept. IDs must be integers. Rows with the same ID are not deduplicated against each
    other, and null IDs sort last. The sketch has `depth` rows with `counters_per_window` counters per window in the
    corpus; a smaller sketch only passes more false positives to the exact grouping. A task needs about 40 times
    `block_bytes` of memory. With the default `fan_out`, requests go directly to their owners for up to 64 GB of text,
    and through one relay for up to a petabyte. Neither `block_bytes` nor `fan_out` affects the result.
    """
    spark = configure_session(docs.sparkSession)
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_WORD)).first()[0]
        or 0
    )
    num_blocks = max(
        count_partitions(total_bytes, block_bytes),
        min(
            get_shuffle_partitions(spark),
            count_partitions(total_bytes, _MIN_BLOCK_BYTES),
        ),
    )
    width = count_partitions(total_bytes * counters_per_window, _BYTES_PER_WORD)
    sketch = CountMinSketch(
        depth, width, slice_width=count_partitions(depth * width, num_blocks)
    )
    router = RelayRouter(num_blocks, fan_out)
    span = router.spans[0]

    # Salt the hash with the partition ID to reduce skew when many rows share a document ID.
    blocks = docs.select(
        pmod(xxhash64("doc_id", "text", spark_partition_id()), lit(num_blocks))
        .cast("int")
        .alias("block"),
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        "text",
        pack_row(docs).withField("text", lit("")).alias("row"),
    )
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([blocks.schema["row"], *result_fields]).toNullable()

    def sketch_block(rows: pa.Table) -> pa.Table:
        block = _TokenizedBlock(rows, window)
        return sketch.of_block(block.number, block.hashes, span)

    def find_candidates(
        block: _TokenizedBlock, estimates: pa.Table
    ) -> tuple[np.ndarray, DigestOccurrences]:
        candidates = sketch.estimated_repeated(block.hashes, estimates)
        starts = block.starts[candidates]
        doc_ids = block.rows["id"].to_numpy()[block.documents[candidates]]
        return starts, DigestOccurrences(
            block.digests(starts), doc_ids, num_blocks, span
        )

    def build_claims(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        block = _TokenizedBlock(rows, window)
        return find_candidates(block, estimates)[1].posted_by(block.number)

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenizedBlock(rows, window)
        is_exact = responses["is_exact"].to_numpy()
        starts, occurrences = find_candidates(block, responses.filter(~is_exact))
        return block.without(
            starts[occurrences.beaten(responses.filter(is_exact))]
        ).cast(to_arrow_schema(schema))

    sketches = router.by("block", blocks).applyInArrow(sketch_block, SKETCH_SCHEMA)
    estimates = repartition_by_index(
        router.answered(sketches, sketch), "block", num_blocks
    )
    claims = (
        router.by("block", blocks)
        .cogroup(router.by("block", estimates))
        .applyInArrow(build_claims, CLAIM_SCHEMA)
    )
    exact_responses = router.answered(claims, FirstOccurrenceResolver(num_blocks))
    responses = estimates.withColumn("is_exact", lit(False)).union(
        exact_responses.withColumn("is_exact", lit(True))
    )
    result = (
        router.by("block", blocks)
        .cogroup(router.by("block", responses))
        .applyInArrow(deduplicate_block, schema)
    )
    return unpack_row(result, {name: col(name) for name in result_fields.names})


class _TokenizedBlock:
    """The words and windows of one block, sorted so that every pass sees the same order."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.window = window
        self.distinct, self.codes, self.counts = dictionary_encode_words(
            self.rows["text"].combine_chunks()
        )
        window_counts = np.maximum(self.counts - window + 1, 0)
        self.starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], window_counts)
        self.documents = lengths_to_row_indices(window_counts)

        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]
        rolling_hashes = np.zeros(max(len(self.codes) - window + 1, 0), np.uint64)
        for position in range(window):
            rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
            rolling_hashes += word_hashes[position : position + len(rolling_hashes)]
        self.hashes = rolling_hashes[self.starts]

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit digests of the windows at word positions `starts`, as a flat byte array."""
        joined, offsets = join_words_with_offsets(self.distinct.take(self.codes))
        spans = map(
            slice, offsets[starts].data, (offsets[starts + self.window] - 1).data
        )
        return np.fromiter(
            map(xxh3_128_digest, map(joined.__getitem__, spans)), "S16", len(starts)
        ).view(np.uint8)

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return the block's rows with the windows at word positions `starts` removed."""
        coverage_deltas = np.zeros(len(self.codes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        is_removed = coverage_deltas.cumsum(dtype=np.int32)[:-1] > 0
        n_removed = row_sums(is_removed, self.counts)
        offsets = lengths_to_offsets(self.counts)

        texts = self.rows["text"].cast(pa.binary()).to_pylist()
        spans = [[] for _ in self.counts]
        for row in np.flatnonzero(n_removed):
            spans[row] = [
                *map(
                    tuple,
                    _find_true_runs(
                        is_removed[offsets[row] : offsets[row + 1]]
                    ).tolist(),
                )
            ]
            texts[row] = _remove_spans(texts[row], spans[row])
        metrics = {
            "n_words": self.counts,
            "n_removed": n_removed,
            "removed_spans": pa.array(spans, _SPANS_TYPE),
        }
        return pa.table(
            {
                "row": self.rows["row"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                **metrics,
            }
        )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans from a text. Of the two separators around an interior span, keep the one with more newlines."""
    word_bounds = _find_true_runs(~is_space(np.frombuffer(text, np.uint8)))
    segments, cursor = [], 0
    for start, end in spans:
        left = word_bounds[start - 1, 1] if start > 0 else 0
        right = word_bounds[end, 0] if end < len(word_bounds) else len(text)
        segments.append(text[cursor:left])
        if start > 0 and end < len(word_bounds):
            separators = (
                text[left : word_bounds[start, 0]],
                text[word_bounds[end - 1, 1] : right],
            )
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        cursor = right
    return b"".join([*segments, text[cursor:]])
