"""Smoothed unigram model, used as a baseline for the language model's score.

Word counts stay in a distributed table. Only a bounded number of the most frequent words is sent to the workers.
Rare words are looked up with a join, whose keys are by construction infrequent in the training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log10, rint, zeroifnull

from lastro.llm.arrays import lengths_to_offsets, from_blobs, row_sums, to_blobs
from lastro.llm.frames import release_memory_between_batches, stored
from lastro.llm.word_index import WordSpans, WordIndex
from lastro.llm.words import dictionary_encode_batches, find_word_spans
from lastro.operators.joins import lookup
from lastro.session import get_shuffle_partitions

SMOOTHING = 0.1
# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_BATCH_WORDS = 2**17
PARTIAL_FIELDS = (
    "n_tokens long, n_known long, base_score double, rare_words array<string>"
)


def word_counts(docs: DataFrame) -> DataFrame:
    """Return a materialized table with the `count` of each lowercased `word`, including the end-of-text token.

    Spark's cost is dominated by row count, so each chunk of texts emits one row per hash bucket, not one per word.
    Buckets are also merged in bounded chunks. If any bucket spans several chunks, Spark sums the partial counts.
    """
    num_buckets = get_shuffle_partitions(docs.sparkSession)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, chunk in release_memory_between_batches(
            dictionary_encode_batches(batches)
        ):
            counts = np.zeros(len(words), np.int64)
            end_counts = np.zeros(num_buckets, np.int64)
            for batch in chunk:
                np.add.at(counts, batch.codes, 1)
                end_counts[0] += len(batch.counts)
            bucket_ids = WordSpans.of(words).buckets(num_buckets)
            order = np.argsort(bucket_ids, kind="stable")
            sizes = np.bincount(bucket_ids, minlength=num_buckets)
            bucketed = pa.ListArray.from_arrays(
                pa.array(lengths_to_offsets(sizes), pa.int32()),
                words.take(order).cast(pa.string()),
            )
            fields = {
                "text": pc.binary_join(bucketed, " "),
                "counts": to_blobs(counts[order], sizes),
                "ends": end_counts,
            }
            yield pa.record_batch({"bucket": np.arange(num_buckets), **fields}).filter(
                sizes + end_counts > 0
            )

    def merge_counts(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, (words, chunk) in enumerate(
            release_memory_between_batches(dictionary_encode_batches(partials))
        ):
            counts = np.zeros(len(words) + 1, np.int64)
            for rows, codes, _ in chunk:
                np.add.at(counts, codes, from_blobs(rows["counts"], np.int64)[0])
                counts[-1] += rows["ends"].to_numpy().sum()
            tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
            table = pa.table(
                {"word": tokens, "count": counts, "run": np.full(len(counts), chunk_id)}
            )
            yield from table.filter(counts > 0).to_batches(_BATCH_WORDS)

    partial_df = docs.select("text").mapInArrow(
        emit_partial_counts, "bucket long, text string, counts binary, ends long"
    )
    merged_df = stored(
        partial_df.groupBy("bucket").applyInArrow(
            merge_counts, "word string, count long, run long"
        ),
        "word-counts",
    )
    if merged_df.where("run > 0").isEmpty():
        return merged_df.drop("run")
    return stored(
        merged_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


class EncodedTexts(NamedTuple):
    """Words encoded as indices into the frequent words followed by the `rare` words, plus word counts per text."""

    codes: np.ndarray
    sizes: np.ndarray
    rare: pa.ListArray


@dataclass(frozen=True)
class FrequentWords:
    """Corpus totals and the counts of words that occur more than `too_rare` times."""

    tokens: int
    distinct: int
    texts: int
    too_rare: int
    table: pa.Table

    @classmethod
    def of(cls, counts: DataFrame, limit: int) -> FrequentWords:
        """Collect at most `limit` of the most frequent words.

        N tokens have fewer than sqrt(2N) distinct counts, which bounds the size of the collected histogram.
        """
        histogram = counts.groupBy("count").agg(count("*").alias("words")).toArrow()
        freqs, num_words = (
            column.to_numpy()
            for column in histogram.sort_by([("count", "descending")]).columns
        )
        cutoff = int(freqs[num_words.cumsum() > limit].max(initial=0))
        table = counts.where(
            (col("count") > cutoff) | (col("word") == _END_TOKEN)
        ).toArrow()
        num_texts = sum(
            table.filter(pc.field("word") == _END_TOKEN)["count"].to_pylist()
        )
        # Sorting by descending frequency keeps most lookups in the CPU cache.
        return cls(
            int(freqs @ num_words),
            int(num_words.sum()),
            num_texts,
            cutoff,
            table.sort_by([("count", "descending")]),
        )

    @property
    def log_total(self) -> float:
        """The log10 of the denominator shared by all smoothed probabilities."""
        return math.log10(self.tokens + SMOOTHING * (self.distinct + 1))

    def code(self, texts: pa.Array) -> EncodedTexts:
        """Lowercase and tokenize the texts, then encode their words as indices."""
        words, sizes = find_word_spans(pc.ascii_lower(texts))
        codes = self._index.find(words)
        rare_indices = np.flatnonzero(codes < 0)
        codes[rare_indices] = len(self.table) + np.arange(len(rare_indices))
        offsets = pa.array(
            rare_indices.searchsorted(lengths_to_offsets(sizes)), pa.int32()
        )
        return EncodedTexts(
            codes,
            sizes,
            pa.ListArray.from_arrays(
                offsets, words.strings(rare_indices).cast(texts.type)
            ),
        )

    def partial_scores(self, texts: EncodedTexts) -> dict[str, pa.Array]:
        """Compute `PARTIAL_FIELDS` for each text. `n_known` and `base_score` do not yet include rare words."""
        scores = self._scores.take(texts.codes, mode="clip")
        end_score = math.log10(self.texts + SMOOTHING) - self.log_total
        return {
            "n_tokens": pa.array(texts.sizes + 1),
            "n_known": pa.array(
                texts.sizes - texts.rare.value_lengths().to_numpy() + (self.texts > 0)
            ),
            "base_score": pa.array(row_sums(scores, texts.sizes, float) + end_score),
            "rare_words": texts.rare,
        }

    @cached_property
    def _index(self) -> WordIndex:
        index = WordIndex()
        index.add(WordSpans.of(self.table["word"]))
        return index

    @cached_property
    def _scores(self) -> np.ndarray:
        """The log10 probability of each frequent word, followed by a zero shared by all rare words."""
        return np.append(
            np.log10(self.table["count"].to_numpy() + SMOOTHING) - self.log_total, 0
        )


def score_rare_words(
    df: DataFrame, rare_df: DataFrame, counts: DataFrame, frequent: FrequentWords
) -> DataFrame:
    """Add the contribution of the `rare_words` in `rare_df` to `n_known` and `base_score`, joining on `key`."""
    rare_counts = counts.where(col("count") <= frequent.too_rare)
    joined_df = lookup(
        rare_df.select("key", explode("rare_words").alias("word")), rare_counts, "word"
    )
    # Fixed-point scores (multiples of 2^-32) sum exactly, so the result does not depend on row order.
    score = rint(
        (log10(zeroifnull("count") + SMOOTHING) - frequent.log_total) * 2**32
    ).cast("long")
    totals_df = joined_df.groupBy("key").agg(
        count("count").alias("rare_known"), (F.sum(score) / 2**32).alias("rare_score")
    )
    updated_columns = {
        "n_known": col("n_known") + zeroifnull("rare_known"),
        "base_score": col("base_score") + zeroifnull("rare_score"),
    }
    return (
        df.join(totals_df, "key", "left")
        .withColumns(updated_columns)
        .drop("rare_known", "rare_score")
    )
