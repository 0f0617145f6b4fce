"""Mixing sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies, usually fractional. The cumulative sum of these
values is shifted by one random offset per source, and a document is emitted once for every integer that falls in its
interval of the sum. Documents are sorted by descending length within buckets of a few thousand rows, so a bucket's
sampled word count differs from its share of the target by less than the length of its longest document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lastro.llm.frames import make_arrow_udf, pack_row, configure_session, unpack_row
from lastro.llm.prefix_sums import (
    ROWS_PER_BUCKET,
    assign_hash_bucket,
    with_row_index,
    with_prefix_sum,
)
from lastro.llm.words import split_words
from lastro.operators.joins import lookup, measured

# Decimals keep the sums exact, so that they do not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(16, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a data mixture, measured in words.

    `weights` maps sources to weights; unlisted sources get weight 0. If it is a sequence, weights are assigned
    round-robin to the sources in code point order, nulls last. The word budget, `volume` times the corpus size, is split
    by weight. Each source is capped at `max_repeats` times its size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    cell_rows: int = ROWS_PER_BUCKET

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.volume) < 0
            or not 0 < self.max_repeats < 10_000
        ):
            raise ValueError(
                f"Weights and volume must not be negative, and repeats must lie in (0, 10000): {self}"
            )


def build_mixing_plan(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, its source's `source_size` and `target`, and `copies`.

    Null is treated as a separate source. Texts without words get zero copies, and long texts are not truncated. Ties
    in size are broken by a hash of `doc_id` and the seed, so the result does not depend on partitioning. Every row
    counts as a document; among rows with a duplicate or null `doc_id`, which ones get the extra copies is unspecified.
    """
    plan_df = _with_copy_counts(docs_df, config, col("doc_id"))
    return plan_df.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the input rows unchanged, each repeated according to its `copies` in `build_mixing_plan`."""
    plan_df = _with_copy_counts(docs_df, config, pack_row(docs_df))
    return unpack_row(
        plan_df.select("row", explode(array_repeat(lit(0), col("copies")))), {}
    )


def _with_copy_counts(
    docs_df: DataFrame, config: MixtureConfig, payload: Column
) -> DataFrame:
    configure_session(docs_df.sparkSession)
    word_count = make_arrow_udf(lambda texts: pa.array(split_words(texts)[1]), "long")(
        "text"
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id")
    doc_sizes_df = docs_df.select(
        payload, "source", word_count.alias("size"), doc_hash.alias("hash")
    )
    sources_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )

    expected_copies_df = lookup(
        doc_sizes_df,
        measured(_with_targets(sources_df, config)),
        "source",
        how="inner",
        match_nulls=True,
    )
    expected_copies_df = expected_copies_df.withColumns(
        {
            "amount": zeroifnull(try_divide("target", "source_size")).cast(
                _COPIES_TYPE
            ),
            "cell": assign_hash_bucket(col("hash"), col("documents"), config.cell_rows),
        }
    )
    offset = (pmod(xxhash64(lit(config.seed), "source"), lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_start = col("before") % 1 + offset
    num_copies = (floor(interval_start + col("amount")) - floor(interval_start)).cast(
        "int"
    )
    prefix_sum_df = with_prefix_sum(
        expected_copies_df, [desc("size"), "hash"], config.cell_rows
    )
    return prefix_sum_df.withColumn(
        "copies", when(col("size") > 0, num_copies).otherwise(0)
    )


def _with_targets(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's index as `group` and its `target` word count. There may be as many sources as documents."""
    sources_df = with_row_index(sources_df, asc_nulls_last("source")).withColumnRenamed(
        "position", "group"
    )
    sources_df = sources_df.withColumns(
        {
            "weight": _source_weight(config.weights),
            "limit": col("source_size") * float(config.max_repeats),
        }
    )
    target = least("limit", col("weight") * _solve_words_per_weight(sources_df, config))
    return sources_df.withColumn("target", target).drop("weight", "limit")


def _solve_words_per_weight(sources_df: DataFrame, config: MixtureConfig) -> float:
    """Compute the word budget per unit of weight by water-filling.

    The excess from capped sources is redistributed until no more sources reach their cap. Each iteration collects at
    most two rows per distinct weight.
    """
    words_per_weight = 0.0
    while True:
        is_capped = (col("limit") <= col("weight") * words_per_weight).alias("is_full")
        aggregations = (
            count("*").alias("sources"),
            F.sum("source_size").alias("words"),
        )
        groups = sources_df.groupBy("weight", is_capped).agg(*aggregations).collect()
        total_words = sum(group.words for group in groups)
        capped_words = sum(group.words for group in groups if group.is_full)
        remaining_budget = (
            total_words * config.volume - capped_words * config.max_repeats
        )
        uncapped_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.is_full
        )
        if (
            uncapped_weight == 0
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        (col("group") % len(weights)).cast("int"),
    )
