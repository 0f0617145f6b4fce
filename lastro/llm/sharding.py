"""Weighted rendezvous hashing of records to shards, using only DataFrame functions.

Each key gets a pseudo-random score per shard and is assigned to the highest-scoring one. A score depends only on the
key, the shard and its weight, so adding a shard only moves records into it, and lowering a shard's weight only moves
records out of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from lastro.functions import ColumnOrName, as_column
from lastro.llm.frames import pack_row, unpack_row
from lastro.llm.prefix_sums import ROWS_PER_BUCKET, assign_hash_bucket, with_prefix_sum


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the shard for a key as an index into `weights`. Expected shard sizes are proportional to the weights.

    Keys are hashed as strings, so the result does not depend on their integer type. A weight of 0 disables a shard.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            f"Shard weights must be finite, not negative and not all zero: {weights}"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(_key_hash(key), shard), 12) + 0.5
        ) / 2.0**52
        return struct((weight / -ln(uniform)).alias("draw"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    cell_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard in pseudo-random order.

    Only the key is used, so texts may be null, empty or long. Null is treated as a regular key. Rows with the same
    key share a shard and get different slots in an unspecified order. Tied scores go to the higher shard index.
    """
    shard = rendezvous_shard(key, weights)
    largest_shard_rows = lit(df.count() * max(weights) / sum(weights))
    bucketed = df.select(
        pack_row(df),
        shard.alias("group"),
        assign_hash_bucket(_key_hash(key), largest_shard_rows, cell_rows).alias("cell"),
        _key_hash(key).alias("hash"),
        lit(1).alias("amount"),
    )
    numbered = with_prefix_sum(bucketed, ["hash", col("row")[key]], cell_rows)
    return unpack_row(numbered, {"shard": col("group"), "slot": col("before")})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet table partitioned by shard, with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _key_hash(key: ColumnOrName) -> Column:
    return xxhash64(as_column(key).cast("string"))
