"""Prefix sums over arbitrarily large groups, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from lastro.operators.joins import SizedCheckpoint, measured
from lastro.session import coalesce_to_cores
from lastro.storage.workspace import checkpoint

ROWS_PER_BUCKET = 4096
_BUCKET_SKEW_FACTOR = 4
_BUCKET_KEYS = ["group", "cell", "salt"]


def assign_hash_bucket(
    key_hash: Column, group_size: Column, rows_per_bucket: int
) -> Column:
    """Map a key hash to a bucket id, splitting a group of about `group_size` rows into buckets of about `rows_per_bucket`."""
    return pmod(key_hash, greatest(ceil(group_size / rows_per_bucket), lit(1)))


def with_prefix_sum(
    df: DataFrame, order_by: list[Column | str], rows_per_bucket: int
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` within each `group`, ordered by `cell` and then `order_by`.

    To avoid a window over an entire group, bucket (`cell`) totals are accumulated first and then added to a prefix sum
    within each bucket. Buckets skewed by a hot key are salted by row position. The salted rows are checkpointed because
    positions may change between reads. `group` and `cell` must not be null.
    """
    df = df.withColumn("salt", lit(0))
    bucket_totals = _compute_bucket_totals(df)
    skewed_buckets_df = bucket_totals.frame.where(
        col("rows") > _BUCKET_SKEW_FACTOR * rows_per_bucket
    )
    if not skewed_buckets_df.isEmpty():
        salt_counts_df = measured(
            skewed_buckets_df.select(
                "group", "cell", ceil(col("rows") / rows_per_bucket).alias("shares")
            )
        )
        salt = zeroifnull(pmod(xxhash64(monotonically_increasing_id()), "shares"))
        df = checkpoint(
            df.join(salt_counts_df, ["group", "cell"], "left")
            .withColumn("salt", salt)
            .drop("shares")
        )
        bucket_totals = _compute_bucket_totals(df)
    local_prefix_sum = _exclusive_prefix_sum(
        "amount", Window.partitionBy(*_BUCKET_KEYS).orderBy(*order_by)
    )
    joined_df = df.join(bucket_totals.for_join().drop("rows"), _BUCKET_KEYS)
    return joined_df.withColumn("before", col("before") + local_prefix_sum).drop("salt")


def with_row_index(df: DataFrame, order_by: Column) -> DataFrame:
    """Add `position`, the zero-based row index when sorted by `order_by`.

    Each task indexes one range partition, so only the per-partition counts are moved to a single task.
    """
    index_columns = {
        "range": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        coalesce_to_cores(df.orderBy(order_by).withColumns(index_columns))
    )
    partition_sizes_df = sorted_df.groupBy("range").agg(
        count("*").alias("rows"), F.min("position").alias("first")
    )
    partition_offset = _exclusive_prefix_sum("rows", Window.orderBy("range")) - col(
        "first"
    )
    joined_df = sorted_df.join(
        measured(partition_sizes_df.select("range", partition_offset.alias("shift"))),
        "range",
    )
    return joined_df.withColumn("position", col("position") + col("shift")).drop(
        "range", "shift"
    )


def _compute_bucket_totals(df: DataFrame) -> SizedCheckpoint:
    totals_df = df.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    bucket_offset = _exclusive_prefix_sum(
        "amount", Window.partitionBy("group").orderBy("cell", "salt")
    )
    return SizedCheckpoint.of(
        coalesce_to_cores(
            totals_df.select(*_BUCKET_KEYS, "rows", bucket_offset.alias("before"))
        )
    )


def _exclusive_prefix_sum(column_name: str, window_spec) -> Column:
    return F.sum(column_name).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(column_name)
