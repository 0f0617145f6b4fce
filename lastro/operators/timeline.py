"""Skew-resistant running aggregates and lag/lead per key.

A window partitioned by account sends all rows of the busiest account through a single task. A `Timeline`
samples its input and range-partitions each skewed key into slices of roughly equal size. Windows then run
per slice, and a small table of slice summaries carries each aggregate from one slice into the next. The
sample only determines the slice boundaries; results are exact regardless. Non-skewed keys use a plain
window.

Rows exactly on a boundary form their own slice. They are all tied, so their aggregates can be derived from
the summaries alone and they are salted across many tasks. This also handles skew on a single timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lastro.functions import ColumnOrName, quoted
from lastro.operators.joins import estimate_size_bytes, lookup
from lastro.session import get_shuffle_partitions
from lastro.storage.workspace import checkpoint

MIN_SLICE_ROWS_SETTING = "spark.lastro.timeline.minSliceRows"
_MIN_SLICE_ROWS = 65_536
# Caps the collected or broadcast data (skewed keys, boundaries and slice summaries) regardless of input size.
_MAX_SLICES = 65_536
# A key is skewed if it would fill a shuffle partition on its own, which is this many slices.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
# Assumed row size. An input no larger than one slice of such rows fits in a single task, so sampling is skipped.
_BYTES_PER_ROW = 128


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation, with a function to merge two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def sum_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values, which is null if there are none."""
    return MergeableAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values. For structs starting with a timestamp, it picks the latest."""
    return MergeableAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`, nulls first. Null is treated as a regular key value."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        id_column: str,
        joined_keys: bool = False,
    ) -> Timeline:
        """Build a timeline from `df`. `id_column` is a high-cardinality column whose hash is used for sampling.

        Skewed and non-skewed keys are read separately. Set `joined_keys` if the keys come from a join: filters on
        them cannot be pushed down to the scan, so the input is checkpointed first to avoid computing it twice.
        """
        boundaries, max_boundaries = _choose_slice_boundaries(
            df, keys, order, id_column
        )
        if boundaries is None:
            return cls(keys, order, df)
        if joined_keys:
            df = checkpoint(df)
        # A literal filter, unlike a join, is pushed down to the scan, so each row is parsed in only one branch.
        # On a hash collision, a non-skewed key simply becomes a single slice.
        key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        hashes = ", ".join(
            f"{value}L" for (value,) in boundaries.selectExpr(key_hash).collect()
        )
        is_skewed = expr(f"{key_hash} IN ({hashes})" if hashes else "false")
        skewed = lookup(
            df.where(is_skewed), broadcast(boundaries), *keys, match_nulls=True
        )
        sliced = checkpoint(_assign_slices(skewed, order, id_column, max_boundaries))
        return cls(keys, order, df.where(~is_skewed), sliced)

    def frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including all columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice", "_lane"))

    def where(self, condition: Column) -> Timeline:
        """Filter the rows for subsequent steps, without requiring another shuffle."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def running(self, **aggregates: MergeableAggregate) -> Timeline:
        """Add running aggregates per key, including the current row and its ties."""
        return self._accumulate(aggregates, inclusive=True)

    def earlier(self, **aggregates: MergeableAggregate) -> Timeline:
        """Add aggregates over the key's strictly earlier rows. `order` must be a single integer column."""
        return self._accumulate(aggregates, inclusive=False)

    def previous(self, name: str, *columns: str) -> Timeline:
        """Add a struct of the previous row's `columns`, null on a key's first row. The order must have no ties."""
        return self._neighbour(name, struct(*columns), lag, max_by)

    def following(self, name: str, *columns: str) -> Timeline:
        """Add a struct of the next row's `columns`, null on a key's last row. The order must have no ties."""
        return self._neighbour(name, struct(*columns), lead, min_by)

    def _within(self, *slice_columns: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *slice_columns).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _accumulate(
        self, aggregates: dict[str, MergeableAggregate], inclusive: bool
    ) -> Timeline:
        def build_running_exprs(*slice_columns: str) -> dict[str, Column]:
            window = self._within(*slice_columns).rangeBetween(
                Window.unboundedPreceding, 0 if inclusive else -1
            )
            return {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }

        updated = replace(
            self, ordinary=self.ordinary.withColumns(build_running_exprs())
        )
        if self.sliced is None:
            return updated

        on_boundary = col("_slice") % 2 == 1
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        local_exprs = build_running_exprs("_slice", "_lane")
        carry_exprs = {}
        result_exprs = {}
        for name, agg in aggregates.items():
            summary = agg.aggregate(agg.value)
            carry = agg.aggregate(summary).over(preceding_slices)
            carry_exprs[f"_carry_{name}"] = (
                agg.merge(carry, when(on_boundary, summary)) if inclusive else carry
            )
            result_exprs[name] = agg.merge(
                col(f"_carry_{name}"), when(~on_boundary, local_exprs[name])
            )
        return updated._with_carry(carry_exprs, result_exprs)

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, endpoint_fn: Callable
    ) -> Timeline:
        updated = replace(
            self,
            ordinary=self.ordinary.withColumn(
                name, offset_fn(value).over(self._within())
            ),
        )
        if self.sliced is None:
            return updated
        local_expr = offset_fn(value).over(self._within("_slice", "_lane"))
        carry = offset_fn(endpoint_fn(value, struct(*self.order))).over(
            self._across_slices()
        )
        return updated._with_carry(
            {"_carry": carry}, {name: coalesce(local_expr, "_carry")}
        )

    def _with_carry(
        self, carry_exprs: dict[str, Column], result_exprs: dict[str, Column]
    ) -> Timeline:
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            *(carry_exprs[name].alias(name) for name in carry_exprs)
        )
        joined = lookup(
            self.sliced, broadcast(summaries), *self.keys, "_slice", match_nulls=True
        )
        return replace(self, sliced=joined.withColumns(result_exprs).drop(*carry_exprs))


def _choose_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], id_column: str
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each skewed key, and an upper bound on their number per key."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    if estimate_size_bytes(df) <= min_rows * _BYTES_PER_ROW:
        return None, 0
    samples_per_slice = min(min_rows, _SAMPLES_PER_SLICE)
    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)

    # Unlike `sample`, a hash filter is pushed down through upstream joins and deduplication.
    sample = df.where(
        xxhash64(id_column) % (min_rows // samples_per_slice) == 0
    ).select(*keys, struct(*order).alias("_position"), F.hash(id_column).alias("_draw"))
    sample.persist()
    try:
        sample_size, max_key_count = (
            sample.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        stride = max(samples_per_slice, math.ceil((sample_size or 0) / num_slices))
        if not sample_size or max_key_count <= stride * _SLICES_PER_PARTITION:
            return None, 0
        downsample_factor = stride // samples_per_slice
        stride = math.ceil(stride / downsample_factor)
        boundaries = (
            sample.where(col("_draw") % downsample_factor == 0)
            .withColumn(
                "_rank",
                row_number().over(Window.partitionBy(*keys).orderBy("_position")),
            )
            .where(col("_rank") % stride == 0)
            .groupBy(*keys)
            .agg(
                sort_array(collect_set("_position")).alias("_cuts"),
                count("*").alias("_slices"),
            )
            .where(col("_slices") >= _SLICES_PER_PARTITION)
            .drop("_slices")
        )
        return checkpoint(boundaries), max_key_count // stride
    finally:
        sample.unpersist()


def _assign_slices(
    df: DataFrame, order: Sequence[str], id_column: str, max_boundaries: int
) -> DataFrame:
    """Assign slice IDs by binary search: 2n lies between boundaries n and n + 1, and 2n + 1 is boundary n + 1."""
    position = col("_position")
    boundary_index = col("_passed")
    df = df.withColumns({"_position": struct(*order), "_passed": lit(0)})
    for power in reversed(range(max_boundaries.bit_length())):
        probe = boundary_index + 2**power
        df = df.withColumn(
            "_passed",
            when(get("_cuts", probe - 1) < position, probe).otherwise(boundary_index),
        )
    on_boundary = get("_cuts", boundary_index).eqNullSafe(position)
    salt = pmod(
        F.hash(id_column),
        lit(_SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    slice_exprs = {
        "_slice": boundary_index * 2 + on_boundary.cast("int"),
        "_lane": when(on_boundary, salt).otherwise(0),
    }
    return df.withColumns(slice_exprs).drop("_cuts", "_position", "_passed")


def with_rolling_sums(
    df: DataFrame,
    key: str,
    instant: str,
    id_column: str,
    window_micros: int,
    **values: Column,
) -> DataFrame:
    """Add rolling sums of `values` per key over the interval (`instant` - `window_micros`, `instant`].

    Each row is added to a running sum at its timestamp and subtracted `window_micros` later. This takes two
    events per row, whereas a sliding window frame is fully re-aggregated for every row. Values should be
    integers or decimals, so that the subtraction cancels the addition exactly.
    """
    events = df.selectExpr(
        "*", f"stack(2, 1, 0L, -1, {window_micros}L) AS (_sign, _delay)"
    ).withColumn("_micros", unix_micros(instant) + col("_delay"))
    aggregates = {
        name: sum_aggregate(col("_sign") * value) for name, value in values.items()
    }
    totals = (
        Timeline.of(events, [key], ["_micros"], id_column)
        .running(**aggregates)
        .frame()
        .where("_sign = 1")
    )
    # Rebuild the timestamp from `_micros` to keep the original column out of the shuffle.
    return totals.withColumn(instant, timestamp_micros("_micros")).drop(
        "_sign", "_delay", "_micros"
    )
