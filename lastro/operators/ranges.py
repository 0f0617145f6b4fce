"""Build range predicates that cover a batch's keys, for Parquet row group pruning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

_MAX_RANGES = 32
_LEADING_BITS = 10


def within_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Return a filter covering at least the inclusive `ranges`, merging them across all but the widest gaps."""
    ranges = sorted(ranges)
    if not ranges:
        return lit(False)
    gaps, max_high = [], ranges[0][1]
    for low, high in ranges:
        if low > max_high:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [ranges[0][0], *(bound for gap in widest_gaps for bound in gap), max_high]
    merged_ranges = zip(bounds[::2], bounds[1::2])
    return expr(
        " OR ".join(
            f"{column} >= {low}L AND {column} <= {high}L" for low, high in merged_ranges
        )
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter covering the batch's integer keys that stays selective even if a few keys are old.

    Keys are grouped by their leading bits, so at most 2^17 ranges are collected.
    """
    dropped_bits = (
        f"greatest(length(bin(IF({key} < 0, ~{key}, {key}))) - {_LEADING_BITS}, 0)"
    )
    groups = batch.groupBy(
        expr(dropped_bits), expr(f"shiftright({key}, {dropped_bits})")
    )
    return within_ranges(
        key, (row[2:] for row in groups.agg(F.min(key), F.max(key)).collect())
    )
