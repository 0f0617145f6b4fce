"""Helpers for multi-table reports, column profiling and checksums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from lastro.functions import ColumnOrName, quoted


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def labelled(frame: DataFrame, **labels: str) -> DataFrame:
    """Prepend `labels` to the DataFrame as literal string columns."""
    return frame.select(
        *(lit(value).alias(name) for name, value in labels.items()), "*"
    )


def profile_columns(
    frame: DataFrame, get_metrics: Callable[[str, str], Mapping[str, str]]
) -> DataFrame:
    """Return one row per column from a single scan: `column_name`, `column_position`, `row_count` and its metrics.

    `get_metrics(name, type)` returns SQL aggregates keyed by output name, with `{0}` as the column placeholder.
    """
    structs = (
        ", ".join(
            f"{sql.format(quoted(name))} AS {metric}"
            for metric, sql in get_metrics(name, dtype).items()
        )
        for name, dtype in frame.dtypes
    )
    columns = ", ".join(f"struct({struct})" for struct in structs)
    return (
        frame.selectExpr("count(*) AS row_count", f"array({columns}) AS columns")
        .selectExpr("row_count", "posexplode(columns) AS (index, figures)")
        .select(
            get(lit(frame.columns), "index").alias("column_name"),
            expr("bigint(index + 1) AS column_position"),
            "row_count",
            "figures.*",
        )
    )


def checksum(*columns: ColumnOrName, among: Column | None = None) -> Column:
    """Aggregate `columns` into a checksum that ignores row order, optionally only over rows matching `among`."""
    hashes = xxhash64(*columns).cast("decimal(20)")
    hashes = hashes if among is None else when(among, hashes)
    return concat_ws(
        ":", count("*") if among is None else count_if(among), F.sum(hashes)
    ).alias("checksum")


def compute_table_checksum(frame: DataFrame) -> str:
    """Compute the `checksum` of an entire DataFrame. Triggers a separate scan."""
    return frame.agg(checksum(*map(quoted, frame.columns))).first()[0]
